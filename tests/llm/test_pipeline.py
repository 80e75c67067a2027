"""Each stage of the corpus pipeline on odd rows whose extra columns are named like the stages' own."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def docs(odd_docs):
    return odd_docs.withColumns({name: F.lit(7) for name in ("language", "words", "target", "node", "component_id", "count")})


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_documents_without_letters_go(docs):
    kept = pipeline.keep_languages(docs.sparkSession, docs, "")
    assert kept.columns == docs.columns and kept.where("language <> 7").isEmpty()
    assert not {3, 4, 5, 7} & set(ids(kept)) and {1, 2, 6, 8, 9} <= set(ids(kept))


def test_one_of_each_group_of_equal_texts_stays(docs):
    kept = pipeline.drop_copies(docs.sparkSession, docs, "")
    texts = lambda df: [re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in df.select("text").collect()]
    assert kept.columns == docs.columns and sorted(texts(kept)) == sorted(set(texts(docs)))


def test_one_of_each_group_of_near_copies_stays(docs):
    kept = pipeline.drop_near_copies(docs.sparkSession, docs, "")
    assert kept.columns == docs.columns and set(ids(docs)) - set(ids(kept)) == {2, 9}


def test_mixed_documents_are_repeated_at_most_three_times_and_packed(docs):
    once = docs.where("doc_id <> 1")
    mixed = pipeline.mix_sources(docs.sparkSession, once, "")
    assert mixed.columns == docs.columns and max(ids(mixed).values()) <= 3 and set(ids(mixed)) <= set(ids(once))
    packed = pipeline.pack_sequences(docs.sparkSession, mixed, "")
    assert set(ids(packed)) == set(ids(mixed)) and packed.where("offset + length > 1024").isEmpty()


@pytest.mark.parametrize("stage", [pipeline.keep_languages, pipeline.drop_copies, pipeline.drop_near_copies, pipeline.pack_sequences])
def test_python_gets_long_texts_in_small_batches(docs, stage):
    spark = docs.sparkSession
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, docs, "")
    # Texts of 200 KB each, made up for the test.
    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("some text "), 20_000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.record_batch([[b.nbytes]], names=["n"]) for b in batches), "n long")
    found = [r["n"] for r in sizes.collect()]
    assert sum(found) >= 60 * 200_000 and max(found) < 3_000_000
