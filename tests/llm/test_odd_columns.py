"""Operators on tables whose columns are named like their own, and without anything to learn from."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from keelson.llm import language, mixing, toxicity

NAMES = ["words", "target", "mean", "last", "multiplier", "threshold", "rank", "rate", "copies", "place", "chance", "n"]


def test_mix_keeps_columns_named_like_its_own(odd_docs):
    named = odd_docs.withColumns({name: F.lit(name) for name in NAMES})
    mixed = mixing.mix(named)
    assert mixed.columns == [*named.columns, "mix"]
    rows = lambda df: sorted(map(repr, df.select("doc_id", "text", "mix").collect()))
    assert rows(mixed) == rows(mixing.mix(odd_docs)) == rows(mixing.mix(odd_docs.repartition(7)))
    assert mixed.where(" or ".join(f"{name} <> '{name}'" for name in NAMES)).isEmpty()


@pytest.mark.parametrize("labels", [[], [(99, 1)], [(1, None)]])
def test_nothing_is_toxic_without_usable_labels(spark, odd_docs, labels):
    known = toxicity.fit(odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert toxicity.score(odd_docs, *known).where("toxicity.score >= 0.5").isEmpty()


def test_language_takes_long_texts_in_small_blocks(monkeypatch):
    seen, grams = [], language.text_grams
    monkeypatch.setattr(language, "text_grams", lambda texts: seen.append(sum(map(len, texts))) or grams(texts))
    batch = pa.record_batch([["some words " * 20_000] * 12, ["en"] * 12], names=["text", "lang"])
    counted = sum(pc.sum(part["n"]).as_py() for part in language._count_grams(iter([batch])))
    assert counted == 12 * len(grams(["some words " * 20_000])[0])
    assert sum(seen) == 12 * 220_000 and max(seen) <= language.BLOCK_BYTES
