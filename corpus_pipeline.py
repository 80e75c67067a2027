"""Prepare a text corpus for training: the stages, in order, and a function that runs them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, lookup, stored
from keelson.llm.exact_dedup import exact_groups
from keelson.llm.language import UNDETERMINED, fit, identify
from keelson.llm.mixing import mix
from keelson.llm.near_duplicates import near_duplicate_groups
from keelson.llm.packing import RANKS_FILE, pack

#: A text whose language contains less than this share of its n-grams is no running text.
LEAST_KNOWN = 0.1
#: With fewer n-grams a single one would decide, so such a text is kept.
LEAST_GRAMS = 10
#: Text that a Python worker gets at once.  Workers live as long as the session and keep memory for
#: their largest batch, several times its size, so Spark's own limit of 64 MB costs every executor much.
BATCH_BYTES = "2m"


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in small batches from now on, whatever stage of the session asks."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no learned language accounts for."""
    small_batches(spark)
    own = docs.withColumnRenamed("language", "_language")
    found = identify(own, fit(own))
    accounted = (F.col("language.known") >= LEAST_KNOWN) | (F.col("language.grams") < LEAST_GRAMS)
    kept = found.where((F.col("language.lang") != UNDETERMINED) & accounted)
    return kept.select(own.columns).withColumnRenamed("_language", "language")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text, white space aside."""
    small_batches(spark)
    groups = stored(exact_groups(docs), "exact-groups")
    dropped = groups.where("not kept").select(F.col("id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]", "")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2(text, 256) == F.col("_sha"))
    kept = docs.join(lookup(dropped), same, "left_anti")
    repeated = groups.where("kept").groupBy("id", "text_sha256").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    small_batches(spark)
    groups = near_duplicate_groups(docs)
    stays = F.max(F.col("id") == F.col("component_id"))
    dropped = stored(groups.groupBy("id").agg(stays.alias("stays")).where("not stays"), "near-copies")
    return docs.join(lookup(dropped.select(F.col("id").alias("_id"))), F.col("doc_id") == F.col("_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return mix(docs).select(*docs.columns, copies.alias("_copy")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    small_batches(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language", keep_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the one before it wrote."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
