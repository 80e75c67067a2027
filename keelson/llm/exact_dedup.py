"""Exact duplicates found by comparing recipes of content-defined chunks.

A text without its white space is cut where a rolling hash of its last bytes has a given form,
so equal stretches are cut alike wherever they stand.  Chunks are deduplicated by digest and the
digests verified against the chunks' bytes: were two different chunks to share one, all digests
are taken anew under another key and a longer size.  From then on a text is its recipe, the
ordered list of chunk identifiers, and only recipes are compared; texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, stored

BLANKS = b" \t\n\v\f\r"
SMALLEST, LARGEST = 512, 16_384
#: A cut follows a byte whose rolling hash has these bits zero: chunks of about 2 KB.
_CUT_MASK = np.uint32(0x7FF << 16)
_GEAR = np.random.default_rng(7919).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """End of every chunk of a text; the cuts depend only on the bytes before them."""
    if len(data) <= SMALLEST:
        return [len(data)] if data else []
    gear = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    rolling = gear.copy()
    for k in range(1, 28):
        rolling[k:] += gear[:-k] << np.uint32(k)
    ends, last = [], 0
    for cut in (np.flatnonzero((rolling & _CUT_MASK) == 0) + 1).tolist():
        while cut - last > LARGEST:
            last += LARGEST
            ends.append(last)
        if cut - last >= SMALLEST:
            ends.append(last := cut)
    while len(data) - last > LARGEST:
        last += LARGEST
        ends.append(last)
    return ends + [len(data)] if last < len(data) else ends


def _chunks(text: str | None, key: bytes, size: int) -> tuple[bytes, list[tuple[bytes, bytes]]]:
    data = (text or "").encode("utf-8", "surrogatepass").translate(None, BLANKS)
    starts_ends = zip([0, *(ends := chunk_ends(data))], ends)
    parts = [data[a:b] for a, b in starts_ends]
    return data, [(hashlib.blake2b(part, digest_size=size, key=key).digest(), part) for part in parts]


def _recipes(texts: DataFrame, key: bytes, size: int) -> DataFrame:
    """Per row its id, code points, digest of the text without white space, and recipe."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, digests, recipes = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                data, chunks = _chunks(text, key, size)
                points.append(len(text or ""))
                digests.append(hashlib.sha256(data).hexdigest())
                recipes.append(b"".join(digest for digest, _ in chunks))
            yield pa.record_batch(
                [batch.column(0).cast(pa.int64()), pa.array(points, pa.int64()), pa.array(digests, pa.string()), pa.array(recipes, pa.binary())],
                names=["id", "n_points", "text_sha256", "recipe"],
            )

    return texts.mapInArrow(read, "id long, n_points long, text_sha256 string, recipe binary")


def _digest_clashes(texts: DataFrame, key: bytes, size: int) -> DataFrame:
    """Digests that two different chunks share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {pair for text in batch.column(1) for pair in _chunks(text.as_py(), key, size)[1]}
            digests, parts = zip(*found) if found else ((), ())
            yield pa.record_batch(
                [pa.array(digests, pa.binary()), pa.array(parts, pa.binary())], names=["digest", "part"]
            )

    chunks = texts.mapInArrow(read, "digest binary, part binary").distinct()
    return chunks.groupBy("digest").count().where("count > 1")


def exact_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest_bytes: int = 16
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space; null counts as empty, and all
    empty texts are one group.  Of a group the row with the most code points in its original text
    stays, then the smallest id (null ids last).  Rows that repeat an id with an equal text are
    kept or dropped together.  Other columns are left out; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    attempt = 0
    while not _digest_clashes(texts, bytes([attempt]), digest_bytes + attempt).isEmpty():
        attempt += 1
    recipes = stored(_recipes(texts, bytes([attempt]), digest_bytes + attempt), "recipes")
    best = F.struct("n_points", F.coalesce(-F.col("id"), F.lit(-(2**63))).alias("least"), "id")
    groups = stored(
        recipes.groupBy("recipe").agg(F.max(best).alias("best"), F.count("*").alias("group_size")), "recipe-groups"
    )
    return recipes.join(groups, "recipe").select(
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        "text_sha256",
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_groups(documents(spark, folder)).withColumnRenamed("id", "doc_id")
