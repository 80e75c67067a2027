"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A running value per key ("the last value set before this row", "the sum of the deltas before
this row", "the first value set after this row") is usually a window partitioned by the key,
which puts a hot key's whole history in one task.  Here the rows are first cut into chunks:
range-partitioned on (key, order) so that each chunk is a contiguous run of the global order
and a hot key spans many chunks, then checkpointed (range boundaries are sampled anew on each
evaluation).  A scan is then done in two levels:

1. inside each (key, chunk) with a window, which is bounded by the chunk size;
2. across the chunks of a key, from one summary row per (key, chunk), which is bounded by the
   number of chunks; the carried value is joined back on (key, chunk).

Each scan reads a checkpointed input twice (rows and summaries) and checkpoints its result, so
chained scans do not multiply the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.store import materialize

CHUNK = "_chunk"


def with_chunks(df: DataFrame, key: Sequence[str], order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_chunk``: contiguous, balanced ranges of the (key, order) order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c).asc_nulls_first() for c in [*key, *order_cols]]
    return materialize(df.repartitionByRange(n, *cols).withColumn(CHUNK, F.spark_partition_id()))


def has_hot_key(df: DataFrame, key: Sequence[str], partitions: int | None = None, min_rows: int = 1_000_000) -> bool:
    """Whether some key holds more rows than an average partition and than ``min_rows`` (a
    comfortable amount of work for one task).  One partial aggregate: rows per key, then their
    maximum and total."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stats = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.max("_n").alias("largest"), F.sum("_n").alias("total")
    ).first()
    if stats is None or stats["largest"] is None:
        return False
    return stats["largest"] > max(stats["total"] / n, min_rows)


def prepare_scan(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    partitions: int | None = None,
    min_rows: int = 1_000_000,
    chunked: bool | None = None,
) -> DataFrame:
    """Chunk ``df`` for two-level scans only when it has a hot key (see :func:`has_hot_key`;
    pass ``chunked`` when the answer is already known).  Without a hot key a window per key is
    already balanced, and :func:`scan_before` uses one directly."""
    if chunked is None:
        chunked = has_hot_key(df, key, partitions, min_rows)
    return with_chunks(df, key, order_cols, partitions) if chunked else df


def _order(order_cols: Sequence[str], reverse: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order_cols]


def scan_before(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    out: str,
    how: str = "last",
    reverse: bool = False,
) -> DataFrame:
    """Add ``out``: per key, over the rows strictly before each row (strictly after when
    ``reverse``), the last non-NULL ``value`` (``how='last'``) or the sum of ``value``
    (``how='sum'``, 0 when none).  When ``df`` carries ``_chunk`` (from :func:`prepare_scan` or
    :func:`with_chunks`) the scan runs in two levels; otherwise it is one window per key."""
    order = _order(order_cols, reverse)
    if CHUNK not in df.columns:
        # One forward ordering for both directions, so chained scans share one sort.
        forward = Window.partitionBy(*key).orderBy(*_order(order_cols, False))
        frame = forward.rowsBetween(1, Window.unboundedFollowing) if reverse else forward.rowsBetween(
            Window.unboundedPreceding, -1
        )
        if how == "last":
            pick = F.first if reverse else F.last
            return df.withColumn(out, pick(value, ignorenulls=True).over(frame))
        return df.withColumn(out, F.coalesce(F.sum(value).over(frame), F.lit(0)))
    rows = df.withColumn("_v", value)
    local_window = Window.partitionBy(*key, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sort_key = F.struct(*[F.col(c) for c in order_cols])
    if how == "last":
        local = F.last("_v", ignorenulls=True).over(local_window)
        pick = F.max_by if not reverse else F.min_by
        total = pick(F.col("_v"), F.when(F.col("_v").isNotNull(), sort_key))
    elif how == "sum":
        local = F.sum("_v").over(local_window)
        total = F.sum("_v")
    else:
        raise ValueError(how)
    chunk_order = F.col(CHUNK).desc() if reverse else F.col(CHUNK).asc()
    carry_window = Window.partitionBy(*key).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    summaries = rows.groupBy(*key, CHUNK).agg(total.alias("_t"))
    # Only keys cut by a chunk boundary need a carried value.  A chunk holds at most two such
    # keys (its first and its last), so the carry table has at most two rows per chunk: its
    # size is bounded by the partition count, and broadcasting it is safe.
    spanning = summaries.groupBy(*key).agg(F.count(F.lit(1)).alias("_chunks")).where(F.col("_chunks") > 1)
    carried = (F.last("_t", ignorenulls=True) if how == "last" else F.sum("_t")).over(carry_window)
    carry = summaries.join(spanning.select(*key), list(key), "left_semi").select(*key, CHUNK, carried.alias("_carry"))
    joined = rows.withColumn("_local", local).join(F.broadcast(carry), [*key, CHUNK], "left")
    if how == "last":
        result = F.coalesce(F.col("_local"), F.col("_carry"))
    else:
        result = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return materialize(joined.withColumn(out, result).drop("_v", "_local", "_carry"))
