"""Surrogate keys and order-based selection that stay distributed.

``consecutive_ids`` numbers rows 1, 2, 3, ... in a required order without a single-task window:
rows are range-partitioned on the full order key (so even a value shared by a third of the rows
is split by the tie-breaking columns), sorted inside each partition and tagged with their
partition and position.  That tagged copy is checkpointed, because range boundaries are sampled
anew each time a plan runs.  The per-partition sizes form a table with one row per partition;
its running sum gives each partition's offset, and the offset table is broadcast back.  The
broadcast is bounded by the partition count, not by the data.

``first_in_group`` and ``first_n_per_group`` pick the earliest row(s) per key through partial
aggregation and salted windows, so one hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.store import materialize

_PART, _POS, _FIRST, _BEFORE = "_k_part", "_k_pos", "_k_first", "_k_before"


def _order_exprs(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def consecutive_ids(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    out_col: str,
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start + 1-based rank of each row in ``order_cols`` order.

    The order must be total (end it with a unique column) for the numbering to be defined.
    Ranks do not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_exprs(order_cols)
    tagged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS))
    )
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias(_FIRST))
    # One row per partition: a window without PARTITION BY is fine on this small table.
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, _FIRST, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias(_BEFORE)
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(out_col, (start_col + F.col(_BEFORE) + (F.col(_POS) - F.col(_FIRST)) + 1).cast("bigint"))
        .drop(_PART, _POS, _FIRST, _BEFORE)
    )


def order_struct(order_cols: Sequence[str]) -> Column:
    """A struct that compares like the order key, for min/max aggregates."""
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)])


def first_in_group(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], flag: str
) -> DataFrame:
    """Flag the earliest row of each key group (rows with a NULL key part are each their own).

    Computed as a partial aggregate of the minimum order per key joined back on the key, so a
    hot key is reduced map-side instead of being gathered by a window.
    """
    firsts = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols]))
        .groupBy(*key_cols)
        .agg(F.min(order_struct(order_cols)).alias("_first_order"))
    )
    joined = df.join(firsts, list(key_cols), "left")
    is_first = F.coalesce(F.col("_first_order") == order_struct(order_cols), F.lit(True))
    return joined.withColumn(flag, is_first).drop("_first_order")


def first_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_col: str,
    rank_col: str = "_rank",
    salts: int = 32,
) -> DataFrame:
    """Keep the first ``n_col`` rows of each group in order, with their 1-based rank.

    Exact for any n: each salted slice keeps at most n rows, and the true first n of a group
    are always among the survivors of its slices.  A hot group is thus ranked across ``salts``
    tasks, and the final window sees at most ``salts * n`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order_cols), F.lit(salts)))
    # Asked for outright: input that comes partitioned by the group would keep a hot one whole.
    salted = salted.repartition(*group_cols, "_salt")
    slice_window = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = (
        salted.withColumn("_r1", F.row_number().over(slice_window))
        .where(F.col("_r1") <= F.col(n_col))
        .drop("_r1", "_salt")
    )
    group_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(group_window)).where(
        F.col(rank_col) <= F.col(n_col)
    )


def guid_column() -> Column:
    return F.expr("uuid()")
