"""Reads: joins through views and bridge tables, lookups, counts, sorted reports.

Joins are plain equi-joins left to Catalyst and adaptive execution, which pick broadcast or
sort-merge by measured size and split skewed partitions.  Counts are aggregated before they
are joined, so a parent with millions of children is reduced map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.keys import consecutive_ids


def project(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    return df.select(*cols)


def join_view(parent: DataFrame, child: DataFrame, on: str, parent_cols: Sequence[str]) -> DataFrame:
    """Child rows with the named parent columns; unmatched rows on either side vanish."""
    return child.join(parent.select(on, *parent_cols), on, "inner")


def semi_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (``IN (subquery)``), each once."""
    return df.join(other, on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: str, keep_null_keys: bool = False) -> DataFrame:
    """``NOT IN (subquery)`` with explicit NULL handling: NULL keys are dropped unless asked for,
    and NULLs on the other side match nothing."""
    kept = df if keep_null_keys else df.where(F.col(on).isNotNull())
    return kept.join(other.where(F.col(on).isNotNull()).select(on), on, "left_anti")


def smallest_id_per_value(dim: DataFrame, value: str, id_col: str, cols: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``value``: the smallest ``id_col`` carrying it, with its ``cols``.

    A partial aggregate, so an alternate key shared by many rows is reduced map-side.
    """
    picked = (
        dim.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.min(F.struct(F.col(id_col), *[F.col(c) for c in cols])).alias("_pick"))
    )
    return picked.select(value, *[F.col(f"_pick.{c}").alias(c) for c in [id_col, *cols]])


def scalar_lookup(
    df: DataFrame, dim: DataFrame, key: str, id_col: str, cols: Sequence[str] = ()
) -> DataFrame:
    """Resolve ``key`` to the smallest matching id and its columns; no match gives NULLs."""
    return df.join(smallest_id_per_value(dim, key, id_col, cols), key, "left")


def bridge_join(
    left: DataFrame,
    bridge: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """Walk a many-to-many relation: distinct bridge pairs whose two ends are stored rows."""
    pairs = bridge.select(left_key, right_key).distinct()
    return pairs.join(left.select(left_key, *left_cols), left_key, "inner").join(
        right.select(right_key, *right_cols), right_key, "inner"
    ).select(left_key, right_key, *left_cols, *right_cols)


def count_by(df: DataFrame, key: str, counted: str, out: str, rows_out: str | None = None) -> DataFrame:
    """Non-NULL values of ``counted`` per ``key`` (NULL keys form a group), optionally all rows too."""
    aggs = [F.count(counted).alias(out)]
    if rows_out:
        aggs.append(F.count(F.lit(1)).alias(rows_out))
    return df.groupBy(key).agg(*aggs)


def count_where(df: DataFrame, cond: Column, out: str = "n") -> DataFrame:
    """Global ``COUNT(*)`` under a filter: one row, 0 when nothing matches."""
    return df.where(F.coalesce(cond, F.lit(False))).agg(F.count(F.lit(1)).alias(out))


def child_counts(
    parent: DataFrame, child: DataFrame, key: str, out: str, child_key: str | None = None
) -> DataFrame:
    """Every parent row with its number of children, 0 (never NULL) when it has none.

    Children are counted before the join; NULL or dangling references count nowhere.
    """
    ck = child_key or key
    counts = child.where(F.col(ck).isNotNull()).groupBy(F.col(ck).alias(key)).agg(
        F.count(F.lit(1)).alias(out)
    )
    return parent.join(counts, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def ranked(df: DataFrame, order_cols: Sequence[str], out: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order, computed without a single-task sort."""
    return consecutive_ids(df, order_cols, out)
