"""Change feeds: take each change once, select by operation, judge assigned columns.

A feed may repeat a change (a replay carries the same id and identical values), so every job
first keeps one row per change id.  That is a hash aggregate with map-side combining, which
stays cheap even when one id is replayed many times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.scalar import assigned, assigns_any


def once_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per change id; rows equal in the id are copies, so any one of them will do."""
    return df.dropDuplicates([id_col])


def with_op(df: DataFrame, op: str, exact: bool = True) -> DataFrame:
    """Rows of one operation.  Case matters unless ``exact`` is false."""
    test = F.col("op") == F.lit(op) if exact else F.lower(F.col("op")) == F.lit(op.lower())
    return df.where(test)


def guard_status(
    immutable: Sequence[str], set_columns: str = "set_columns"
) -> Column:
    """True when a change assigns any guarded column, even to the value it already has."""
    return assigns_any(immutable, set_columns)


def assigned_flags(columns: Sequence[str], set_columns: str = "set_columns") -> dict[str, Column]:
    return {f"_set_{c}": assigned(c, set_columns) for c in columns}


@dataclass
class Result:
    """The outcome of a statement on one table: the next state and what moved."""

    table: DataFrame
    inserted: DataFrame | None = None
    deleted: DataFrame | None = None
    rejected: DataFrame | None = None


def latest_assignment(
    changes: DataFrame,
    key: str,
    column: str,
    order_cols: Sequence[str],
    set_columns: str = "set_columns",
) -> DataFrame:
    """Per key, the value of ``column`` from the latest change assigning it (NULL values kept).

    ``max_by`` over a struct keeps an assigned NULL and aggregates map-side before shuffling.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        changes.where(assigned(column, set_columns))
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(column).alias("v")), order).alias("_latest"))
        .select(key, F.col("_latest.v").alias(column), F.lit(True).alias(f"_has_{column}"))
    )
