"""Updates and deletes computed as the next table state.

Parquet tables take no UPDATE, DELETE or MERGE, so each statement is a projection or an
anti-join producing the next version, written to a new folder by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.scalar import is_true
from keelson.operators.changes import Result


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> Result:
    """Assign columns on rows where ``cond`` is true (unknown leaves the row alone)."""
    hit = is_true(cond)
    table = df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})
    return Result(table=table, inserted=table.where(hit), deleted=df.where(hit))


def update_from(
    df: DataFrame, source: DataFrame, on: str, cols: Sequence[str]
) -> Result:
    """Joined update: matched rows take the source values, a matched NULL included.

    The source must hold each key once, or the join would multiply rows; callers reduce it first.
    """
    src = source.select(on, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    joined = df.join(src, on, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    table = joined.withColumns({c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols})
    dropped = ["_matched", *[f"_new_{c}" for c in cols]]
    return Result(table=table.drop(*dropped), inserted=table.where(hit).drop(*dropped))


def delete_where(df: DataFrame, cond: Column) -> Result:
    """Delete rows where ``cond`` is true; an unknown condition keeps the row."""
    hit = is_true(cond)
    return Result(table=df.where(~hit), deleted=df.where(hit))


def delete_keys(df: DataFrame, keys: DataFrame, on: str) -> Result:
    """Delete rows whose key is named by ``keys`` (``WHERE key IN (subquery)``)."""
    named = keys.where(F.col(on).isNotNull()).select(on).distinct()
    return Result(
        table=df.join(named, on, "left_anti"),
        deleted=df.join(named, on, "left_semi"),
    )
