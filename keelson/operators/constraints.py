"""Constraint checks re-aimed as validation jobs that return the offending rows.

Parquet enforces no NOT NULL, CHECK, key or reference, so each rule becomes a set-based query.
Column rules and CHECK rules differ on NULL: NOT NULL fails on NULL, while a CHECK fails only
when definitely false.  Repeat and reference checks are aggregated per key before any join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.scalar import assigned, is_true


def apply_defaults(
    batch: DataFrame,
    columns: Sequence[str],
    defaults: Mapping[str, object],
    set_columns: str = "set_columns",
) -> DataFrame:
    """Give every column the batch does not assign its default (NULL without one).

    An assigned column keeps its value even when that value is NULL: defaults apply to omitted
    columns, not to explicit NULLs.
    """
    out = {}
    for c in columns:
        default = defaults.get(c)
        fallback = default if isinstance(default, Column) else F.lit(default)
        out[c] = F.when(assigned(c, set_columns), F.col(c)).otherwise(fallback.cast(batch.schema[c].dataType))
    return batch.withColumns(out)


def violations_long(df: DataFrame, id_cols: Sequence[str], rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per (row id, broken rule); a rule is broken when its condition is true."""
    hits = F.array(*[F.when(is_true(cond), F.lit(name)) for name, cond in rules])
    return (
        df.select(*id_cols, F.explode(hits).alias("violation"))
        .where(F.col("violation").isNotNull())
    )


def repeated_values(df: DataFrame, key_cols: Sequence[str], key_name: str) -> DataFrame:
    """Values of a (possibly composite) key held by more than one row, with the count.

    ``key_value`` is the value, or the parts joined by '|' with integers in decimal.  Values with
    a NULL part are ignored, as a unique constraint ignores them.
    """
    not_null = F.lit(True)
    for c in key_cols:
        not_null = not_null & F.col(c).isNotNull()
    counts = df.where(not_null).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("occurrences"))
    value = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(key_name).alias("key_name"), value.alias("key_value"), "occurrences"
    )


def repeat_flag(df: DataFrame, key_cols: Sequence[str], flag: str) -> DataFrame:
    """Flag every row whose non-NULL key value is shared with another row of ``df``."""
    not_null = F.lit(True)
    for c in key_cols:
        not_null = not_null & F.col(c).isNotNull()
    counts = (
        df.where(not_null).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_repeats"))
        .where(F.col("_repeats") > 1)
        .select(*key_cols, F.lit(True).alias(flag))
    )
    return df.join(counts, list(key_cols), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def present_flag(df: DataFrame, col: str, other: DataFrame, other_col: str, flag: str) -> DataFrame:
    """Flag rows whose ``col`` equals some non-NULL ``other_col`` value (exact comparison)."""
    keys = (
        other.where(F.col(other_col).isNotNull())
        .select(F.col(other_col).alias(col))
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return df.join(keys, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def check_foreign_key(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str
) -> DataFrame:
    """Dangling references: (relation, missing_id, child_rows).  NULL references pass."""
    counts = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("missing_id"))
    return counts.join(parents, "missing_id", "left_anti").select(
        F.lit(relation).alias("relation"), "missing_id", "child_rows"
    )


def check_cardinality(
    parent: DataFrame, parent_key: str, child: DataFrame, child_key: str, entity: str
) -> DataFrame:
    """Parent rows with no child row at all, where the model demands at least one."""
    links = child.where(F.col(child_key).isNotNull()).select(F.col(child_key).alias(parent_key))
    return parent.join(links, parent_key, "left_anti").select(
        F.lit(entity).alias("entity"), F.col(parent_key).alias("id")
    )
