"""Referential actions on a parent and a child table, for deletes and for key changes.

NO ACTION refuses when a target still has children; CASCADE carries the change into the
children; SET NULL detaches them; SET DEFAULT moves them to a default parent that must exist.
Targets and key mappings are small compared with the tables, but nothing here assumes so:
every step is a join on the key, never a collected list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.keys import order_struct

NO_ACTION, CASCADE, SET_NULL, SET_DEFAULT = "no_action", "cascade", "set_null", "set_default"
ACTIONS = (NO_ACTION, CASCADE, SET_NULL, SET_DEFAULT)


def distinct_targets(keys: DataFrame, key: str) -> DataFrame:
    return keys.where(F.col(key).isNotNull()).select(key).distinct()


def blockers(targets: DataFrame, child: DataFrame, key: str, fk: str, out: str) -> DataFrame:
    """Targets that still have children, with the number of children."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(key)).agg(F.count(F.lit(1)).alias(out))
    return targets.join(counts, key, "inner")


def _hit(child: DataFrame, targets: DataFrame, key: str, fk: str) -> DataFrame:
    marks = targets.select(F.col(key).alias(fk), F.lit(True).alias("_target"))
    return child.join(marks, fk, "left").withColumn("_target", F.coalesce(F.col("_target"), F.lit(False)))


def delete_parents(
    parent: DataFrame, child: DataFrame, targets: DataFrame, key: str, fk: str, action: str, default=None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next parent and child states for deleting ``targets``, and the affected child rows.

    Refusals (NO ACTION with blockers, SET DEFAULT without the default parent) are decided by
    the caller, which must run an action to learn whether any blocker exists.
    """
    parent_next = parent.join(targets, key, "left_anti")
    marked = _hit(child, targets, key, fk)
    affected = marked.where("_target").drop("_target")
    if action in (NO_ACTION, CASCADE):
        child_next = marked.where(~F.col("_target"))
    elif action == SET_NULL:
        child_next = marked.withColumn(fk, F.when(F.col("_target"), F.lit(None)).otherwise(F.col(fk)))
    elif action == SET_DEFAULT:
        child_next = marked.withColumn(fk, F.when(F.col("_target"), F.lit(default)).otherwise(F.col(fk)))
    else:
        raise ValueError(f"unknown referential action {action!r}")
    return parent_next, child_next.drop("_target").select(*child.columns), affected


def key_mapping(
    requests: DataFrame,
    parent: DataFrame,
    key: str,
    new_key: str,
    order_cols: Sequence[str],
    child: DataFrame | None = None,
    fk: str | None = None,
) -> DataFrame:
    """One row per old key: (old, new, status).

    Requests name a stored old key and a non-NULL new key; the latest request per old key wins.
    status is 'collision' when the new key is a stored key or the new key of another old key,
    else 'blocked' when a child still references the old key (only if ``child`` is given), else
    'applied'.
    """
    stored = parent.select(F.col(key).alias("old_key")).where(F.col("old_key").isNotNull())
    latest = (
        requests.where(F.col(key).isNotNull() & F.col(new_key).isNotNull())
        .groupBy(F.col(key).alias("old_key"))
        .agg(F.max_by(F.col(new_key), order_struct(order_cols)).alias("new_key"))
        .join(stored, "old_key", "left_semi")
    )
    shared = latest.groupBy("new_key").agg(F.count(F.lit(1)).alias("_uses"))
    stored_new = stored.select(F.col("old_key").alias("new_key")).distinct().withColumn("_stored", F.lit(True))
    mapped = latest.join(shared, "new_key", "left").join(stored_new, "new_key", "left")
    collision = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_uses") > 1)
    status = F.when(collision, F.lit("collision"))
    if child is not None:
        owners = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("old_key")).distinct()
        mapped = mapped.join(owners.withColumn("_owns", F.lit(True)), "old_key", "left")
        status = status.when(F.coalesce(F.col("_owns"), F.lit(False)), F.lit("blocked"))
    status = status.otherwise(F.lit("applied"))
    return mapped.select(
        F.col("old_key").alias(f"old_{key}"), F.col("new_key").alias(f"new_{key}"), status.alias("status")
    )


def rekey_parents(
    parent: DataFrame, child: DataFrame, applied: DataFrame, key: str, fk: str, action: str, default=None
) -> tuple[DataFrame, DataFrame]:
    """Next parent and child states for applied (old, new) key pairs under ``action``."""
    pairs = applied.select(F.col(f"old_{key}").alias(key), F.col(f"new_{key}").alias("_new"))
    parent_next = parent.join(pairs, key, "left").withColumn(key, F.coalesce(F.col("_new"), F.col(key))).drop("_new")
    child_pairs = pairs.select(F.col(key).alias(fk), "_new")
    marked = child.join(child_pairs, fk, "left")
    hit = F.col("_new").isNotNull()
    if action == CASCADE:
        value = F.when(hit, F.col("_new")).otherwise(F.col(fk))
    elif action == SET_NULL:
        value = F.when(hit, F.lit(None)).otherwise(F.col(fk))
    elif action == SET_DEFAULT:
        value = F.when(hit, F.lit(default)).otherwise(F.col(fk))
    elif action == NO_ACTION:
        value = F.col(fk)
    else:
        raise ValueError(f"unknown referential action {action!r}")
    child_next = marked.withColumn(fk, value.cast(child.schema[fk].dataType)).select(*child.columns)
    return parent_next.select(*parent.columns), child_next
