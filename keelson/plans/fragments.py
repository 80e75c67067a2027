"""The vertically fragmented device store: ``device_info`` (name, description) and
``device_params`` (chip, type, power), sharing ``device_id``.

A write validates each row once for both fragments and commits both fragment versions
together; updates touch only the fragment holding the assigned columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators import constraints as con
from keelson.operators.fragments import presence, reassemble, write_bucketed
from keelson.operators.keys import first_in_group
from keelson.plans.common import CHANGE_ORDER, device_inserts, output_store
from keelson.sources.store import commit_tables, materialize
from keelson.sources.tables import Tables

INFO_COLUMNS = ["device_id", "device_name", "description"]
PARAMS_COLUMNS = ["device_id", "chip_id", "device_type", "powered_by"]
PARAMS_GUARDED = ["chip_id", "device_type", "powered_by"]


def refuse_guarded(assigned_columns: list[str]) -> None:
    """An update through the fragmented view may not assign chip, type or power."""
    hit = [c for c in assigned_columns if c in PARAMS_GUARDED]
    if hit:
        raise ValueError(f"update refused: it assigns guarded columns {hit}")


def reassemble_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Whole device rows from both fragments; ids present in only one fragment vanish."""
    t = Tables(spark, folder)
    return reassemble(t.device_info, t.device_params).select(
        "device_id", "device_name", "description", "chip_id", "device_type", "powered_by"
    )


def store_fragments(spark: SparkSession, folder: str, prefix: str, buckets: int, out_dir: str | None = None) -> tuple[str, str]:
    """Keep both fragments as catalog tables bucketed and sorted on the device id; returns their names.

    Writing them costs one shuffle each; every later reassembly reads matching buckets side by side.
    """
    t = Tables(spark, folder)
    store = output_store(spark, "stored-fragments", out_dir)
    names = f"{prefix}_info", f"{prefix}_params"
    for name, fragment in zip(names, (t.device_info, t.device_params)):
        write_bucketed(fragment.repartition(buckets, "device_id"), name, "device_id", buckets, store.path(name))
    return names


def reassemble_stored(spark: SparkSession, info: str, params: str) -> DataFrame:
    """Whole device rows from two fragments that ``store_fragments`` keeps, without a shuffle."""
    return reassemble(spark.table(info), spark.table(params)).select(
        "device_id", "device_name", "description", "chip_id", "device_type", "powered_by"
    )


REASSEMBLE_FRAGMENTS_SQL = """
SELECT i.device_id, i.device_name, i.description, p.chip_id, p.device_type, p.powered_by
FROM device_info i JOIN device_params p ON p.device_id = i.device_id
"""


def split_device_insert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Insert whole device rows through the fragmented view, each column group to its fragment."""
    t = Tables(spark, folder)
    batch = materialize(device_inserts(t.device_changes))
    ids = t.device_info.select("device_id").unionByName(t.device_params.select("device_id"))
    rows = con.present_flag(batch, "device_id", ids, "device_id", "_id_stored")
    rows = first_in_group(rows, ["device_id"], CHANGE_ORDER, "_first_id")
    rows = con.present_flag(rows, "chip_id", t.device_params, "chip_id", "_chip_stored")
    static = fx.first_failing(
        [
            ("duplicate_id", F.col("_id_stored") | ~F.col("_first_id")),
            ("chip", F.col("chip_id").isNull() | fx.longer_than("chip_id", fx.CHIP_LENGTH) | fx.not_upper("chip_id")),
            ("type", fx.not_in_domain("device_type", fx.DEVICE_TYPES)),
            ("name", fx.longer_than("device_name", fx.NAME_LENGTH)),
            ("duplicate_chip", F.col("_chip_stored")),
        ]
    )
    judged = rows.withColumn("reason", static)
    candidates = first_in_group(judged.where(F.col("reason").isNull()), ["chip_id"], CHANGE_ORDER, "_first_chip")
    admitted = candidates.withColumn(
        "reason", F.when(~F.col("_first_chip"), F.lit("duplicate_chip"))
    ).drop("_first_chip")
    decided = judged.where(F.col("reason").isNotNull()).unionByName(admitted)
    decided = decided.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    store = output_store(spark, "split-insert", out_dir)
    decisions = store.write(
        decided.select("change_id", "device_id", "status", "reason", *INFO_COLUMNS[1:], *PARAMS_COLUMNS[1:]),
        "decisions",
    )
    accepted = decisions.where(F.col("status") == "accepted")
    commit_tables(
        spark,
        f"{store.root}/next",
        {
            "device_info": t.device_info.select(*INFO_COLUMNS).unionByName(accepted.select(*INFO_COLUMNS)),
            "device_params": t.device_params.select(*PARAMS_COLUMNS).unionByName(accepted.select(*PARAMS_COLUMNS)),
        },
    )
    return decisions.select("change_id", "device_id", "status", "reason")


SPLIT_DEVICE_INSERT_SQL = """
WITH b AS (
  SELECT change_id, change_ts, device_id,
    CASE WHEN list_contains(set_columns, 'device_name') THEN device_name ELSE 'Device' END AS device_name,
    CASE WHEN list_contains(set_columns, 'chip_id') THEN chip_id END AS chip_id,
    CASE WHEN list_contains(set_columns, 'device_type') THEN device_type END AS device_type
  FROM (SELECT DISTINCT * FROM device_changes) WHERE op = 'insert'),
r AS (
  SELECT *, CASE
    WHEN device_id IN (SELECT device_id FROM device_info UNION ALL SELECT device_id FROM device_params)
      OR ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY change_ts, change_id) > 1 THEN 'duplicate_id'
    WHEN chip_id IS NULL OR length(chip_id) > 16 OR chip_id <> upper(chip_id) THEN 'chip'
    WHEN device_type IS NULL OR device_type NOT IN (1, 2, 3) THEN 'type'
    WHEN length(device_name) > 20 THEN 'name'
    WHEN chip_id IN (SELECT chip_id FROM device_params WHERE chip_id IS NOT NULL) THEN 'duplicate_chip' END AS r0
  FROM b),
c AS (SELECT change_id, ROW_NUMBER() OVER (PARTITION BY chip_id ORDER BY change_ts, change_id) AS k FROM r WHERE r0 IS NULL)
SELECT r.change_id, r.device_id,
  CASE WHEN r.r0 IS NULL AND c.k = 1 THEN 'accepted' ELSE 'rejected' END AS status,
  COALESCE(r.r0, CASE WHEN c.k > 1 THEN 'duplicate_chip' END) AS reason
FROM r LEFT JOIN c ON c.change_id = r.change_id
"""


def fragment_update(
    spark: SparkSession, folder: str, assigned: dict[str, Column], condition: Column, out_dir: str | None = None
) -> DataFrame:
    """Assign name or description where a condition on the info fragment holds; params stay untouched.

    Returns the whole info fragment after the update.  An update that assigns chip, type or power, or
    a column that may not be assigned at all, raises ValueError and writes nothing.
    """
    refuse_guarded(list(assigned))
    unknown = sorted(set(assigned) - set(INFO_COLUMNS[1:]))
    if unknown:
        raise ValueError(f"no such column to assign: {unknown}")
    hit = fx.is_true(condition)
    values = {name: F.when(hit, value).otherwise(F.col(name)) for name, value in assigned.items()}
    updated = Tables(spark, folder).device_info.withColumns(values)
    store = output_store(spark, "fragment-update", out_dir)
    return commit_tables(spark, store.root, {"device_info": updated.select(*INFO_COLUMNS)})["device_info"]


def fragment_describe_update(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Describe every even device id as 'Broken' in the info fragment; params stay untouched."""
    return fragment_update(spark, folder, {"description": F.lit("Broken")}, F.col("device_id") % 2 == 0, out_dir)


FRAGMENT_DESCRIBE_UPDATE_SQL = """
SELECT device_id, device_name, CASE WHEN device_id % 2 = 0 THEN 'Broken' ELSE description END AS description
FROM device_info
"""


def fragment_delete_broken(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete, from both fragments, every reassembled device described exactly 'Broken'."""
    t = Tables(spark, folder)
    targets = (
        reassemble(t.device_info.select("device_id", "description"), t.device_params.select("device_id"))
        .where(F.col("description") == F.lit("Broken"))
        .select("device_id")
    )
    store = output_store(spark, "fragment-delete", out_dir)
    written = commit_tables(
        spark,
        store.root,
        {
            "device_info": t.device_info.join(targets, "device_id", "left_anti"),
            "device_params": t.device_params.join(targets, "device_id", "left_anti"),
        },
    )
    return presence(written["device_info"], written["device_params"])


FRAGMENT_DELETE_BROKEN_SQL = """
WITH t AS (SELECT i.device_id FROM device_info i JOIN device_params p ON p.device_id = i.device_id
           WHERE i.description = 'Broken'),
i AS (SELECT device_id FROM device_info WHERE device_id NOT IN (SELECT device_id FROM t)),
p AS (SELECT device_id FROM device_params WHERE device_id NOT IN (SELECT device_id FROM t))
SELECT COALESCE(i.device_id, p.device_id) AS device_id, i.device_id IS NOT NULL AS in_info, p.device_id IS NOT NULL AS in_params
FROM i FULL OUTER JOIN p ON p.device_id = i.device_id
"""
