"""Key issuing jobs: consecutive surrogate keys, random identifiers and a batch counter.

Keys are issued by the distributed numbering in ``keelson.operators.keys`` and written before
anything reuses them, so a recomputation can never hand out different values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators.changes import once_per_id
from keelson.operators.changes import with_op
from keelson.operators.constraints import present_flag
from keelson.operators.keys import consecutive_ids, first_in_group
from keelson.plans.common import REQUEST_ORDER, max_id, output_store
from keelson.sources.store import commit_tables, materialize
from keelson.sources.tables import Tables
from keelson.streaming.ledger import BatchLedger


def identity_keys(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Consecutive device keys for the request batch, continuing after the stored high-water
    mark in (received_ts, request_id) order; the new mark is persisted with the keys."""
    t = Tables(spark, folder)
    requests = once_per_id(t.device_requests.select("request_id", "received_ts"), "request_id")
    mark = max_id(t.devices, "device_id")
    keyed = consecutive_ids(requests, REQUEST_ORDER, "device_id", start=mark)
    store = output_store(spark, "identity-keys", out_dir)
    written = store.write(keyed.select("request_id", "device_id"), "keys")
    high = written.agg(F.max("device_id").alias("last_id")).select(
        F.lit("devices").alias("table_name"), F.coalesce(F.col("last_id"), F.lit(mark)).alias("last_id")
    )
    commit_tables(spark, f"{store.root}/mark", {"high_water_mark": high})
    return written


IDENTITY_KEYS_SQL = """
SELECT request_id, (SELECT COALESCE(MAX(device_id), 0) FROM devices)
  + ROW_NUMBER() OVER (ORDER BY received_ts, request_id) AS device_id
FROM (SELECT DISTINCT request_id, received_ts FROM device_requests)
"""


def guid_keys(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A random version-4 identifier per request, written once so every later use sees it."""
    requests = once_per_id(Tables(spark, folder).device_requests.select("request_id"), "request_id")
    store = output_store(spark, "guid-keys", out_dir)
    return store.write(requests.withColumn("guid", fx.uuid4()), "keys")


def sequence_keys_by_day(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Number daily request batches from one counter that never restarts.

    Days are taken in date order and rows in (received_ts, request_id) order inside a day, so
    the counter equals one numbering of all rows in that order; the counter value after each
    day is persisted as that batch's mark.
    """
    requests = once_per_id(Tables(spark, folder).device_requests.select("request_id", "received_ts"), "request_id")
    numbered = consecutive_ids(requests.withColumn("batch_date", F.to_date("received_ts")), REQUEST_ORDER, "seq")
    store = output_store(spark, "sequence-keys", out_dir)
    written = store.write(numbered.select("request_id", "batch_date", "seq"), "keys")
    marks = written.groupBy("batch_date").agg(F.max("seq").alias("counter_after"))
    commit_tables(spark, f"{store.root}/counter", {"counter_by_batch": marks})
    return written


SEQUENCE_KEYS_BY_DAY_SQL = """
SELECT request_id, CAST(received_ts AS DATE) AS batch_date, ROW_NUMBER() OVER (ORDER BY received_ts, request_id) AS seq
FROM (SELECT DISTINCT request_id, received_ts FROM device_requests)
"""


LOAD_ORDER = ["loaded_ts", "source", "row_id"]


def _rows_to_load(t: Tables) -> DataFrame:
    """Requests, which draw an id, and inserts of the change feed, which bring one."""
    requests = once_per_id(t.device_requests.select("request_id", "received_ts"), "request_id")
    changes = with_op(once_per_id(t.device_changes.select("change_id", "change_ts", "op", "device_id"), "change_id"), "insert")
    drawing = requests.select(
        F.lit("request").alias("source"), F.col("request_id").alias("row_id"), F.lit(None).cast("bigint").alias("device_id"),
        F.col("received_ts").alias("loaded_ts"),
    )
    bringing = changes.select(F.lit("change").alias("source"), F.col("change_id").alias("row_id"), "device_id", F.col("change_ts").alias("loaded_ts"))
    return drawing.unionByName(bringing)


def run_sequence_load(spark: SparkSession, folder: str, work_dir: str, until: dt.date | None = None) -> BatchLedger:
    """Load the days after those of the last run, up to ``until`` (left out: all there are).

    A run starts from the counter that the last one saved and from the ids that are held by then, so
    it makes no difference how the days are cut into runs.  The counter after each day is kept too.
    A run that was stopped before it committed is done again from the same state.
    """
    ledger = BatchLedger(spark, work_dir)
    last = ledger.latest_batch()
    run, counter, through = 0, 0, None
    if last is not None:
        run = last + 1
        counter, through = ledger.read_state(ledger.latest_state(), "counter").first()
    day = F.to_date("loaded_ts")
    rows = _rows_to_load(Tables(spark, folder)).withColumn("day", day)
    if through is not None:
        rows = rows.where(F.col("day") > F.lit(through))
    if until is not None:
        rows = rows.where(F.col("day") <= F.lit(until))
    rows = materialize(rows)
    drawn = consecutive_ids(rows.where("source = 'request'").drop("device_id"), LOAD_ORDER, "device_id", start=counter)
    numbered = materialize(rows.where("source = 'change'").unionByName(drawn))
    judged = first_in_group(numbered, ["device_id"], LOAD_ORDER, "_first")
    if last is not None:
        held = ledger.read_parts("rows", 0, last).where("status = 'loaded'")
        judged = present_flag(judged, "device_id", held, "device_id", "_held")
        judged = judged.withColumn("_first", F.col("_first") & ~F.col("_held"))
    status = F.when(F.col("_first"), F.lit("loaded")).otherwise(F.lit("refused")).alias("status")
    ledger.write_part("rows", run, judged.select("source", "row_id", "device_id", status))
    spent = numbered.where("source = 'request'").groupBy("day").agg(F.max("device_id").alias("counter_after"))
    ledger.write_part("counter_by_day", run, spent)
    after = numbered.agg(
        F.coalesce(F.max(F.when(F.col("source") == "request", F.col("device_id"))), F.lit(counter)).alias("counter"),
        F.coalesce(F.max("day"), F.lit(through).cast("date")).alias("through"),
    )
    ledger.write_state(run, {"counter": after})
    ledger.commit(run, ledger.state_dir(run))
    return ledger


def sequence_keyed_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fill a device table keyed by a sequence: rows that bring an id keep it, the others draw the next value.

    Rows load by time, of equal times changes first.  One whose id an earlier row holds is refused.
    """
    ledger = run_sequence_load(spark, folder, output_store(spark, "sequence-load", out_dir).root)
    return ledger.read_parts("rows", 0, ledger.latest_batch())


SEQUENCE_KEYED_LOAD_SQL = """
WITH r AS (
  SELECT 'request' AS source, request_id AS row_id, received_ts AS ts, ROW_NUMBER() OVER (ORDER BY received_ts, request_id) AS device_id
  FROM (SELECT DISTINCT request_id, received_ts FROM device_requests)
  UNION ALL SELECT 'change', change_id, change_ts, device_id
  FROM (SELECT DISTINCT change_id, change_ts, device_id FROM device_changes WHERE op = 'insert'))
SELECT source, row_id, device_id, CASE WHEN ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY ts, source, row_id) = 1
  THEN 'loaded' ELSE 'refused' END AS status FROM r
"""
