"""Pieces shared by the jobs: change batches with defaults, output stores and small scalars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators.changes import once_per_id, with_op
from keelson.operators.constraints import apply_defaults
from keelson.sources.store import Store, new_work_dir

DEVICE_VALUE_COLUMNS = ["device_name", "chip_id", "device_type", "powered_by", "account_id", "description"]
DEVICE_DEFAULTS = {
    "device_name": fx.DEFAULT_DEVICE_NAME,
    "powered_by": fx.DEFAULT_POWERED_BY,
    "description": fx.DEFAULT_DESCRIPTION,
}
CHANGE_ORDER = ["change_ts", "change_id"]
REQUEST_ORDER = ["received_ts", "request_id"]


def output_store(spark: SparkSession, label: str, out_dir: str | None) -> Store:
    """Where a job writes its new table versions: the given folder or a fresh work folder."""
    return Store(spark, out_dir or new_work_dir(spark, label))


def device_inserts(device_changes: DataFrame) -> DataFrame:
    """The insert batch of a device change feed: op exactly 'insert', once per change id,
    with the table defaults in every column the insert does not assign."""
    inserts = with_op(once_per_id(device_changes, "change_id"), "insert")
    return apply_defaults(inserts, DEVICE_VALUE_COLUMNS, DEVICE_DEFAULTS)


def device_updates(device_changes: DataFrame) -> DataFrame:
    return with_op(once_per_id(device_changes, "change_id"), "update")


def scalar_value(df: DataFrame, default=None):
    """The single value of a one-row, one-column aggregate, fetched to the driver."""
    row = df.first()
    value = row[0] if row is not None else None
    return default if value is None else value


def max_id(df: DataFrame, col: str) -> int:
    """The largest stored id (0 for an empty table): one number, aggregated on the executors."""
    return int(scalar_value(df.agg(F.max(col)), 0))
