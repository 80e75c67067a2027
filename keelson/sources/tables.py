"""Reading the smart-home tables.

Each stored table is one Parquet dataset named ``<name>.parquet`` under a folder.  Reads are
plain ``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_COLUMNS = [
    "account_id",
    "email",
    "users_count_limit",
    "devices_limit",
    "create_date",
    "last_login_date",
    "creator_id",
]
DEVICE_COLUMNS = [
    "device_id",
    "chip_id",
    "device_name",
    "device_type",
    "powered_by",
    "account_id",
    "description",
]

DEVICE_SCHEMA = (
    "device_id bigint, chip_id string, device_name string, device_type smallint, "
    "powered_by boolean, account_id bigint, description string"
)
ACCOUNT_SCHEMA = (
    "account_id bigint, email string, users_count_limit smallint, devices_limit smallint, "
    "create_date date, last_login_date date, creator_id bigint"
)
DEVICE_CHANGES_SCHEMA = (
    "change_id bigint, change_ts timestamp_ntz, op string, device_id bigint, "
    "set_columns array<string>, device_name string, chip_id string, device_type smallint, "
    "powered_by boolean, account_id bigint, description string"
)
ACCOUNT_CHANGES_SCHEMA = (
    "change_id bigint, change_ts timestamp_ntz, op string, account_id bigint, email string, "
    "set_columns array<string>, devices_limit smallint, users_count_limit smallint, "
    "new_account_id bigint"
)
DEVICE_REQUESTS_SCHEMA = (
    "request_id bigint, received_ts timestamp_ntz, request_ts timestamp_ntz, email string, "
    "device_name string, chip_id string, device_type smallint"
)

TABLE_NAMES = [
    "accounts",
    "members",
    "devices",
    "device_requests",
    "device_changes",
    "account_changes",
    "device_groups",
    "account_members",
    "favourites",
    "group_devices",
    "device_info",
    "device_params",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; works for the other store in a two-store join too."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one store folder: ``Tables(spark, folder).devices``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame; resolved once per instance, since every resolution lists
        the files and reads a footer on the driver."""
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]
