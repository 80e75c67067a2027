"""SQL access: the tables of a folder as temporary views, and the smart-home functions as
Spark SQL functions, so that analysts can write plain SQL against the same rules the jobs use.
Catalyst inlines the functions and decorrelates their subqueries into joins."""

from __future__ import annotations

from pyspark.sql import SparkSession

from keelson.sources.tables import TABLE_NAMES, read_table

SQL_FUNCTIONS = [
    # A device counts as named unless its name is exactly the default 'Device'.
    """CREATE OR REPLACE TEMPORARY FUNCTION is_named(name STRING) RETURNS BOOLEAN
       RETURN NOT COALESCE(name = 'Device', false)""",
    # Devices owned by the account carrying an email exactly (the smallest id), 0 when none.
    """CREATE OR REPLACE TEMPORARY FUNCTION device_count(e STRING) RETURNS BIGINT
       RETURN (SELECT COUNT(*) FROM devices d
               JOIN (SELECT email, MIN(account_id) AS account_id FROM accounts GROUP BY email) o
               ON d.account_id = o.account_id WHERE o.email = e)""",
    # Chip and name of the devices of one type and power source.
    """CREATE OR REPLACE TEMPORARY FUNCTION devices_by(t SMALLINT, p BOOLEAN)
       RETURNS TABLE (device_id BIGINT, chip_id STRING, device_name STRING)
       RETURN SELECT device_id, chip_id, device_name FROM devices WHERE device_type = t AND powered_by = p""",
    # Every account with its device count, 0 for accounts that own none.
    """CREATE OR REPLACE TEMPORARY FUNCTION devices_per_account()
       RETURNS TABLE (account_id BIGINT, email STRING, device_count BIGINT)
       RETURN SELECT a.account_id, a.email, COALESCE(c.n, 0) FROM accounts a
              LEFT JOIN (SELECT account_id, COUNT(*) AS n FROM devices GROUP BY account_id) c
              ON c.account_id = a.account_id""",
]


def register_views(spark: SparkSession, folder: str, names=TABLE_NAMES) -> None:
    """Register each stored table of ``folder`` as a temporary view under its own name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def register_functions(spark: SparkSession) -> None:
    """Create the smart-home SQL functions over the registered views."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
