"""Validation jobs: the rows of the stored tables that break a column, row, key or reference rule.

Nothing here changes a table; each job lists violations so that a load or a repair can act on
them.  Column rules (NOT NULL, declared length, small-integer range) fail on NULL only for the
NOT NULL rule; row CHECK rules fail only when definitely false.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators import constraints as con
from keelson.sources.tables import Tables


def device_column_rules():
    return [
        ("chip_null", F.col("chip_id").isNull()),
        ("chip_length", fx.longer_than("chip_id", fx.CHIP_LENGTH)),
        ("name_length", fx.longer_than("device_name", fx.NAME_LENGTH)),
        ("type_null", F.col("device_type").isNull()),
        ("type_range", fx.outside("device_type", fx.TINYINT_MIN, fx.TINYINT_MAX)),
        ("description_length", fx.longer_than("description", fx.DESCRIPTION_LENGTH)),
    ]


def check_device_columns(spark: SparkSession, folder: str) -> DataFrame:
    """(device_id, violation) for NOT NULL, length and small-integer range rules of devices."""
    return con.violations_long(Tables(spark, folder).devices, ["device_id"], device_column_rules())


CHECK_DEVICE_COLUMNS_SQL = """
SELECT device_id, v AS violation FROM (
  SELECT device_id, 'chip_null' v FROM devices WHERE chip_id IS NULL
  UNION ALL SELECT device_id, 'chip_length' FROM devices WHERE length(chip_id) > 16
  UNION ALL SELECT device_id, 'name_length' FROM devices WHERE length(device_name) > 20
  UNION ALL SELECT device_id, 'type_null' FROM devices WHERE device_type IS NULL
  UNION ALL SELECT device_id, 'type_range' FROM devices WHERE device_type NOT BETWEEN 0 AND 255
  UNION ALL SELECT device_id, 'description_length' FROM devices WHERE length(description) > 100
) x
"""


def check_account_columns(spark: SparkSession, folder: str) -> DataFrame:
    """(account_id, violation) for the account table's column rules."""
    rules = [
        ("email_null", F.col("email").isNull()),
        ("email_length", fx.longer_than("email", fx.EMAIL_LENGTH)),
        ("last_login_null", F.col("last_login_date").isNull()),
        ("creator_null", F.col("creator_id").isNull()),
        ("users_limit_range", fx.outside("users_count_limit", fx.TINYINT_MIN, fx.TINYINT_MAX)),
        ("devices_limit_range", fx.outside("devices_limit", fx.TINYINT_MIN, fx.TINYINT_MAX)),
    ]
    return con.violations_long(Tables(spark, folder).accounts, ["account_id"], rules)


CHECK_ACCOUNT_COLUMNS_SQL = """
SELECT account_id, v AS violation FROM (
  SELECT account_id, 'email_null' v FROM accounts WHERE email IS NULL
  UNION ALL SELECT account_id, 'email_length' FROM accounts WHERE length(email) > 100
  UNION ALL SELECT account_id, 'last_login_null' FROM accounts WHERE last_login_date IS NULL
  UNION ALL SELECT account_id, 'creator_null' FROM accounts WHERE creator_id IS NULL
  UNION ALL SELECT account_id, 'users_limit_range' FROM accounts WHERE users_count_limit NOT BETWEEN 0 AND 255
  UNION ALL SELECT account_id, 'devices_limit_range' FROM accounts WHERE devices_limit NOT BETWEEN 0 AND 255
) x
"""


def check_device_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(device_id, violation) for the CHECK rules: upper-case chip ids and types 1, 2, 3."""
    rules = [
        ("chip_case", fx.not_upper("chip_id")),
        ("type_domain", ~F.col("device_type").isin(*fx.DEVICE_TYPES)),
    ]
    return con.violations_long(Tables(spark, folder).devices, ["device_id"], rules)


CHECK_DEVICE_ROWS_SQL = """
SELECT device_id, 'chip_case' AS violation FROM devices WHERE chip_id <> upper(chip_id)
UNION ALL SELECT device_id, 'type_domain' FROM devices WHERE device_type NOT IN (1, 2, 3)
"""


def check_account_shard_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with an email that fits neither shard: ending neither in '.ru' nor in '.com'."""
    accounts = Tables(spark, folder).accounts
    return accounts.where(F.col("email").isNotNull() & fx.shard_of("email").isNull()).select("account_id", "email")


CHECK_ACCOUNT_SHARD_SUFFIX_SQL = """
SELECT account_id, email FROM accounts
WHERE email IS NOT NULL AND NOT (email LIKE '%.ru' OR email LIKE '%.com')
"""


UNIQUE_KEYS = [
    ("accounts", "accounts.email", ["email"]),
    ("devices", "devices.chip_id", ["chip_id"]),
    ("members", "members.phone_number", ["phone_number"]),
    ("device_groups", "device_groups (email, group_name)", ["email", "group_name"]),
    ("account_members", "account_members (member_id, account_id)", ["member_id", "account_id"]),
    ("favourites", "favourites (member_id, device_id)", ["member_id", "device_id"]),
    ("group_devices", "group_devices (group_id, device_id)", ["group_id", "device_id"]),
]


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Values repeated in an alternate or composite key of the stored tables, with the count."""
    t = Tables(spark, folder)
    parts = [con.repeated_values(t.table(table), cols, name) for table, name, cols in UNIQUE_KEYS]
    return reduce(DataFrame.unionByName, parts)


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS key_name, concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, "
    f"COUNT(*) AS occurrences FROM {table} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
    for table, name, cols in UNIQUE_KEYS
)


def check_request_chips_against_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Requested chips that clash with a stored device ('stored') or another request ('batch')."""
    t = Tables(spark, folder)
    requests = (
        t.device_requests.select("request_id", "chip_id").dropDuplicates(["request_id"]).where(F.col("chip_id").isNotNull())
    )
    stored = con.present_flag(requests, "chip_id", t.devices, "chip_id", "_stored")
    flagged = con.repeat_flag(stored, ["chip_id"], "_batch")
    hits = F.array(
        F.when(F.col("_stored"), F.lit("stored")),
        F.when(F.col("_batch"), F.lit("batch")),
    )
    return flagged.select("request_id", "chip_id", F.explode(hits).alias("conflict")).where(
        F.col("conflict").isNotNull()
    )


CHECK_REQUEST_CHIPS_AGAINST_STORED_SQL = """
WITH r AS (SELECT DISTINCT request_id, chip_id FROM device_requests WHERE chip_id IS NOT NULL)
SELECT request_id, chip_id, 'stored' AS conflict FROM r WHERE chip_id IN (SELECT chip_id FROM devices WHERE chip_id IS NOT NULL)
UNION ALL
SELECT request_id, chip_id, 'batch' FROM r WHERE chip_id IN (SELECT chip_id FROM r GROUP BY chip_id HAVING COUNT(*) > 1)
"""


FOREIGN_KEYS = [
    ("devices", "account_id", "accounts", "account_id"),
    ("device_groups", "account_id", "accounts", "account_id"),
    ("account_members", "account_id", "accounts", "account_id"),
    ("accounts", "creator_id", "members", "member_id"),
    ("account_members", "member_id", "members", "member_id"),
    ("favourites", "member_id", "members", "member_id"),
    ("favourites", "device_id", "devices", "device_id"),
    ("group_devices", "device_id", "devices", "device_id"),
    ("group_devices", "group_id", "device_groups", "group_id"),
]


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(relation, missing_id, child_rows) for every reference that names no stored parent."""
    t = Tables(spark, folder)
    parts = [
        con.check_foreign_key(t.table(child), ccol, t.table(parent), pcol, f"{child}.{ccol}")
        for child, ccol, parent, pcol in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{ccol}' AS relation, {ccol} AS missing_id, COUNT(*) AS child_rows FROM {child} "
    f"WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {ccol}"
    for child, ccol, parent, pcol in FOREIGN_KEYS
)


def check_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with no member and groups with no device, where at least one is required."""
    t = Tables(spark, folder)
    return con.check_cardinality(t.accounts, "account_id", t.account_members, "account_id", "account").unionByName(
        con.check_cardinality(t.device_groups, "group_id", t.group_devices, "group_id", "group")
    )


CHECK_CARDINALITY_SQL = """
SELECT 'account' AS entity, account_id AS id FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM account_members m WHERE m.account_id = a.account_id)
UNION ALL
SELECT 'group', group_id FROM device_groups g
WHERE NOT EXISTS (SELECT 1 FROM group_devices l WHERE l.group_id = g.group_id)
"""
