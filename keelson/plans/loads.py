"""Insert and update jobs on single tables: defaults, auto-naming, guarded and restricted
updates, checked loads (all-or-nothing or with quarantine) and derived tables.

Each job writes the next version of the tables it changes into a fresh folder (or the one it
is given) and returns the rows the caller asked for, read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators import constraints as con
from keelson.operators.changes import latest_assignment, once_per_id, with_op
from keelson.operators.keys import consecutive_ids, first_in_group
from keelson.operators.mutations import update_from
from keelson.plans.common import (
    CHANGE_ORDER,
    DEVICE_VALUE_COLUMNS,
    device_inserts,
    device_updates,
    output_store,
    scalar_value,
)
from keelson.sources.store import commit_tables
from keelson.sources.tables import ACCOUNT_COLUMNS, DEVICE_COLUMNS, Tables

DEVICE_GUARDED = ["chip_id", "device_type", "powered_by"]


def apply_device_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Device inserts with the table defaults in every omitted column; assigned NULLs stay."""
    batch = device_inserts(Tables(spark, folder).device_changes)
    return batch.select("change_id", "device_id", *DEVICE_VALUE_COLUMNS)


APPLY_DEVICE_DEFAULTS_SQL = """
SELECT change_id, device_id,
  CASE WHEN list_contains(set_columns, 'device_name') THEN device_name ELSE 'Device' END AS device_name,
  CASE WHEN list_contains(set_columns, 'chip_id') THEN chip_id END AS chip_id,
  CASE WHEN list_contains(set_columns, 'device_type') THEN device_type END AS device_type,
  CASE WHEN list_contains(set_columns, 'powered_by') THEN powered_by ELSE false END AS powered_by,
  CASE WHEN list_contains(set_columns, 'account_id') THEN account_id END AS account_id,
  CASE WHEN list_contains(set_columns, 'description') THEN description ELSE '' END AS description
FROM (SELECT DISTINCT * FROM device_changes) WHERE op = 'insert'
"""


def auto_name_new_devices(spark: SparkSession, folder: str) -> DataFrame:
    """New devices named exactly 'Device' become 'Device <id>'; other names, NULL too, stay."""
    batch = device_inserts(Tables(spark, folder).device_changes)
    return batch.select("change_id", "device_id", fx.auto_name("device_name", "device_id").alias("device_name"))


AUTO_NAME_NEW_DEVICES_SQL = """
WITH b AS (
  SELECT change_id, device_id,
    CASE WHEN list_contains(set_columns, 'device_name') THEN device_name ELSE 'Device' END AS n
  FROM (SELECT DISTINCT * FROM device_changes) WHERE op = 'insert')
SELECT change_id, device_id, CASE WHEN n = 'Device' THEN 'Device ' || CAST(device_id AS VARCHAR) ELSE n END AS device_name
FROM b
"""


def guarded_device_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each device update judged alone: refused when it assigns chip, type or power."""
    t = Tables(spark, folder)
    updates = device_updates(t.device_changes)
    stored = con.present_flag(updates, "device_id", t.devices, "device_id", "_stored")
    status = (
        F.when(fx.assigns_any(DEVICE_GUARDED), F.lit("refused"))
        .when(~F.col("_stored"), F.lit("no_match"))
        .otherwise(F.lit("applied"))
    )
    return stored.select("change_id", "device_id", status.alias("status"))


GUARDED_DEVICE_UPDATES_SQL = """
SELECT change_id, device_id,
  CASE WHEN list_has_any(set_columns, ['chip_id', 'device_type', 'powered_by']) THEN 'refused'
       WHEN device_id NOT IN (SELECT device_id FROM devices) THEN 'no_match' ELSE 'applied' END AS status
FROM (SELECT DISTINCT * FROM device_changes) WHERE op = 'update'
"""


def restricted_account_update(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Account updates where only devices_limit may change; id or email updates are refused."""
    t = Tables(spark, folder)
    updates = with_op(once_per_id(t.account_changes, "change_id"), "update")
    reason = fx.first_failing(
        [
            ("immutable_column", fx.assigns_any(["account_id", "email"])),
            ("limit_range", fx.assigned("devices_limit") & fx.outside("devices_limit", fx.TINYINT_MIN, fx.TINYINT_MAX)),
        ]
    )
    judged = updates.withColumn("reason", reason)
    latest = latest_assignment(judged.where(F.col("reason").isNull()), "account_id", "devices_limit", CHANGE_ORDER)
    result = update_from(t.accounts, latest.drop("_has_devices_limit"), "account_id", ["devices_limit"])
    store = output_store(spark, "restricted-account-update", out_dir)
    written = commit_tables(
        spark,
        store.root,
        {
            "accounts": result.table.select(*ACCOUNT_COLUMNS),
            "refused": judged.where(F.col("reason").isNotNull()).select("change_id", "account_id", "reason"),
        },
    )
    return written["accounts"].select("account_id", "devices_limit")


RESTRICTED_ACCOUNT_UPDATE_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_changes WHERE op = 'update'),
ok AS (SELECT * FROM u WHERE NOT list_has_any(set_columns, ['account_id', 'email'])
        AND list_contains(set_columns, 'devices_limit')
        AND (devices_limit IS NULL OR devices_limit BETWEEN 0 AND 255)),
last AS (SELECT account_id, arg_max_null(devices_limit, (change_ts, change_id)) AS v, true AS hit
         FROM (SELECT account_id, devices_limit, change_ts, change_id FROM ok) GROUP BY account_id)
SELECT a.account_id, CASE WHEN l.hit THEN l.v ELSE a.devices_limit END AS devices_limit
FROM accounts a LEFT JOIN last l ON l.account_id = a.account_id
"""


def restricted_device_update(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Device updates where only the name may change; id, chip, type or owner updates are refused."""
    t = Tables(spark, folder)
    updates = device_updates(t.device_changes)
    judged = updates.withColumn(
        "reason",
        F.when(fx.assigns_any(["device_id", "chip_id", "device_type", "account_id"]), F.lit("immutable_column")),
    )
    latest = latest_assignment(judged.where(F.col("reason").isNull()), "device_id", "device_name", CHANGE_ORDER)
    result = update_from(t.devices, latest.drop("_has_device_name"), "device_id", ["device_name"])
    store = output_store(spark, "restricted-device-update", out_dir)
    written = commit_tables(
        spark,
        store.root,
        {
            "devices": result.table.select(*DEVICE_COLUMNS),
            "refused": judged.where(F.col("reason").isNotNull()).select("change_id", "device_id", "reason"),
        },
    )
    return written["devices"].select("device_id", "device_name")


RESTRICTED_DEVICE_UPDATE_SQL = """
WITH u AS (SELECT DISTINCT * FROM device_changes WHERE op = 'update'),
ok AS (SELECT * FROM u WHERE NOT list_has_any(set_columns, ['device_id', 'chip_id', 'device_type', 'account_id'])
        AND list_contains(set_columns, 'device_name')),
last AS (SELECT device_id, arg_max_null(device_name, (change_ts, change_id)) AS v, true AS hit
         FROM (SELECT device_id, device_name, change_ts, change_id FROM ok) GROUP BY device_id)
SELECT d.device_id, CASE WHEN l.hit THEN l.v ELSE d.device_name END AS device_name
FROM devices d LEFT JOIN last l ON l.device_id = d.device_id
"""


def insert_devices_if_account(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Device inserts whose account exists are stored; the others are reported 'no_account'."""
    t = Tables(spark, folder)
    batch = device_inserts(t.device_changes)
    known = con.present_flag(batch, "account_id", t.accounts, "account_id", "_known")
    judged = known.withColumn("status", F.when(F.col("_known"), F.lit("inserted")).otherwise(F.lit("no_account")))
    store = output_store(spark, "insert-devices-if-account", out_dir)
    decisions = store.write(judged.select("change_id", "device_id", "account_id", "status"), "decisions")
    inserted = judged.where(F.col("status") == "inserted").select(*DEVICE_COLUMNS)
    commit_tables(spark, f"{store.root}/next", {"devices": t.devices.select(*DEVICE_COLUMNS).unionByName(inserted)})
    return decisions


INSERT_DEVICES_IF_ACCOUNT_SQL = """
SELECT change_id, device_id,
  CASE WHEN list_contains(set_columns, 'account_id') THEN account_id END AS account_id,
  CASE WHEN list_contains(set_columns, 'account_id') AND account_id IN (SELECT account_id FROM accounts)
       THEN 'inserted' ELSE 'no_account' END AS status
FROM (SELECT DISTINCT * FROM device_changes) WHERE op = 'insert'
"""


def _device_load_violations(t: Tables) -> DataFrame:
    """The device insert batch with its sorted list of broken rules."""
    batch = device_inserts(t.device_changes)
    flagged = con.present_flag(batch, "device_id", t.devices, "device_id", "_id_stored")
    flagged = con.repeat_flag(flagged, ["device_id"], "_id_repeat")
    flagged = con.present_flag(flagged, "chip_id", t.devices, "chip_id", "_chip_stored")
    flagged = con.repeat_flag(flagged, ["chip_id"], "_chip_repeat")
    accounts = t.accounts.select(F.col("account_id").alias("_acc")).distinct()
    flagged = flagged.join(accounts, F.col("account_id") == F.col("_acc"), "left")
    rules = [
        ("id_taken", F.col("_id_stored") | F.col("_id_repeat")),
        ("chip_null", F.col("chip_id").isNull()),
        ("chip_length", fx.longer_than("chip_id", fx.CHIP_LENGTH)),
        ("chip_case", fx.not_upper("chip_id")),
        ("chip_taken", F.col("_chip_stored") | F.col("_chip_repeat")),
        ("type_domain", fx.not_in_domain("device_type", fx.DEVICE_TYPES)),
        ("name_length", fx.longer_than("device_name", fx.NAME_LENGTH)),
        ("account_missing", F.col("account_id").isNotNull() & F.col("_acc").isNull()),
    ]
    return flagged.withColumn("violations", fx.sorted_violations(rules))


def checked_device_load_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load device inserts, keeping good rows and quarantining bad ones with every broken rule."""
    t = Tables(spark, folder)
    judged = _device_load_violations(t).withColumn(
        "status", F.when(F.size("violations") == 0, F.lit("loaded")).otherwise(F.lit("rejected"))
    )
    store = output_store(spark, "checked-device-load", out_dir)
    decisions = store.write(judged.select("change_id", "status", "violations", *DEVICE_COLUMNS), "decisions")
    loaded = decisions.where(F.col("status") == "loaded").select(*DEVICE_COLUMNS)
    commit_tables(
        spark,
        f"{store.root}/next",
        {
            "devices": t.devices.select(*DEVICE_COLUMNS).unionByName(loaded),
            "quarantine": decisions.where(F.col("status") == "rejected"),
        },
    )
    return decisions.select("change_id", "status", "violations")


def checked_device_load_strict(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load device inserts all or nothing: one bad row refuses the whole batch."""
    t = Tables(spark, folder)
    judged = _device_load_violations(t)
    store = output_store(spark, "checked-device-load-strict", out_dir)
    batch = store.write(judged.select("violations", *DEVICE_COLUMNS), "batch")
    summary = batch.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(F.size("violations") > 0, F.lit(1))).alias("bad_rows"),
    )
    bad = scalar_value(summary.select("bad_rows"), 0)
    devices = t.devices.select(*DEVICE_COLUMNS)
    if bad == 0:
        devices = devices.unionByName(batch.select(*DEVICE_COLUMNS))
    commit_tables(spark, f"{store.root}/next", {"devices": devices})
    return summary.select(
        "batch_rows",
        "bad_rows",
        F.when(F.col("bad_rows") == 0, F.col("batch_rows")).otherwise(F.lit(0)).cast("bigint").alias("loaded"),
    )


def account_inserts(account_changes: DataFrame) -> DataFrame:
    """The account insert batch with defaults: limits 5, creation date the day of the change."""
    inserts = with_op(once_per_id(account_changes, "change_id"), "insert")
    return con.apply_defaults(
        inserts,
        ["email", "devices_limit", "users_count_limit"],
        {"devices_limit": fx.DEFAULT_DEVICES_LIMIT, "users_count_limit": fx.DEFAULT_USERS_COUNT_LIMIT},
    ).withColumn("create_date", F.to_date("change_ts"))


def _account_load_violations(t: Tables) -> DataFrame:
    batch = account_inserts(t.account_changes)
    flagged = con.present_flag(batch, "account_id", t.accounts, "account_id", "_id_stored")
    flagged = con.repeat_flag(flagged, ["account_id"], "_id_repeat")
    flagged = con.present_flag(flagged, "email", t.accounts, "email", "_email_stored")
    flagged = con.repeat_flag(flagged, ["email"], "_email_repeat")
    rules = [
        ("id_null", F.col("account_id").isNull()),
        ("id_taken", F.col("_id_stored") | F.col("_id_repeat")),
        ("email_null", F.col("email").isNull()),
        ("email_length", fx.longer_than("email", fx.EMAIL_LENGTH)),
        ("email_taken", F.col("_email_stored") | F.col("_email_repeat")),
        (
            "limit_range",
            fx.is_true(fx.outside("devices_limit", fx.TINYINT_MIN, fx.TINYINT_MAX))
            | fx.is_true(fx.outside("users_count_limit", fx.TINYINT_MIN, fx.TINYINT_MAX)),
        ),
    ]
    return flagged.withColumn("violations", fx.sorted_violations(rules)).withColumn(
        "status", F.when(F.size("violations") == 0, F.lit("loaded")).otherwise(F.lit("rejected"))
    )


def loaded_account_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("status") == "loaded").select(
        "account_id",
        "email",
        "users_count_limit",
        "devices_limit",
        "create_date",
        F.lit(None).cast("date").alias("last_login_date"),
        F.lit(None).cast("bigint").alias("creator_id"),
    )


def checked_account_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load account inserts with defaults and every check; bad rows go to quarantine."""
    t = Tables(spark, folder)
    judged = _account_load_violations(t)
    store = output_store(spark, "checked-account-load", out_dir)
    decisions = store.write(
        judged.select(
            "change_id", "status", "violations", "account_id", "email", "users_count_limit", "devices_limit", "create_date"
        ),
        "decisions",
    )
    commit_tables(
        spark,
        f"{store.root}/next",
        {
            "accounts": t.accounts.select(*ACCOUNT_COLUMNS).unionByName(loaded_account_rows(decisions)),
            "quarantine": decisions.where(F.col("status") == "rejected"),
        },
    )
    return decisions.select("change_id", "status", "violations")


def limits_state(accounts: DataFrame) -> DataFrame:
    """Per non-NULL email: how many rows hold it, and the limit when exactly one does."""
    return (
        accounts.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("holders"), F.first("users_count_limit").alias("users_count_limit"))
        .withColumn("users_count_limit", F.when(F.col("holders") == 1, F.col("users_count_limit")))
    )


def account_limits_materialized(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The (email, users_count_limit) view stored as a table unique on email.

    Emails held by several rows would break the unique key; they are kept out and quarantined.
    """
    accounts = Tables(spark, folder).accounts
    store = output_store(spark, "account-limits", out_dir)
    state = store.write(limits_state(accounts), "limits_state")
    store.write(state.where(F.col("holders") > 1).select("email", "holders"), "quarantine")
    return state.where(F.col("holders") == 1).select("email", "users_count_limit")


ACCOUNT_LIMITS_MATERIALIZED_SQL = """
SELECT email, min(users_count_limit) AS users_count_limit FROM accounts
WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) = 1
"""


def refresh_limits(state: DataFrame, new_accounts: DataFrame, changed_emails: DataFrame) -> DataFrame:
    """Apply a base-table delta to the stored limit state: only emails the delta touches are
    recomputed, from the new base rows carrying them; every other email keeps its stored row."""
    touched = changed_emails.where(F.col("email").isNotNull()).select("email").distinct()
    kept = state.join(touched, "email", "left_anti")
    redone = limits_state(new_accounts.join(touched, "email", "left_semi"))
    return kept.unionByName(redone)


def refresh_account_limits(
    spark: SparkSession, folder: str, stored_limits: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Keep the stored account limits current from a delta: deletes and checked inserts.

    ``stored_limits`` is the ``limits_state`` table that the last run wrote for these accounts; only the first
    run, which has none, builds it from all accounts.
    """
    t = Tables(spark, folder)
    store = output_store(spark, "refresh-account-limits", out_dir)
    state = store.write(limits_state(t.accounts), "limits_state") if stored_limits is None else stored_limits
    targets = (
        with_op(once_per_id(t.account_changes, "change_id"), "delete")
        .where(F.col("account_id").isNotNull())
        .select("account_id")
        .distinct()
    )
    deleted = t.accounts.join(targets, "account_id", "left_semi")
    decisions = store.write(_account_load_violations(t), "load_decisions")
    loaded = loaded_account_rows(decisions)
    new_accounts = t.accounts.join(targets, "account_id", "left_anti").select(*ACCOUNT_COLUMNS).unionByName(loaded)
    changed = deleted.select("email").unionByName(loaded.select("email"))
    written = commit_tables(
        spark,
        f"{store.root}/next",
        {"accounts": new_accounts, "limits_state": refresh_limits(state, new_accounts, changed)},
    )
    return written["limits_state"].where(F.col("holders") == 1).select("email", "users_count_limit")


def device_name_lookup(
    spark: SparkSession, folder: str, name: str = fx.DEFAULT_DEVICE_NAME, out_dir: str | None = None
) -> DataFrame:
    """Type and power of devices with one exact name, answered from a narrow copy sorted by name.

    The copy holds only (name, type, power, id), range-partitioned and sorted on the name and then the id, which splits a very common name, so
    the pushed-down equality filter skips every row group whose name range excludes the value.
    """
    devices = Tables(spark, folder).devices
    narrow = devices.select("device_name", "device_type", "powered_by", "device_id")
    store = output_store(spark, "device-name-lookup", out_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store.write(narrow.repartitionByRange(parts, "device_name", "device_id").sortWithinPartitions("device_name", "device_id"), "by_name")
    return store.read("by_name").where(F.col("device_name") == F.lit(name)).select(
        "device_id", "device_type", "powered_by"
    )


DEVICE_NAME_LOOKUP_SQL = "SELECT device_id, device_type, powered_by FROM devices WHERE device_name = 'Device'"


def migrated_accounts(accounts: DataFrame, members: DataFrame) -> DataFrame:
    """Accounts judged against the stricter schema: ``reason``, or consecutive ``new_account_id``."""
    members = members.select(F.col("member_id").alias("_creator")).distinct()
    rows = accounts.join(members, F.col("creator_id") == F.col("_creator"), "left")
    static = fx.first_failing(
        [
            ("email", F.col("email").isNull() | fx.is_true(fx.longer_than("email", fx.EMAIL_LENGTH))),
            ("last_login", F.col("last_login_date").isNull()),
            ("creator", F.col("_creator").isNull()),
            (
                "limit",
                fx.not_in_range_or_null("users_count_limit") | fx.not_in_range_or_null("devices_limit"),
            ),
        ]
    )
    judged = rows.withColumn("reason", static)
    valid = first_in_group(judged.where(F.col("reason").isNull()), ["email"], ["account_id"], "_first")
    accepted = consecutive_ids(valid.where("_first"), ["account_id"], "new_account_id").select(
        "account_id", "new_account_id"
    )
    return (
        judged.join(valid.select("account_id", "_first"), "account_id", "left")
        .join(accepted, "account_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason")).when(~F.col("_first"), F.lit("duplicate_email")),
        )
    )


def account_migration(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Copy accounts into the strict schema under fresh consecutive keys; return old-to-new ids."""
    t = Tables(spark, folder)
    decided = migrated_accounts(t.accounts, t.members)
    mapping = decided.select(
        F.col("account_id").alias("old_account_id"),
        "new_account_id",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
    )
    store = output_store(spark, "account-migration", out_dir)
    written = commit_tables(
        spark,
        store.root,
        {
            "key_mapping": mapping,
            "accounts": decided.where(F.col("reason").isNull()).select(
                F.col("new_account_id").alias("account_id"), *ACCOUNT_COLUMNS[1:]
            ),
        },
    )
    return written["key_mapping"]


ACCOUNT_MIGRATION_SQL = """
WITH j AS (
  SELECT a.*, CASE
    WHEN email IS NULL OR length(email) > 100 THEN 'email'
    WHEN last_login_date IS NULL THEN 'last_login'
    WHEN creator_id IS NULL OR creator_id NOT IN (SELECT member_id FROM members) THEN 'creator'
    WHEN users_count_limit IS NULL OR users_count_limit NOT BETWEEN 0 AND 255
      OR devices_limit IS NULL OR devices_limit NOT BETWEEN 0 AND 255 THEN 'limit' END AS r
  FROM accounts a),
v AS (SELECT account_id, email, ROW_NUMBER() OVER (PARTITION BY email ORDER BY account_id) AS k FROM j WHERE r IS NULL),
acc AS (SELECT account_id, ROW_NUMBER() OVER (ORDER BY account_id) AS n FROM v WHERE k = 1)
SELECT j.account_id AS old_account_id, acc.n AS new_account_id,
  CASE WHEN acc.n IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
  COALESCE(j.r, CASE WHEN acc.n IS NULL THEN 'duplicate_email' END) AS reason
FROM j LEFT JOIN acc ON acc.account_id = j.account_id
"""



_DEVICE_LOAD_CTE = """
WITH b AS (
  SELECT change_id, device_id,
    CASE WHEN list_contains(set_columns, 'device_name') THEN device_name ELSE 'Device' END AS device_name,
    CASE WHEN list_contains(set_columns, 'chip_id') THEN chip_id END AS chip_id,
    CASE WHEN list_contains(set_columns, 'device_type') THEN device_type END AS device_type,
    CASE WHEN list_contains(set_columns, 'account_id') THEN account_id END AS account_id
  FROM (SELECT DISTINCT * FROM device_changes) WHERE op = 'insert'),
v AS (
  SELECT change_id, list_sort(list_filter([
    CASE WHEN device_id IN (SELECT device_id FROM devices) OR COUNT(*) OVER (PARTITION BY device_id) > 1 THEN 'id_taken' END,
    CASE WHEN chip_id IS NULL THEN 'chip_null' END,
    CASE WHEN length(chip_id) > 16 THEN 'chip_length' END,
    CASE WHEN chip_id <> upper(chip_id) THEN 'chip_case' END,
    CASE WHEN chip_id IN (SELECT chip_id FROM devices WHERE chip_id IS NOT NULL)
      OR COUNT(chip_id) OVER (PARTITION BY chip_id) > 1 THEN 'chip_taken' END,
    CASE WHEN device_type IS NULL OR device_type NOT IN (1, 2, 3) THEN 'type_domain' END,
    CASE WHEN length(device_name) > 20 THEN 'name_length' END,
    CASE WHEN account_id IS NOT NULL
      AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) THEN 'account_missing' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM b)
"""

CHECKED_DEVICE_LOAD_QUARANTINE_SQL = (
    _DEVICE_LOAD_CTE
    + "SELECT change_id, CASE WHEN len(violations) = 0 THEN 'loaded' ELSE 'rejected' END AS status, violations FROM v"
)

CHECKED_DEVICE_LOAD_STRICT_SQL = (
    _DEVICE_LOAD_CTE
    + """
SELECT COUNT(*) AS batch_rows, COUNT(*) FILTER (WHERE len(violations) > 0) AS bad_rows,
  CASE WHEN COUNT(*) FILTER (WHERE len(violations) > 0) = 0 THEN COUNT(*) ELSE 0 END AS loaded
FROM v
"""
)

_ACCOUNT_LOAD_CTE = """
WITH b AS (
  SELECT change_id, account_id,
    CASE WHEN list_contains(set_columns, 'email') THEN email END AS email,
    CASE WHEN list_contains(set_columns, 'devices_limit') THEN devices_limit ELSE 5 END AS devices_limit,
    CASE WHEN list_contains(set_columns, 'users_count_limit') THEN users_count_limit ELSE 5 END AS users_count_limit
  FROM (SELECT DISTINCT * FROM account_changes) WHERE op = 'insert'),
v AS (
  SELECT change_id, list_sort(list_filter([
    CASE WHEN account_id IS NULL THEN 'id_null' END,
    CASE WHEN account_id IN (SELECT account_id FROM accounts)
      OR COUNT(account_id) OVER (PARTITION BY account_id) > 1 THEN 'id_taken' END,
    CASE WHEN email IS NULL THEN 'email_null' END,
    CASE WHEN length(email) > 100 THEN 'email_length' END,
    CASE WHEN email IN (SELECT email FROM accounts WHERE email IS NOT NULL)
      OR COUNT(email) OVER (PARTITION BY email) > 1 THEN 'email_taken' END,
    CASE WHEN devices_limit NOT BETWEEN 0 AND 255 OR users_count_limit NOT BETWEEN 0 AND 255 THEN 'limit_range' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM b)
"""

CHECKED_ACCOUNT_LOAD_SQL = (
    _ACCOUNT_LOAD_CTE
    + "SELECT change_id, CASE WHEN len(violations) = 0 THEN 'loaded' ELSE 'rejected' END AS status, violations FROM v"
)

REFRESH_ACCOUNT_LIMITS_SQL = (
    _ACCOUNT_LOAD_CTE
    + """
, loaded AS (SELECT b.* FROM b JOIN v ON v.change_id = b.change_id WHERE len(v.violations) = 0),
t AS (SELECT DISTINCT account_id FROM account_changes WHERE op = 'delete' AND account_id IS NOT NULL),
s AS (SELECT email, users_count_limit FROM accounts WHERE account_id NOT IN (SELECT account_id FROM t)
      UNION ALL SELECT email, users_count_limit FROM loaded)
SELECT email, min(users_count_limit) AS users_count_limit FROM s WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) = 1
"""
)
