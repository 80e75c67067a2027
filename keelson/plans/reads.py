"""Read jobs over the account-device tables: views, lookups, counts and reports.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
The SQL constants beside them state the same results in plain SQL over tables registered
under their names; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.scalar import is_named
from keelson.operators import relational as rel
from keelson.operators.scan import prepare_scan, scan_before
from keelson.plans.common import output_store
from keelson.sources.tables import Tables

FLEET_EMAIL = "fleet.ops@svc.homenet-zq.com"


def devices_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with its number of devices, 0 for accounts that own none."""
    t = Tables(spark, folder)
    devices = t.devices.select("account_id")
    return rel.child_counts(t.accounts.select("account_id", "email"), devices, "account_id", "device_count")


DEVICES_PER_ACCOUNT_SQL = """
SELECT a.account_id, a.email, COALESCE(c.n, 0) AS device_count
FROM accounts a
LEFT JOIN (SELECT account_id, COUNT(*) AS n FROM devices WHERE account_id IS NOT NULL GROUP BY account_id) c
  ON c.account_id = a.account_id
"""


def device_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """One 'email count' line per account, numbered by ascending count, then account id."""
    counts = devices_per_account(spark, folder)
    lines = counts.withColumn(
        "line", F.concat(F.col("email"), F.lit(" "), F.col("device_count").cast("string"))
    )
    numbered = rel.ranked(lines, ["device_count", "account_id"], "position")
    return numbered.select("position", "account_id", "email", "device_count", "line").orderBy("position")


DEVICE_COUNT_REPORT_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY device_count, account_id) AS position, account_id, email, device_count,
       email || ' ' || CAST(device_count AS VARCHAR) AS line
FROM ({DEVICES_PER_ACCOUNT_SQL}) d
"""


def account_devices_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each device with its owner's email; unowned devices and deviceless accounts vanish."""
    t = Tables(spark, folder)
    view = rel.join_view(t.accounts, t.devices, "account_id", ["email"])
    return view.select("device_id", "account_id", "email", "device_name", "chip_id", "device_type", "powered_by")


ACCOUNT_DEVICES_VIEW_SQL = """
SELECT d.device_id, d.account_id, a.email, d.device_name, d.chip_id, d.device_type, d.powered_by
FROM devices d JOIN accounts a ON a.account_id = d.account_id
"""


def cross_store_device_view(
    spark: SparkSession, account_store: str, device_store: str | None = None
) -> DataFrame:
    """The account-device join where accounts and devices live in two separate stores."""
    accounts = Tables(spark, account_store).accounts
    devices = Tables(spark, device_store or account_store).devices
    view = rel.join_view(accounts, devices, "account_id", ["email"])
    return view.select("device_id", "email", "device_name", "chip_id", "device_type")


CROSS_STORE_DEVICE_VIEW_SQL = """
SELECT d.device_id, a.email, d.device_name, d.chip_id, d.device_type
FROM devices d JOIN accounts a ON a.account_id = d.account_id
"""


def device_count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Named devices and all devices per type; NULL and out-of-range types are groups too."""
    devices = Tables(spark, folder).devices
    return rel.count_by(devices, "device_type", "device_name", "name_count", "device_rows")


DEVICE_COUNT_BY_TYPE_SQL = """
SELECT device_type, COUNT(device_name) AS name_count, COUNT(*) AS device_rows FROM devices GROUP BY device_type
"""


def device_count_for_email(spark: SparkSession, folder: str) -> DataFrame:
    """For each request email, the device count of the account carrying it exactly (0 if none)."""
    t = Tables(spark, folder)
    emails = t.device_requests.where(F.col("email").isNotNull()).select("email").distinct()
    owner = rel.smallest_id_per_value(t.accounts, "email", "account_id")
    counts = t.devices.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("device_count")
    )
    return (
        emails.join(owner, "email", "left")
        .join(counts, "account_id", "left")
        .select("email", F.coalesce(F.col("device_count"), F.lit(0)).cast("bigint").alias("device_count"))
    )


DEVICE_COUNT_FOR_EMAIL_SQL = """
WITH e AS (SELECT DISTINCT email FROM device_requests WHERE email IS NOT NULL),
     o AS (SELECT email, MIN(account_id) AS account_id FROM accounts WHERE email IS NOT NULL GROUP BY email),
     c AS (SELECT account_id, COUNT(*) AS n FROM devices GROUP BY account_id)
SELECT e.email, COALESCE(c.n, 0) AS device_count
FROM e LEFT JOIN o ON o.email = e.email LEFT JOIN c ON c.account_id = o.account_id
"""


def distinct_request_emails(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct owner emails of the request batch, NULL as a value of its own."""
    return rel.distinct(Tables(spark, folder).device_requests, ["email"])


DISTINCT_REQUEST_EMAILS_SQL = "SELECT DISTINCT email FROM device_requests"


def devices_by_type_power(
    spark: SparkSession, folder: str, device_type: int = 1, powered_by: bool = False
) -> DataFrame:
    """Chip and name of the devices of one type and power source."""
    devices = Tables(spark, folder).devices
    picked = devices.where((F.col("device_type") == device_type) & (F.col("powered_by") == F.lit(powered_by)))
    return picked.select("device_id", "chip_id", "device_name")


DEVICES_BY_TYPE_POWER_SQL = """
SELECT device_id, chip_id, device_name FROM devices WHERE device_type = 1 AND powered_by = false
"""


def named_device_messages(
    spark: SparkSession, folder: str, device_type: int = 1, powered_by: bool = False
) -> DataFrame:
    """One message per selected device that no longer carries the default name."""
    picked = devices_by_type_power(spark, folder, device_type, powered_by)
    named = picked.where(is_named("device_name"))
    message = F.concat(F.lit("device with chip "), F.col("chip_id"), F.lit(" is named"))
    return named.select("device_id", message.alias("message"))


NAMED_DEVICE_MESSAGES_SQL = """
SELECT device_id, 'device with chip ' || chip_id || ' is named' AS message
FROM devices
WHERE device_type = 1 AND powered_by = false AND NOT COALESCE(device_name = 'Device', false)
"""


def device_is_named(spark: SparkSession, folder: str) -> DataFrame:
    """Each device flagged named unless its name is exactly the default."""
    devices = Tables(spark, folder).devices
    return devices.select("device_id", is_named("device_name").alias("is_named"))


DEVICE_IS_NAMED_SQL = """
SELECT device_id, NOT COALESCE(device_name = 'Device', false) AS is_named FROM devices
"""


def accounts_with_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts owning at least one device, each once."""
    t = Tables(spark, folder)
    return rel.semi_join(t.accounts.select("account_id", "email"), t.devices.select("account_id"), "account_id")


ACCOUNTS_WITH_DEVICES_SQL = """
SELECT account_id, email FROM accounts WHERE account_id IN (SELECT account_id FROM devices)
"""


def request_emails_without_account(spark: SparkSession, folder: str) -> DataFrame:
    """Request emails no stored account carries: the accounts a view insert would create."""
    t = Tables(spark, folder)
    emails = t.device_requests.where(F.col("email").isNotNull()).select("email").distinct()
    return rel.anti_join(emails, t.accounts.select("email"), "email")


REQUEST_EMAILS_WITHOUT_ACCOUNT_SQL = """
SELECT DISTINCT email FROM device_requests r
WHERE email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.email = r.email)
"""


def email_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each request resolved to the account carrying its email (smallest id) and its device limit."""
    t = Tables(spark, folder)
    requests = t.device_requests.select("request_id", "email").dropDuplicates(["request_id"])
    resolved = rel.scalar_lookup(requests, t.accounts, "email", "account_id", ["devices_limit"])
    return resolved.select("request_id", "account_id", "devices_limit")


EMAIL_LOOKUP_SQL = """
WITH r AS (SELECT DISTINCT request_id, email FROM device_requests),
     o AS (SELECT email, MIN(account_id) AS account_id FROM accounts WHERE email IS NOT NULL GROUP BY email)
SELECT r.request_id, o.account_id, a.devices_limit
FROM r LEFT JOIN o ON o.email = r.email LEFT JOIN accounts a ON a.account_id = o.account_id
"""


def member_favourite_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Each member with each favourite device, both ends stored, each pair once."""
    t = Tables(spark, folder)
    return rel.bridge_join(t.members, t.favourites, t.devices, "member_id", "device_id", ["surname"], ["device_name"])


MEMBER_FAVOURITE_DEVICES_SQL = """
SELECT f.member_id, f.device_id, m.surname, d.device_name
FROM (SELECT DISTINCT member_id, device_id FROM favourites) f
JOIN members m ON m.member_id = f.member_id JOIN devices d ON d.device_id = f.device_id
"""


def account_member_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each account with each member using it, both ends stored, each pair once."""
    t = Tables(spark, folder)
    return rel.bridge_join(
        t.accounts, t.account_members, t.members, "account_id", "member_id", ["email"], ["phone_number"]
    )


ACCOUNT_MEMBER_VIEW_SQL = """
SELECT l.account_id, l.member_id, a.email, m.phone_number
FROM (SELECT DISTINCT account_id, member_id FROM account_members) l
JOIN accounts a ON a.account_id = l.account_id JOIN members m ON m.member_id = l.member_id
"""


def group_device_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each device group with each device in it, both ends stored, each pair once."""
    t = Tables(spark, folder)
    return rel.bridge_join(
        t.device_groups, t.group_devices, t.devices, "group_id", "device_id", ["group_name"], ["chip_id"]
    )


GROUP_DEVICE_VIEW_SQL = """
SELECT l.group_id, l.device_id, g.group_name, d.chip_id
FROM (SELECT DISTINCT group_id, device_id FROM group_devices) l
JOIN device_groups g ON g.group_id = l.group_id JOIN devices d ON d.device_id = l.device_id
"""


def accounts_over_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts already holding at least as many devices as their limit allows."""
    t = Tables(spark, folder)
    limited = t.accounts.where(F.col("devices_limit").isNotNull()).select("account_id", "devices_limit")
    counts = rel.child_counts(limited, t.devices.select("account_id"), "account_id", "device_count")
    return counts.where(F.col("device_count") >= F.col("devices_limit"))


ACCOUNTS_OVER_QUOTA_SQL = """
SELECT a.account_id, a.devices_limit, COALESCE(c.n, 0) AS device_count
FROM accounts a LEFT JOIN (SELECT account_id, COUNT(*) n FROM devices GROUP BY account_id) c
  ON c.account_id = a.account_id
WHERE a.devices_limit IS NOT NULL AND COALESCE(c.n, 0) >= a.devices_limit
"""


def shard_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per account shard ('.ru' or '.com' email) and device type."""
    from keelson.operators.fragments import shards_from

    t = Tables(spark, folder)
    shards = shards_from(t.accounts).select("account_id", "shard")
    devices = t.devices.select("account_id", "device_type").where(F.col("account_id").isNotNull())
    return devices.join(shards, "account_id").groupBy("shard", "device_type").agg(
        F.count(F.lit(1)).alias("device_count")
    )


SHARD_TYPE_MIX_SQL = """
SELECT CASE WHEN a.email LIKE '%.ru' THEN 'ru' ELSE 'com' END AS shard, d.device_type, COUNT(*) AS device_count
FROM devices d JOIN accounts a ON a.account_id = d.account_id
WHERE a.email LIKE '%.ru' OR a.email LIKE '%.com'
GROUP BY 1, 2
"""


def checked_device_counts(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Devices per account as a keyed, NOT NULL result; NULL-email accounts are quarantined."""
    from keelson.sources.store import Store, new_work_dir

    counts = devices_per_account(spark, folder)
    bad = counts.where(F.col("email").isNull()).select(
        "account_id", F.lit("email_null").alias("violation")
    )
    store = Store(spark, quarantine_dir or new_work_dir(spark, "checked-device-counts"))
    store.write(bad, "violations")
    return counts.where(F.col("email").isNotNull())


CHECKED_DEVICE_COUNTS_SQL = f"SELECT * FROM ({DEVICES_PER_ACCOUNT_SQL}) d WHERE email IS NOT NULL"



def accounts_over_member_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose distinct stored members already reach users_count_limit, the cap on how
    many people may use one account.  Repeated membership rows count once; memberships naming
    no stored member do not count."""
    t = Tables(spark, folder)
    limited = t.accounts.where(F.col("users_count_limit").isNotNull()).select("account_id", "users_count_limit")
    pairs = (
        t.account_members.select("account_id", "member_id")
        .distinct()
        .join(t.members.select("member_id"), "member_id", "left_semi")
    )
    counts = rel.child_counts(limited, pairs.select("account_id"), "account_id", "member_count")
    return counts.where(F.col("member_count") >= F.col("users_count_limit"))


ACCOUNTS_OVER_MEMBER_LIMIT_SQL = """
WITH p AS (SELECT DISTINCT account_id, member_id FROM account_members
           WHERE member_id IN (SELECT member_id FROM members)),
c AS (SELECT account_id, COUNT(*) AS n FROM p GROUP BY account_id)
SELECT a.account_id, a.users_count_limit, COALESCE(c.n, 0) AS member_count
FROM accounts a LEFT JOIN c ON c.account_id = a.account_id
WHERE a.users_count_limit IS NOT NULL AND COALESCE(c.n, 0) >= a.users_count_limit
"""


def group_priority_report(spark: SparkSession, folder: str, chunked: bool | None = None) -> DataFrame:
    """Each account's device groups numbered by priority, with the number of devices in each.

    Null priorities come last and groups without an account form one list.  A list too long for one
    task is numbered in chunks (``chunked`` forces this).
    """
    t = Tables(spark, folder)
    links = t.group_devices.distinct().join(t.devices.select("device_id"), "device_id", "left_semi")
    groups = rel.child_counts(t.device_groups, links, "group_id", "device_count")
    # A null is no join key, so the list of groups without an account gets one of its own.
    keyed = groups.withColumns(
        {"_none": F.col("account_id").isNull(), "_owner": F.coalesce("account_id", F.lit(0)), "_unset": F.col("priority").isNull()}
    )
    order = ["_unset", "priority", "group_id"]
    keyed = prepare_scan(keyed, ["_none", "_owner"], order, chunked=chunked)
    placed = scan_before(keyed, ["_none", "_owner"], order, F.lit(1), "_before", how="sum")
    return placed.select("account_id", (F.col("_before") + 1).alias("position"), "group_id", "group_name", "priority", "device_count")


GROUP_PRIORITY_REPORT_SQL = """
SELECT account_id, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY priority NULLS LAST, group_id) AS position,
  group_id, group_name, priority, (SELECT COUNT(DISTINCT l.device_id) FROM group_devices l
    WHERE l.group_id = g.group_id AND l.device_id IN (SELECT device_id FROM devices)) AS device_count
FROM device_groups g
"""


def member_access_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What each member reaches through their accounts, and favourites on devices beyond that.

    Devices are counted per account before accounts are joined to members, so an account with many
    of both is never multiplied out.  Writes each unreachable favourite.
    """
    t = Tables(spark, folder)
    uses = t.account_members.distinct().join(t.members.select("member_id"), "member_id", "left_semi")
    owned = rel.child_counts(t.accounts.select("account_id"), t.devices, "account_id", "_devices")
    reach = uses.join(owned, "account_id").groupBy("member_id").agg(
        F.count("*").alias("account_count"), F.sum("_devices").alias("device_count")
    )
    stored_uses = uses.join(t.accounts.select("account_id"), "account_id", "left_semi").withColumn("_reached", F.lit(True))
    liked = t.favourites.distinct().join(t.devices.select("device_id", "account_id"), "device_id")
    liked = liked.join(stored_uses, ["member_id", "account_id"], "left").withColumn("_reached", F.col("_reached").isNotNull())
    liked = liked.join(t.members.select("member_id"), "member_id", "left_semi").select("member_id", "device_id", "_reached")
    liked = output_store(spark, "member-access", out_dir).write(liked.withColumnRenamed("_reached", "reached"), "favourite_access")
    counts = liked.groupBy("member_id").agg(
        F.count("*").alias("favourite_count"), F.count_if(~F.col("reached")).alias("unreachable_count")
    )
    found = t.members.select("member_id").join(reach, "member_id", "left").join(counts, "member_id", "left")
    return found.fillna(0)


MEMBER_ACCESS_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT member_id, account_id FROM account_members WHERE account_id IN (SELECT account_id FROM accounts)),
r AS (SELECT member_id, COUNT(*) AS a, SUM(COALESCE(n, 0)) AS d FROM u
  LEFT JOIN (SELECT account_id, COUNT(*) AS n FROM devices GROUP BY account_id) c USING (account_id) GROUP BY member_id),
f AS (SELECT member_id, COUNT(*) AS f, COUNT(*) FILTER (WHERE u.account_id IS NULL) AS x
  FROM (SELECT DISTINCT member_id, device_id FROM favourites) JOIN devices USING (device_id)
  LEFT JOIN u USING (member_id, account_id) GROUP BY member_id)
SELECT member_id, COALESCE(a, 0) AS account_count, CAST(COALESCE(d, 0) AS BIGINT) AS device_count,
  COALESCE(f, 0) AS favourite_count, COALESCE(x, 0) AS unreachable_count
FROM members LEFT JOIN r USING (member_id) LEFT JOIN f USING (member_id)
"""
