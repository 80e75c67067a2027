"""Jobs over whole stores: moving one into the strict model, merging accounts, uniting two device stores.

Tables move in the order of their references, each judged against what the tables before it moved,
and every table is written once.  A store counts only when its manifest exists, so the old tables
stay in use until everything has been written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators.keys import consecutive_ids
from keelson.operators.relational import child_counts, smallest_id_per_value
from keelson.plans.common import max_id, output_store
from keelson.plans.loads import migrated_accounts
from keelson.sources.store import Store, commit_tables, settle
from keelson.sources.tables import ACCOUNT_COLUMNS, DEVICE_COLUMNS, Tables


def _filled(name: str, length: int) -> Column:
    """The rule a required text breaks when it is null or too long."""
    return F.col(name).isNull() | fx.is_true(fx.longer_than(name, length))


def _move(
    store: Store, rows: DataFrame, name: str, columns: Sequence[str], rules: list[tuple[str, Column]], key: Sequence[str]
) -> DataFrame:
    """Write the rows that keep every rule, of equal keys the one with the smallest id; the others
    go to ``quarantine/<name>`` with the first reason."""
    row_id = columns[0]
    judged = settle(rows.select(*columns, fx.first_failing(rules).alias("reason")), f"judged-{name}")
    # Only the keys that occur more than once meet the rows again; mostly they are few and need no exchange of these.
    firsts = judged.where("reason is null").groupBy(*key).agg(F.min(row_id).alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = settle(firsts.where("_n > 1").drop("_n"), f"repeated-{name}")
    found = judged.where("reason is null").join(repeated, list(key), "left")
    later = F.coalesce(F.col(row_id) > F.col("_first"), F.lit(False))
    left = judged.where("reason is not null").select(row_id, "reason")
    copies = found.where(later).select(row_id, F.lit("duplicate_" + key[-1]).alias("reason"))
    store.write(left.unionByName(copies), f"quarantine/{name}")
    return store.write(found.where(~later).select(*columns), name)


def _named(rows: DataFrame, moved: DataFrame, key: str, flag: str) -> DataFrame:
    """Flag the rows whose ``key`` names a moved row."""
    return rows.join(moved.select(key, F.lit(True).alias(flag)), key, "left")


def _move_links(store: Store, links: DataFrame, name: str, columns: list[str], ends: dict[str, DataFrame]) -> DataFrame:
    """Write each pair once whose two ends have moved; the other rows go to quarantine."""
    found = links
    for key, moved in ends.items():
        found = _named(found, moved, key, f"_{key}")
    whole = F.lit(True)
    for key in ends:
        whole = whole & F.col(f"_{key}").isNotNull()
    found = settle(found.select(*links.columns, whole.alias("_whole")), f"judged-{name}")
    store.write(found.where("not _whole").select(*links.columns, F.lit("reference").alias("reason")), f"quarantine/{name}")
    return store.write(found.where("_whole").select(*columns).distinct(), name)


def migrate_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Move all seven tables into the strict model; count what moved with each account.

    A row moves if it keeps its table's rules and everything it refers to has moved.  Accounts get
    fresh consecutive ids, which devices, groups and memberships take over.
    """
    t = Tables(spark, folder)
    store = output_store(spark, "store-migration", out_dir)
    people = [(c, _filled(c, fx.NAME_LENGTH)) for c in ("phone_number", "first_name", "surname")]
    members = _move(store, t.members, "members", t.members.columns, people, ["phone_number"])

    judged = store.write(migrated_accounts(t.accounts, members), "judged_accounts")
    store.write(judged.where(F.col("reason").isNotNull()).select("account_id", "reason"), "quarantine/accounts")
    mapping = judged.where(F.col("reason").isNull()).select(F.col("account_id").alias("old_account_id"), "new_account_id")
    mapping = store.write(mapping, "key_mapping")
    accounts = judged.where(F.col("reason").isNull()).withColumn("account_id", F.col("new_account_id"))
    accounts = store.write(accounts.select(*ACCOUNT_COLUMNS), "accounts")
    of_old = mapping.withColumnsRenamed({"old_account_id": "account_id"})

    def owned(rows: DataFrame) -> DataFrame:
        return rows.join(of_old, "account_id", "left").withColumn("account_id", F.col("new_account_id")).drop("new_account_id")

    owner = ("owner", F.col("account_id").isNull())
    device_rules = [
        ("chip", _filled("chip_id", fx.CHIP_LENGTH) | fx.is_true(fx.not_upper("chip_id"))),
        ("type", fx.not_in_domain("device_type", fx.DEVICE_TYPES)),
        ("name", fx.longer_than("device_name", fx.NAME_LENGTH)),
        ("description", fx.longer_than("description", fx.DESCRIPTION_LENGTH)),
        owner,
    ]
    devices = _move(store, owned(t.devices), "devices", DEVICE_COLUMNS, device_rules, ["chip_id"])
    group_rules = [
        ("email", _filled("email", fx.EMAIL_LENGTH)),
        ("name", _filled("group_name", fx.NAME_LENGTH)),
        ("priority", F.col("priority").isNull()),
        owner,
    ]
    groups = _move(store, owned(t.device_groups), "device_groups", t.device_groups.columns, group_rules, ["email", "group_name"])

    used = owned(t.account_members)
    uses = _move_links(store, used, "account_members", t.account_members.columns, {"member_id": members, "account_id": accounts})
    liked = _move_links(store, t.favourites, "favourites", t.favourites.columns, {"member_id": members, "device_id": devices})
    grouped = _move_links(store, t.group_devices, "group_devices", t.group_devices.columns, {"group_id": groups, "device_id": devices})
    store.commit(["members", "accounts", "devices", "device_groups", "account_members", "favourites", "group_devices", "key_mapping"])

    counted = mapping.withColumn("account_id", F.col("new_account_id"))
    for rows, out in (
        (uses, "member_count"),
        (devices, "device_count"),
        (groups, "group_count"),
        (liked.join(devices.select("device_id", "account_id"), "device_id"), "favourite_count"),
        (grouped.join(groups.select("group_id", "account_id"), "group_id"), "link_count"),
    ):
        counted = child_counts(counted, rows, "account_id", out)
    return counted.drop("account_id")


MIGRATE_STORE_SQL = """
WITH m AS (SELECT * FROM members WHERE length(phone_number) <= 20 AND length(first_name) <= 20 AND length(surname) <= 20
  QUALIFY ROW_NUMBER() OVER (PARTITION BY phone_number ORDER BY member_id) = 1),
a AS (SELECT account_id, ROW_NUMBER() OVER (ORDER BY account_id) AS n FROM (
  SELECT account_id FROM accounts WHERE length(email) <= 100 AND last_login_date IS NOT NULL
    AND creator_id IN (SELECT member_id FROM m) AND users_count_limit BETWEEN 0 AND 255 AND devices_limit BETWEEN 0 AND 255
  QUALIFY ROW_NUMBER() OVER (PARTITION BY email ORDER BY account_id) = 1)),
d AS (SELECT * FROM devices WHERE length(chip_id) <= 16 AND chip_id = upper(chip_id) AND device_type IN (1, 2, 3)
    AND COALESCE(length(device_name), 0) <= 20 AND COALESCE(length(description), 0) <= 100
    AND account_id IN (SELECT account_id FROM a)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY chip_id ORDER BY device_id) = 1),
g AS (SELECT * FROM device_groups WHERE length(email) <= 100 AND length(group_name) <= 20 AND priority IS NOT NULL
    AND account_id IN (SELECT account_id FROM a)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY email, group_name ORDER BY group_id) = 1),
u AS (SELECT DISTINCT member_id, account_id FROM account_members WHERE member_id IN (SELECT member_id FROM m)),
f AS (SELECT DISTINCT member_id, f.device_id, d.account_id FROM favourites f JOIN d ON d.device_id = f.device_id
  WHERE member_id IN (SELECT member_id FROM m)),
l AS (SELECT DISTINCT l.group_id, l.device_id, g.account_id FROM group_devices l JOIN g ON g.group_id = l.group_id
  WHERE l.device_id IN (SELECT device_id FROM d))
SELECT account_id AS old_account_id, n AS new_account_id,
  (SELECT COUNT(*) FROM u WHERE u.account_id = a.account_id) AS member_count,
  (SELECT COUNT(*) FROM d WHERE d.account_id = a.account_id) AS device_count,
  (SELECT COUNT(*) FROM g WHERE g.account_id = a.account_id) AS group_count,
  (SELECT COUNT(*) FROM f WHERE f.account_id = a.account_id) AS favourite_count,
  (SELECT COUNT(*) FROM l WHERE l.account_id = a.account_id) AS link_count
FROM a
"""


def merge_duplicate_accounts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts whose emails differ at most in case or trailing spaces; report every such set.

    The smallest id of a set stays with its row unchanged and takes over the devices, groups and
    memberships of the others.  A second run on the written tables finds nothing.
    """
    t = Tables(spark, folder)
    store = output_store(spark, "account-merge", out_dir)
    same = F.lower(F.rtrim("email")).alias("_same")
    sets = t.accounts.select(same, "account_id").where(F.col("_same").isNotNull()).groupBy("_same")
    sets = sets.agg(F.min("account_id").alias("kept_account_id"), F.count("*").alias("_n")).where("_n > 1")
    merged = t.accounts.select("account_id", "email", same).join(sets, "_same").select("account_id", "email", "kept_account_id")
    merged = store.write(merged, "merged_accounts")
    removed = merged.where(F.col("account_id") != F.col("kept_account_id")).select("account_id", "kept_account_id")

    def moved(rows: DataFrame) -> DataFrame:
        found = rows.join(removed, "account_id", "left")
        return found.withColumn("account_id", F.coalesce("kept_account_id", "account_id")).select(*rows.columns)

    commit_tables(
        spark,
        f"{store.root}/next",
        {
            "accounts": t.accounts.join(removed, "account_id", "left_anti").select(*t.accounts.columns),
            "devices": moved(t.devices),
            "device_groups": moved(t.device_groups),
            "account_members": moved(t.account_members).distinct(),
        },
    )
    counted = removed.select("account_id")
    for rows, out in ((t.devices, "moved_devices"), (t.device_groups, "moved_groups"), (t.account_members, "moved_members")):
        counted = child_counts(counted, rows, "account_id", out)
    return merged.join(counted, "account_id", "left").fillna(0, ["moved_devices", "moved_groups", "moved_members"])


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH s AS (SELECT account_id, email, MIN(account_id) OVER w AS kept_account_id, COUNT(*) OVER w AS n FROM accounts
  WHERE email IS NOT NULL WINDOW w AS (PARTITION BY lower(rtrim(email, ' '))))
SELECT account_id, email, kept_account_id,
  CASE WHEN account_id = kept_account_id THEN 0 ELSE (SELECT COUNT(*) FROM devices d WHERE d.account_id = s.account_id) END AS moved_devices,
  CASE WHEN account_id = kept_account_id THEN 0 ELSE (SELECT COUNT(*) FROM device_groups g WHERE g.account_id = s.account_id) END AS moved_groups,
  CASE WHEN account_id = kept_account_id THEN 0 ELSE (SELECT COUNT(*) FROM account_members m WHERE m.account_id = s.account_id) END AS moved_members
FROM s WHERE n > 1
"""


def unite_device_stores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bring the second device store, kept in two fragments, into the devices table; map every old id.

    A device whose chip is stored already is known under that id.  The others get fresh ids after
    the largest stored one, one for each chip, and have no owner.  A second run inserts nothing.
    """
    t = Tables(spark, folder)
    store = output_store(spark, "device-union", out_dir)
    info = t.device_info.withColumn("_info", F.lit(True))
    params = t.device_params.withColumn("_params", F.lit(True))
    rules = [
        ("half", F.col("_info").isNull() | F.col("_params").isNull()),
        ("chip", _filled("chip_id", fx.CHIP_LENGTH) | fx.is_true(fx.not_upper("chip_id"))),
        ("type", fx.not_in_domain("device_type", fx.DEVICE_TYPES)),
        ("name", fx.longer_than("device_name", fx.NAME_LENGTH)),
        ("description", fx.longer_than("description", fx.DESCRIPTION_LENGTH)),
    ]
    rows = info.join(params, "device_id", "full_outer").withColumn("reason", fx.first_failing(rules))
    rows = store.write(rows.drop("_info", "_params").withColumnRenamed("device_id", "old_device_id"), "judged_devices")
    held = smallest_id_per_value(t.devices, "chip_id", "device_id")
    good = rows.where(F.col("reason").isNull()).join(held, "chip_id", "left")
    fresh = good.where(F.col("device_id").isNull()).groupBy("chip_id").agg(F.min("old_device_id").alias("first_id"))
    fresh = consecutive_ids(fresh, ["first_id"], "new_id", start=max_id(t.devices, "device_id"))
    found = good.join(fresh, "chip_id", "left").select(
        "old_device_id",
        F.when(F.col("old_device_id") == F.col("first_id"), F.lit("inserted")).otherwise(F.lit("known")).alias("status"),
        "reason",
        F.coalesce("device_id", "new_id").alias("device_id"),
    )
    refused = rows.where(F.col("reason").isNotNull())
    refused = refused.select("old_device_id", F.lit("refused").alias("status"), "reason", F.lit(None).cast("bigint").alias("device_id"))
    mapping = store.write(found.unionByName(refused), "id_mapping")
    inserted = mapping.where("status = 'inserted'").drop("reason").join(rows, "old_device_id")
    inserted = inserted.withColumn("account_id", F.lit(None).cast("bigint")).select(*DEVICE_COLUMNS)
    tables = {"devices": t.devices.select(*DEVICE_COLUMNS).unionByName(inserted), "quarantine": mapping.where("status = 'refused'")}
    commit_tables(spark, f"{store.root}/next", tables)
    return mapping


UNITE_DEVICE_STORES_SQL = """
WITH r AS (SELECT COALESCE(i.device_id, p.device_id) AS old_device_id, p.chip_id, CASE
    WHEN i.device_id IS NULL OR p.device_id IS NULL THEN 'half'
    WHEN chip_id IS NULL OR length(chip_id) > 16 OR chip_id <> upper(chip_id) THEN 'chip'
    WHEN device_type IS NULL OR device_type NOT IN (1, 2, 3) THEN 'type'
    WHEN length(device_name) > 20 THEN 'name' WHEN length(description) > 100 THEN 'description' END AS reason
  FROM device_info i FULL JOIN device_params p ON i.device_id = p.device_id),
h AS (SELECT chip_id, MIN(device_id) AS device_id FROM devices WHERE chip_id IS NOT NULL GROUP BY chip_id),
n AS (SELECT chip_id, MIN(old_device_id) AS first_id, (SELECT COALESCE(MAX(device_id), 0) FROM devices)
    + ROW_NUMBER() OVER (ORDER BY MIN(old_device_id)) AS new_id
  FROM r WHERE reason IS NULL AND chip_id NOT IN (SELECT chip_id FROM h) GROUP BY chip_id)
SELECT old_device_id, CASE WHEN reason IS NOT NULL THEN 'refused' WHEN old_device_id = first_id THEN 'inserted' ELSE 'known' END AS status,
  reason, CASE WHEN reason IS NULL THEN COALESCE(h.device_id, new_id) END AS device_id
FROM r LEFT JOIN h ON h.chip_id = r.chip_id LEFT JOIN n ON n.chip_id = r.chip_id
"""
