"""Deleting and re-keying accounts under the four referential actions.

Targets come from the account change feed.  Statements that change both accounts and devices
write both new versions under one folder and commit them together; a refused statement
writes the unchanged tables, so readers always find a complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators import referential as ref
from keelson.operators.changes import once_per_id, with_op
from keelson.plans.common import CHANGE_ORDER, output_store, scalar_value
from keelson.sources.store import commit_tables
from keelson.sources.tables import ACCOUNT_COLUMNS, DEVICE_COLUMNS, Tables


def delete_targets(account_changes: DataFrame) -> DataFrame:
    """Distinct non-NULL account ids of the delete changes."""
    deletes = with_op(once_per_id(account_changes, "change_id"), "delete")
    return ref.distinct_targets(deletes, "account_id")


def delete_accounts_no_action(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts only if none still owns a device; else refuse and list the blockers."""
    t = Tables(spark, folder)
    targets = delete_targets(t.account_changes).join(t.accounts.select("account_id"), "account_id", "left_semi")
    store = output_store(spark, "delete-no-action", out_dir)
    blockers = store.write(ref.blockers(targets, t.devices, "account_id", "account_id", "device_count"), "blockers")
    refused = blockers.limit(1).count() > 0
    accounts = t.accounts if refused else t.accounts.join(targets, "account_id", "left_anti")
    commit_tables(spark, f"{store.root}/next", {"accounts": accounts.select(*ACCOUNT_COLUMNS)})
    return blockers


DELETE_ACCOUNTS_NO_ACTION_SQL = """
WITH t AS (SELECT DISTINCT account_id FROM account_changes WHERE op = 'delete' AND account_id IS NOT NULL
           AND account_id IN (SELECT account_id FROM accounts))
SELECT t.account_id, COUNT(*) AS device_count FROM t JOIN devices d ON d.account_id = t.account_id GROUP BY t.account_id
"""


def _delete_with(spark, folder, out_dir, action, label):
    t = Tables(spark, folder)
    targets = delete_targets(t.account_changes)
    accounts, devices, affected = ref.delete_parents(
        t.accounts, t.devices, targets, "account_id", "account_id", action, fx.DEFAULT_OWNER_ID
    )
    store = output_store(spark, label, out_dir)
    return t, targets, accounts, devices, affected, store


def delete_accounts_cascade(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts and every device they own; both tables are committed together."""
    t, targets, accounts, devices, affected, store = _delete_with(spark, folder, out_dir, ref.CASCADE, "delete-cascade")
    written = commit_tables(
        spark,
        store.root,
        {
            "accounts": accounts.select(*ACCOUNT_COLUMNS),
            "devices": devices.select(*DEVICE_COLUMNS),
            "removed_devices": affected.select("device_id", "account_id"),
        },
    )
    return written["removed_devices"]


DELETE_ACCOUNTS_CASCADE_SQL = """
SELECT device_id, account_id FROM devices
WHERE account_id IN (SELECT account_id FROM account_changes WHERE op = 'delete' AND account_id IS NOT NULL)
"""


def delete_accounts_set_null(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts and keep their devices with no owner."""
    t, targets, accounts, devices, affected, store = _delete_with(spark, folder, out_dir, ref.SET_NULL, "delete-set-null")
    written = commit_tables(
        spark, store.root, {"accounts": accounts.select(*ACCOUNT_COLUMNS), "devices": devices.select(*DEVICE_COLUMNS)}
    )
    return written["devices"].select("device_id", "account_id")


DELETE_ACCOUNTS_SET_NULL_SQL = """
SELECT device_id, CASE WHEN account_id IN (SELECT account_id FROM account_changes WHERE op = 'delete'
  AND account_id IS NOT NULL) THEN NULL ELSE account_id END AS account_id FROM devices
"""


def delete_accounts_set_default(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts and move their devices to account 1, refused when account 1 would be gone."""
    t, targets, accounts, devices, affected, store = _delete_with(
        spark, folder, out_dir, ref.SET_DEFAULT, "delete-set-default"
    )
    default_id = F.lit(fx.DEFAULT_OWNER_ID)
    present = scalar_value(t.accounts.agg(F.max(F.when(F.col("account_id") == default_id, 1))))
    targeted = scalar_value(targets.agg(F.max(F.when(F.col("account_id") == default_id, 1))))
    if present is None or targeted is not None:
        accounts, devices = t.accounts, t.devices
    written = commit_tables(
        spark, store.root, {"accounts": accounts.select(*ACCOUNT_COLUMNS), "devices": devices.select(*DEVICE_COLUMNS)}
    )
    return written["devices"].select("device_id", "account_id")


DELETE_ACCOUNTS_SET_DEFAULT_SQL = """
WITH t AS (SELECT DISTINCT account_id FROM account_changes WHERE op = 'delete' AND account_id IS NOT NULL),
refused AS (SELECT (NOT EXISTS (SELECT 1 FROM accounts WHERE account_id = 1)) OR EXISTS (SELECT 1 FROM t WHERE account_id = 1) AS r)
SELECT device_id, CASE WHEN NOT (SELECT r FROM refused) AND account_id IN (SELECT account_id FROM t) THEN 1
  ELSE account_id END AS account_id FROM devices
"""


def rekey_mapping(t: Tables, with_blockers: bool) -> DataFrame:
    """The account key changes of the feed: latest request per stored old id, with a status."""
    rekeys = with_op(once_per_id(t.account_changes, "change_id"), "rekey")
    return ref.key_mapping(
        rekeys,
        t.accounts,
        "account_id",
        "new_account_id",
        CHANGE_ORDER,
        child=t.devices if with_blockers else None,
        fk="account_id" if with_blockers else None,
    )


REKEY_MAPPING_SQL = """
WITH r AS (SELECT DISTINCT * FROM account_changes WHERE op = 'rekey' AND account_id IS NOT NULL
           AND new_account_id IS NOT NULL AND account_id IN (SELECT account_id FROM accounts)),
m AS (SELECT account_id AS old_account_id, arg_max(new_account_id, (change_ts, change_id)) AS new_account_id
      FROM r GROUP BY account_id),
s AS (SELECT m.*, (new_account_id IN (SELECT account_id FROM accounts))
        OR (SELECT COUNT(*) FROM m m2 WHERE m2.new_account_id = m.new_account_id) > 1 AS collision,
        old_account_id IN (SELECT account_id FROM devices WHERE account_id IS NOT NULL) AS owns
      FROM m)
"""


def rekey_accounts_no_action(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Change account ids by the mapping, refusing accounts that still own devices."""
    t = Tables(spark, folder)
    store = output_store(spark, "rekey-no-action", out_dir)
    mapping = store.write(rekey_mapping(t, with_blockers=True), "mapping")
    applied = mapping.where(F.col("status") == "applied")
    accounts, _ = ref.rekey_parents(t.accounts, t.devices, applied, "account_id", "account_id", ref.NO_ACTION)
    commit_tables(spark, f"{store.root}/next", {"accounts": accounts})
    return mapping


REKEY_ACCOUNTS_NO_ACTION_SQL = (
    REKEY_MAPPING_SQL
    + """
SELECT old_account_id, new_account_id,
  CASE WHEN collision THEN 'collision' WHEN owns THEN 'blocked' ELSE 'applied' END AS status FROM s
"""
)


def _rekey_with(spark, folder, out_dir, action, label, refuse_without_default=False):
    t = Tables(spark, folder)
    store = output_store(spark, label, out_dir)
    mapping = store.write(rekey_mapping(t, with_blockers=False), "mapping")
    applied = mapping.where(F.col("status") == "applied")
    accounts, devices = ref.rekey_parents(
        t.accounts, t.devices, applied, "account_id", "account_id", action, fx.DEFAULT_OWNER_ID
    )
    if refuse_without_default:
        default_id = F.lit(fx.DEFAULT_OWNER_ID)
        present = scalar_value(t.accounts.agg(F.max(F.when(F.col("account_id") == default_id, 1))))
        moved = scalar_value(applied.agg(F.max(F.when(F.col("old_account_id") == default_id, 1))))
        if present is None or moved is not None:
            accounts, devices = t.accounts, t.devices
    written = commit_tables(
        spark, f"{store.root}/next", {"accounts": accounts.select(*ACCOUNT_COLUMNS), "devices": devices.select(*DEVICE_COLUMNS)}
    )
    return written["devices"].select("device_id", "account_id")


def rekey_accounts_cascade(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Change account ids by the mapping and carry the new ids into the owned devices."""
    return _rekey_with(spark, folder, out_dir, ref.CASCADE, "rekey-cascade")


REKEY_ACCOUNTS_CASCADE_SQL = (
    REKEY_MAPPING_SQL
    + """
SELECT d.device_id, COALESCE(s.new_account_id, d.account_id) AS account_id
FROM devices d LEFT JOIN (SELECT * FROM s WHERE NOT collision) s ON s.old_account_id = d.account_id
"""
)


def rekey_accounts_set_null(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Change account ids by the mapping and detach the owned devices."""
    return _rekey_with(spark, folder, out_dir, ref.SET_NULL, "rekey-set-null")


REKEY_ACCOUNTS_SET_NULL_SQL = (
    REKEY_MAPPING_SQL
    + """
SELECT d.device_id, CASE WHEN s.old_account_id IS NOT NULL THEN NULL ELSE d.account_id END AS account_id
FROM devices d LEFT JOIN (SELECT * FROM s WHERE NOT collision) s ON s.old_account_id = d.account_id
"""
)


def rekey_accounts_set_default(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Change account ids by the mapping and move the owned devices to account 1."""
    return _rekey_with(spark, folder, out_dir, ref.SET_DEFAULT, "rekey-set-default", refuse_without_default=True)


REKEY_ACCOUNTS_SET_DEFAULT_SQL = (
    REKEY_MAPPING_SQL
    + """
, refused AS (SELECT (NOT EXISTS (SELECT 1 FROM accounts WHERE account_id = 1))
                  OR EXISTS (SELECT 1 FROM s WHERE NOT collision AND old_account_id = 1) AS r)
SELECT d.device_id, CASE WHEN NOT (SELECT r FROM refused) AND s.old_account_id IS NOT NULL THEN 1
  ELSE d.account_id END AS account_id
FROM devices d LEFT JOIN (SELECT * FROM s WHERE NOT collision) s ON s.old_account_id = d.account_id
"""
)


def cascade_delete_full_chain(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts with everything hanging from them; count removed rows per table.

    Removed groups and devices are joined to the link tables as key sets.  Each table's kept
    rows are its next version and its removed rows go to ``removed/``.  The six versions are
    committed together.
    """
    t = Tables(spark, folder)
    targets = delete_targets(t.account_changes)

    def marked(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
        hits = keys.select(F.col(col)).distinct().withColumn(flag, F.lit(True))
        return df.join(hits, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

    accounts = marked(t.accounts, targets, "account_id", "_gone")
    devices = marked(t.devices, targets, "account_id", "_gone")
    members = marked(t.account_members, targets, "account_id", "_gone")
    groups = marked(t.device_groups, targets, "account_id", "_gone")
    removed_devices = devices.where("_gone").select("device_id")
    removed_groups = groups.where("_gone").select("group_id")
    links = marked(marked(t.group_devices, removed_groups, "group_id", "_g"), removed_devices, "device_id", "_d")
    links = links.withColumn("_gone", F.col("_g") | F.col("_d")).drop("_g", "_d")
    favourites = marked(t.favourites, removed_devices, "device_id", "_gone")

    tables = {
        "accounts": (accounts, t.accounts.columns),
        "devices": (devices, t.devices.columns),
        "account_members": (members, t.account_members.columns),
        "device_groups": (groups, t.device_groups.columns),
        "group_devices": (links, t.group_devices.columns),
        "favourites": (favourites, t.favourites.columns),
    }
    store = output_store(spark, "cascade-chain", out_dir)
    # The kept rows are the table's next version; the removed ones go to a folder of their own.
    for name, (df, cols) in tables.items():
        store.write(df.where(~F.col("_gone")).select(*cols), name)
    removed = {name: store.write(df.where("_gone").select(*cols), f"removed/{name}") for name, (df, cols) in tables.items()}
    store.commit(list(tables))
    counts = [
        rows.agg(F.count("*").alias("removed_rows")).select(F.lit(name).alias("table_name"), "removed_rows")
        for name, rows in removed.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


CASCADE_DELETE_FULL_CHAIN_SQL = """
WITH t AS (SELECT DISTINCT account_id FROM account_changes WHERE op = 'delete' AND account_id IS NOT NULL),
rd AS (SELECT device_id FROM devices WHERE account_id IN (SELECT account_id FROM t)),
rg AS (SELECT group_id FROM device_groups WHERE account_id IN (SELECT account_id FROM t))
SELECT 'accounts' AS table_name, (SELECT COUNT(*) FROM accounts WHERE account_id IN (SELECT account_id FROM t)) AS removed_rows
UNION ALL SELECT 'devices', (SELECT COUNT(*) FROM rd)
UNION ALL SELECT 'account_members', (SELECT COUNT(*) FROM account_members WHERE account_id IN (SELECT account_id FROM t))
UNION ALL SELECT 'device_groups', (SELECT COUNT(*) FROM rg)
UNION ALL SELECT 'group_devices', (SELECT COUNT(*) FROM group_devices
  WHERE group_id IN (SELECT group_id FROM rg) OR device_id IN (SELECT device_id FROM rd))
UNION ALL SELECT 'favourites', (SELECT COUNT(*) FROM favourites WHERE device_id IN (SELECT device_id FROM rd))
"""
