"""Applying the account change feed: inserts, limit updates, deletes and changes of id.

Changes count once per change id and apply in (change_ts, change_id) order, each to what earlier
ones left.  Devices belong to whichever account holds the id they carry, so they follow an account
to its new id and go with it when it is deleted.

* Per account id, the stored row and the changes form a timeline.  An account's stay at an id
  begins with the stored row, an accepted insert or a change of id that leads there.  It ends with
  a delete or a change of id that leads away.
* A change of id links two stays.  Following these links gives where an account ended up, and so
  where its devices, its limits and its email went.
* Whether an id may change depends on both ids' timelines, and whether an insert may take an email
  on where that email's other holders are.  Both are decided from the timelines of a round before,
  until nothing changes.  Every decision rests on earlier changes alone, so this ends with the
  row-by-row result.  The rounds run over the ids that such changes touch and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators.chains import chain_ends
from keelson.operators.changes import once_per_id
from keelson.operators.relational import child_counts
from keelson.operators.scan import has_hot_key, prepare_scan, scan_before
from keelson.plans.common import output_store
from keelson.plans.loads import account_inserts
from keelson.sources.store import commit_tables, materialize, settle
from keelson.sources.tables import ACCOUNT_COLUMNS, DEVICE_COLUMNS, Tables

LIMITS = ["devices_limit", "users_count_limit"]
OPS = ["insert", "update", "delete", "rekey"]
ORDER = ["_is_change", "change_ts", "change_id"]
#: What an event is to its account id: out and in are the two sides of a change of id.
ROLES = {"insert": "insert", "update": "update", "delete": "delete", "rekey": "out"}


def _order() -> Column:
    return F.struct(*ORDER)


def prepare_account_changes(changes: DataFrame) -> DataFrame:
    """Changes once per id, inserts with defaults, and in ``_static`` what is wrong with each by itself."""
    once = once_per_id(changes, "change_id")
    rows = account_inserts(changes).unionByName(once.where(~fx.is_true(F.col("op") == "insert")), allowMissingColumns=True)
    beyond = {c: fx.is_true(fx.outside(c, fx.TINYINT_MIN, fx.TINYINT_MAX)) for c in LIMITS}
    insert_rules = [
        ("id_null", F.col("account_id").isNull()),
        ("email_null", F.col("email").isNull()),
        ("email_length", fx.longer_than("email", fx.EMAIL_LENGTH)),
        ("limit_range", beyond["devices_limit"] | beyond["users_count_limit"]),
    ]
    absent = ("absent_account", F.col("account_id").isNull())
    update_rules = [
        absent,
        ("guarded_column", fx.assigns_any(["account_id", "email"])),
        ("limit_range", (fx.assigned(LIMITS[0]) & beyond[LIMITS[0]]) | (fx.assigned(LIMITS[1]) & beyond[LIMITS[1]])),
    ]
    rekey_rules = [
        absent,
        ("new_id_null", F.col("new_account_id").isNull()),
        ("new_id_taken", F.col("new_account_id") == F.col("account_id")),
    ]
    op = F.col("op")
    static = (
        F.when(op == "insert", fx.sorted_violations(insert_rules))
        .when(op == "update", fx.sorted_violations(update_rules))
        .when(op == "delete", fx.sorted_violations([absent]))
        .when(op == "rekey", fx.sorted_violations(rekey_rules))
        .otherwise(F.array(F.lit("unknown_op")))
    )
    return rows.withColumn("_static", static)


def _events(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """What happens at each account id that a change names: (id, role, order, values)."""
    clean = changes.where(F.size("_static") == 0)
    values = ["change_ts", "change_id", "email", *LIMITS, "create_date", "last_login_date", "creator_id", "set_columns"]
    clean = clean.withColumns({"last_login_date": F.lit(None).cast("date"), "creator_id": F.lit(None).cast("bigint")})
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("op")]
    at_id = clean.select(F.col("account_id").alias("id"), role.alias("role"), *values)
    arriving = clean.where("op = 'rekey'").select(F.col("new_account_id").alias("id"), F.lit("in").alias("role"), *values)
    named = at_id.unionByName(arriving)
    emails = clean.where("op = 'insert'").select("email").distinct()
    touched = accounts.join(named.select(F.col("id").alias("account_id")).distinct(), "account_id", "left_semi")
    holders = accounts.join(emails, "email", "left_semi").join(
        named.select(F.col("id").alias("account_id")), "account_id", "left_anti"
    )
    stored = touched.select(*ACCOUNT_COLUMNS).unionByName(holders.select(*ACCOUNT_COLUMNS)).select(
        F.col("account_id").alias("id"),
        F.lit("stored").alias("role"),
        F.lit(None).cast("timestamp_ntz").alias("change_ts"),
        F.lit(None).cast("bigint").alias("change_id"),
        "email", *LIMITS, "create_date", "last_login_date", "creator_id",
        F.lit(None).cast("array<string>").alias("set_columns"),
    )
    return named.unionByName(stored).withColumn("_is_change", F.col("role") != "stored")


def _stays(events: DataFrame, refused: DataFrame, chunked: bool) -> DataFrame:
    """Events with whether an account held the id before them, and the stay they belong to.

    ``refused`` names the inserts and changes of id taken as refused for another reason than their
    own id.  ``_stay`` names the stay that a row begins or falls into; a row that begins one has
    ``_end``, the event that ends it.
    """
    marks = refused.select("change_id", F.lit(True).alias("_refused"))
    # Stored accounts have no change id; left out of the join, they don't all meet under null.
    rows = events.where("_is_change").join(marks, "change_id", "left")
    rows = rows.unionByName(events.where("not _is_change"), allowMissingColumns=True).withColumn("_refused", F.coalesce("_refused", F.lit(False)))
    rows = prepare_scan(rows, ["id"], ORDER, chunked=chunked)
    role, goes = F.col("role"), ~F.col("_refused")
    held = (
        F.when(role.isin("stored", "delete"), role == "stored")
        .when(role.isin("insert", "in") & goes, F.lit(True))
        .when((role == "out") & goes, F.lit(False))
    )
    rows = scan_before(rows, ["id"], ORDER, held, "_held").withColumn("_held", F.coalesce("_held", F.lit(False)))
    begins = (role == "stored") | ((role == "insert") & goes & ~F.col("_held")) | ((role == "in") & goes)
    ends = ((role == "delete") & F.col("_held")) | ((role == "out") & goes)
    name = F.struct("_is_change", F.coalesce("change_id", "id").alias("n"))
    rows = rows.withColumn("_begins", begins)
    rows = scan_before(rows, ["id"], ORDER, F.when(F.col("_begins"), name), "_stay")
    rows = rows.withColumn("_stay", F.when(F.col("_begins"), name).otherwise(F.col("_stay")))
    return scan_before(rows, ["id"], ORDER, F.when(ends, F.struct("role", *ORDER)), "_end", reverse=True)


def last_stays(stays: DataFrame) -> DataFrame:
    """Each beginning row with the id of its account's last stay and the event that ended it, if any."""
    begun = stays.where("_begins")
    following = F.struct(F.lit(True).alias("_is_change"), F.col("_end.change_id").alias("n"))
    links = begun.where("_end.role = 'out'").select(F.col("_stay").alias("node"), following.alias("next"))
    ends = chain_ends(links).select(F.col("node").alias("_stay"), F.col("last"))
    begun = begun.join(ends, "_stay", "left").withColumn("_last", F.coalesce("last", "_stay")).drop("last")
    final = begun.select(F.col("_stay").alias("_last"), F.col("id").alias("_last_id"), F.col("_end").alias("_last_end"))
    return begun.join(final, "_last", "left")


def _refusals(stays: DataFrame, inserts: DataFrame, shared: bool, chunked: bool) -> DataFrame:
    """Changes of id and inserts that these stays rule out: (change_id, reason)."""
    side = lambda role: F.max(F.when(F.col("role") == role, F.col("_held")))
    moves = stays.where("role in ('in', 'out')").groupBy("change_id").agg(side("out").alias("held"), side("in").alias("taken"))
    reason = F.when(~F.col("held"), F.lit("absent_account")).when(F.col("taken"), F.lit("new_id_taken"))
    refused = moves.select("change_id", reason.alias("reason")).where("reason is not null")
    if not shared:
        return refused
    # An email is held from its account's first stay until a delete ends the last one.  At one
    # moment an end comes first and a beginning last, so no insert meets its own email.
    emails = inserts.select("email").distinct()
    owners = last_stays(stays).where("role in ('stored', 'insert')").join(emails, "email", "left_semi")
    change = lambda kind, held: [F.lit(kind).alias("_kind"), F.lit(held).alias("_change")]
    begun = owners.select("email", *ORDER, *change(2, 1))
    gone = owners.where("_last_end.role = 'delete'").select("email", *[F.col(f"_last_end.{c}").alias(c) for c in ORDER], *change(0, -1))
    asked = inserts.select("email", F.lit(True).alias("_is_change"), "change_ts", "change_id", *change(1, 0))
    order = [*ORDER, "_kind"]
    marks = prepare_scan(begun.unionByName(gone).unionByName(asked), ["email"], order, chunked=chunked)
    marks = scan_before(marks, ["email"], order, F.col("_change"), "_holders", how="sum")
    return refused.unionByName(marks.where("_kind = 1 and _holders > 0").select("change_id", F.lit("email_taken").alias("reason")))


def resolve_account_changes(accounts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stays at every id that changes name, and what was refused for other reasons than its own id."""
    events = materialize(_events(accounts, changes))
    named = events.where("role in ('stored', 'insert')").where(F.col("email").isNotNull())
    repeated = named.groupBy("email").count().where("count > 1").select("email")
    inserts = materialize(events.where("role = 'insert'").join(repeated, "email", "left_semi").select("email", "change_ts", "change_id"))
    shared = not inserts.isEmpty()
    hot_id, hot_email = has_hot_key(events, ["id"]), shared and has_hot_key(named, ["email"])

    deciding = events.where("role in ('in', 'out')").select("id")
    if shared:
        deciding = deciding.unionByName(named.join(repeated, "email", "left_semi").select("id"))
    part = materialize(events.where("role <> 'update'").join(deciding.distinct(), "id", "left_semi"))
    refused = accounts.sparkSession.createDataFrame([], "change_id bigint, reason string")
    while not part.isEmpty():
        found = settle(_refusals(_stays(part, refused, hot_id), inserts, shared, hot_email), "refused-changes")
        same = found.join(refused, "change_id", "left_anti").isEmpty() and refused.join(found, "change_id", "left_anti").isEmpty()
        refused = found
        if same:
            break
    return materialize(_stays(events, refused, hot_id)), refused


def _next_accounts(accounts: DataFrame, stays: DataFrame, last: DataFrame) -> DataFrame:
    """All remaining accounts under their last ids, with the limits last assigned to them."""
    order = _order()
    updates = stays.where("role = 'update' and _held").join(last.select("_stay", "_last"), "_stay")
    latest = updates.groupBy("_last").agg(
        *[F.max_by(F.when(fx.assigned(c), F.struct(F.col(c).alias("v"))), F.when(fx.assigned(c), order)).alias(f"_new_{c}") for c in LIMITS]
    )
    kept = last.where("role in ('stored', 'insert')").where(~fx.is_true(F.col("_last_end.role") == "delete")).join(latest, "_last", "left")
    limits = {c: F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.v")).otherwise(F.col(c)) for c in LIMITS}
    changed = kept.withColumns(limits).withColumn("account_id", F.col("_last_id")).select(*ACCOUNT_COLUMNS)
    seen = stays.where("role = 'stored'").select(F.col("id").alias("account_id"))
    return accounts.select(*ACCOUNT_COLUMNS).join(seen, "account_id", "left_anti").unionByName(changed)


def _next_devices(devices: DataFrame, last: DataFrame) -> DataFrame:
    """Devices under their accounts' last ids, without those of deleted accounts.

    Whoever holds an id first takes over the devices that carry it, also when it was not stored.
    """
    first = last.groupBy(F.col("id").alias("account_id")).agg(F.min_by(F.struct("_last_id", "_last_end"), _order()).alias("_to"))
    gone = fx.is_true(F.col("_to._last_end.role") == "delete")
    moved = first.where(gone | (F.col("_to._last_id") != F.col("account_id"))).select("account_id", F.col("_to._last_id").alias("_new"), gone.alias("_gone"))
    found = devices.select(*DEVICE_COLUMNS).join(moved, "account_id", "left").where(~fx.is_true(F.col("_gone")))
    return found.withColumn("account_id", F.coalesce("_new", "account_id")).select(*DEVICE_COLUMNS)


def refused_account_changes(changes: DataFrame, stays: DataFrame, refused: DataFrame) -> DataFrame:
    """Every refused change with its reasons."""
    role, held = F.col("role"), F.col("_held")
    own = F.when((role == "insert") & held, F.lit("id_taken")).when(role.isin("update", "delete") & ~held, F.lit("absent_account"))
    later = stays.select("change_id", own.alias("reason")).where("reason is not null").unionByName(refused)
    later = later.groupBy("change_id").agg(F.collect_set("reason").alias("_later"))
    reasons = F.array_sort(F.array_union("_static", F.coalesce("_later", F.array().cast("array<string>"))))
    found = changes.join(later, "change_id", "left").withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return found.select("change_id", "op", "account_id", "new_account_id", "reasons")


def account_changes_applied(accounts: DataFrame, devices: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply a raw feed of account changes: the next accounts and devices, and refused changes."""
    prepared = materialize(prepare_account_changes(changes))
    stays, refused = resolve_account_changes(accounts, prepared)
    last = materialize(last_stays(stays))
    return {
        "accounts": _next_accounts(accounts, stays, last),
        "devices": _next_devices(devices, last),
        "refused": refused_account_changes(prepared, stays, refused),
    }


def apply_account_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each account that the account change feed leaves, with the number of its devices.

    Writes the next accounts and devices and the refused changes, committed together.
    """
    t = Tables(spark, folder)
    store = output_store(spark, "account-changes", out_dir)
    written = commit_tables(spark, store.root, account_changes_applied(t.accounts, t.devices, t.account_changes))
    counted = child_counts(written["accounts"], written["devices"], "account_id", "device_count")
    return counted.select("account_id", "email", "devices_limit", "users_count_limit", "create_date", "device_count")
