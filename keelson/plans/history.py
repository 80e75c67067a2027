"""The history of every device, from the device and the account feed in one time order.

A device changes through its own feed and through its account: when the account takes a new id the
device carries it from then on, and when the account is deleted the device goes too.  At equal
times device changes come first.

* Accounts do not depend on devices, so their feed is resolved first.  It gives each account's
  stays at its successive ids; the stays of one account form a chain.
* A device change that names an account is matched with the stay that holds this id at that moment.
  From there the chain tells under which ids the device lives on and when it ends with its account.
* Whether a device is present before a change follows from the last change that gave it an account
  or removed it.  Changes are first taken as accepted; those that turn out to meet a wrong state or a
  chip in use are refused in the next round, until nothing changes.  Every decision rests on
  earlier changes alone, so this ends with the row-by-row result.  After the first round only
  devices with a refused change or a chip that others want are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators.scan import has_hot_key, prepare_scan, scan_before
from keelson.plans.accounts import last_stays, prepare_account_changes, refused_account_changes, resolve_account_changes
from keelson.plans.changes import filled_changes, judged_changes
from keelson.plans.common import DEVICE_VALUE_COLUMNS, output_store
from keelson.sources.store import commit_tables, materialize, settle
from keelson.sources.tables import Tables

#: The common order of both feeds: stored rows, then changes, of devices (feed 0) before accounts (1).
TIME = ["_is_change", "change_ts", "_feed", "change_id"]
#: So many tasks at most share the stored devices of one account.
OWNER_SLICES = 4
HISTORY_COLUMNS = [
    "device_id", "version", "valid_from", "valid_to", "chip_id", "device_name", "device_type", "powered_by", "account_id", "description",
]


def _owner(held: bool) -> Column:
    """Who holds an account id: the account's chain of stays, where in it, and when it is deleted."""
    until = F.when(F.col("_last_end.role") == "delete", F.struct(F.col("_last_end.change_ts").alias("ts"), F.col("_last_end.change_id").alias("id")))
    since = F.struct("_is_change", "change_ts", "change_id")
    return F.struct(F.lit(held).alias("held"), F.col("_last").alias("chain"), since.alias("since"), until.alias("until"))


def _with_owners(rows: DataFrame, accounts: DataFrame, stays: DataFrame) -> DataFrame:
    """Device changes with the holder, at their moment, of the account id they assign."""
    begun = stays.select(F.col("id").alias("account_id"), *TIME, _owner(True).alias("_at"))
    ended = stays.where("_end is not null").select(
        F.col("id").alias("account_id"), "_end._is_change", "_end.change_ts", F.lit(1).alias("_feed"), "_end.change_id", _owner(False).alias("_at")
    )
    unchanged = accounts.join(stays.where("role = 'stored'").select(F.col("id").alias("account_id")), "account_id", "left_anti")
    kept = F.struct(F.lit(True).alias("held"), *[F.lit(None).cast(begun.schema["_at"].dataType[f].dataType).alias(f) for f in ("chain", "since", "until")])
    first = {"_is_change": F.lit(False), "change_ts": F.lit(None).cast("timestamp_ntz"), "_feed": F.lit(1), "change_id": F.lit(None).cast("bigint")}
    marks = begun.unionByName(ended).unionByName(unchanged.select("account_id", *[v.alias(k) for k, v in first.items()], kept.alias("_at")))
    names = (F.col("op") == "insert") | ((F.col("op") == "update") & fx.assigned("account_id"))
    asked = rows.where(names & F.col("account_id").isNotNull()).select("account_id", F.lit(True).alias("_is_change"), "change_ts", F.lit(0).alias("_feed"), "change_id")
    merged = prepare_scan(marks.unionByName(asked, allowMissingColumns=True), ["account_id"], TIME)
    found = scan_before(merged, ["account_id"], TIME, F.col("_at"), "_owner").where("_feed = 0").select("change_id", "_owner")
    return rows.join(found, "change_id", "left").withColumn("_account_known", fx.is_true(F.col("_owner.held")))


def _events(devices: DataFrame, changes: DataFrame, stays: DataFrame) -> DataFrame:
    """Stored devices and their changes.  A stored device belongs to whoever holds its account id first."""
    first = stays.groupBy(F.col("id").alias("account_id")).agg(F.min_by(_owner(True), F.struct(*TIME)).alias("_owner"))
    # The devices of a very large account meet its first holder in several tasks.
    first = first.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(OWNER_SLICES - 1).cast("long"))))
    dealt = F.pmod(F.xxhash64("device_id"), F.lit(OWNER_SLICES).cast("long")).alias("_slice")
    stored = devices.select("device_id", *DEVICE_VALUE_COLUMNS, dealt).join(first, ["account_id", "_slice"], "left").drop("_slice").withColumns(
        {"op": F.lit("stored"), "_static": F.array().cast("array<string>"), "_is_change": F.lit(False)}
    )
    known = changes.where(F.col("op").isin("insert", "update", "delete")).withColumn("_is_change", F.lit(True))
    return known.drop("_account_known").unionByName(stored, allowMissingColumns=True).withColumn("_feed", F.lit(0))


def _starts() -> Column:
    return F.col("op").isin("stored", "insert")


def _gives_account() -> Column:
    return _starts() | ((F.col("op") == "update") & fx.assigned("account_id"))


def _presence(events: DataFrame, refused: DataFrame, chunked: bool) -> DataFrame:
    """Events with ``_present``, whether the device was there before, if ``refused`` had no effect."""
    # Stored devices have no change id; left out of the join, they don't all meet under null.
    changes, stored = events.where("_is_change"), events.where("not _is_change")
    rows = changes.join(refused, "change_id", "left").unionByName(stored, allowMissingColumns=True)
    rows = rows.withColumn("_goes", (F.size("_static") == 0) & F.col("chip_taken").isNull())
    rows = prepare_scan(rows, ["device_id"], TIME, chunked=chunked)
    until = F.col("_owner.until.ts")
    state = F.when(F.col("op") == "delete", F.struct(F.lit(False).alias("there"), F.lit(None).cast("timestamp_ntz").alias("until"))).when(
        F.col("_goes") & _gives_account(), F.struct(F.lit(True).alias("there"), until.alias("until"))
    )
    rows = scan_before(rows, ["device_id"], TIME, state, "_state")
    gone = fx.is_true(F.col("_state.until") < F.col("change_ts"))
    return rows.withColumn("_present", fx.is_true(F.col("_state.there")) & ~gone)


def _chips_taken(rows: DataFrame, wanted: DataFrame, chunked_device: bool, chunked_chip: bool) -> DataFrame:
    """The inserts among ``wanted`` whose chip a present device has at their moment.

    A device has its chip from each change that gives it an account until the next one, its removal
    or the end of that account.  At one moment an end comes first and a beginning last.
    """
    begins, next_time = F.col("_goes") & _gives_account(), F.struct(*TIME)
    rows = scan_before(rows, ["device_id"], TIME, F.when(F.col("_goes") & _starts(), F.struct("chip_id")), "_chip")
    rows = scan_before(rows, ["device_id"], TIME, F.when(begins | (F.col("op") == "delete"), next_time), "_next", reverse=True)
    chip = F.when(_starts(), F.col("chip_id")).otherwise(F.col("_chip.chip_id"))
    spans = rows.where(begins).withColumn("chip_id", chip).join(wanted.select("chip_id").distinct(), "chip_id", "left_semi")
    until = F.col("_owner.until")
    with_account = F.struct(F.lit(True).alias("_is_change"), until["ts"].alias("change_ts"), F.lit(1).alias("_feed"), until["id"].alias("change_id"))
    end = F.when(until.isNotNull() & (F.col("_next").isNull() | (until["ts"] < F.col("_next.change_ts"))), with_account).otherwise(F.col("_next"))
    mark = lambda kind, change: [F.lit(kind).alias("_kind"), F.lit(change).alias("_change")]
    opened = spans.select("chip_id", *TIME, *mark(2, 1))
    closed = spans.withColumn("_end", end).where("_end is not null").select("chip_id", *[F.col(f"_end.{c}").alias(c) for c in TIME], *mark(0, -1))
    asked = wanted.select("chip_id", *TIME, *mark(1, 0))
    order = [*TIME, "_kind"]
    marks = prepare_scan(opened.unionByName(closed).unionByName(asked), ["chip_id"], order, chunked=chunked_chip)
    marks = scan_before(marks, ["chip_id"], order, F.col("_change"), "_holders", how="sum")
    return marks.where("_kind = 1 and _holders > 0").select("change_id", F.lit(True).alias("_taken"))


def _resolve(events: DataFrame) -> tuple[DataFrame, bool]:
    """All events with presence before them and, in ``chip_taken``, what was refused for the state it met."""
    clean = events.where(_starts() & (F.size("_static") == 0) & F.col("chip_id").isNotNull())
    several = clean.groupBy("chip_id").count().where("count > 1").select("chip_id")
    rivals = materialize(clean.join(several, "chip_id", "left_semi").select("device_id", "op", "chip_id", *TIME))
    wanted = rivals.where("op = 'insert'")
    hot_device, hot_chip = has_hot_key(events, ["device_id"]), has_hot_key(rivals, ["chip_id"])

    def refusals(part: DataFrame, refused: DataFrame) -> DataFrame:
        rows = _presence(part, refused, hot_device).withColumnRenamed("chip_taken", "_before")
        taken = _chips_taken(rows, wanted, hot_device, hot_chip)
        wrong = F.when(F.col("op") == "insert", F.col("_present") | F.col("_taken").isNotNull()).otherwise(~F.col("_present"))
        judged = rows.where((F.size("_static") == 0) & _gives_account() & (F.col("op") != "stored")).join(taken, "change_id", "left")
        return settle(judged.where(wrong).select("change_id", F.col("_taken").isNotNull().alias("chip_taken"), "device_id"), "refused-changes")

    none = events.sparkSession.createDataFrame([], "change_id bigint, chip_taken boolean")
    found = refusals(events, none)
    again = found.select("device_id").unionByName(rivals.select("device_id")).distinct()
    part = materialize(events.join(again, "device_id", "left_semi"))
    refused = found.drop("device_id")
    while not part.isEmpty():
        found = refusals(part, refused).drop("device_id")
        same = found.exceptAll(refused).isEmpty() and refused.exceptAll(found).isEmpty()
        refused = found
        if same:
            break
    return materialize(_presence(events, refused, hot_device)), hot_device


def _accepted() -> Column:
    there = F.col("_present")
    return F.when(F.col("op") == "delete", there).when(F.col("op") == "update", F.col("_goes") & there).otherwise(F.col("_goes"))


def _versions(rows: DataFrame, stays: DataFrame, chunked: bool) -> DataFrame:
    """One row per version of each device, from accepted changes and from what happened to its account."""
    op, value = F.col("op"), lambda c: F.struct(c.alias("v"))
    done = rows.where(_accepted())
    cut = F.when(_gives_account() | (op == "delete"), F.col("change_ts"))
    done = scan_before(done, ["device_id"], TIME, cut, "_cut", reverse=True)
    sets = lambda c: _starts() | ((op == "update") & fx.assigned(c))
    name = F.when(op == "insert", fx.auto_name("device_name", "device_id")).otherwise(F.col("device_name"))
    own = done.select(
        "device_id", *TIME, (op == "delete").alias("_gone"),
        F.when(_starts(), F.struct("chip_id", "device_type", "powered_by")).alias("_fixed"),
        F.when(sets("device_name"), value(name)).alias("_name"),
        F.when(sets("account_id"), value(F.col("account_id"))).alias("_account"),
        F.when(sets("description"), value(F.col("description"))).alias("_text"),
    )
    under = done.where(_gives_account() & F.col("_owner.chain").isNotNull()).select("device_id", "_owner", "_cut")
    ended = under.where("_owner.until is not null and (_cut is null or _owner.until.ts < _cut)").select(
        "device_id", F.lit(True).alias("_is_change"), F.col("_owner.until.ts").alias("change_ts"), F.lit(1).alias("_feed"),
        F.col("_owner.until.id").alias("change_id"), F.lit(True).alias("_gone"),
    )
    moves = stays.where("role = 'in'").select("_last", "id", *TIME)
    later = F.struct("_is_change", "change_ts", "change_id") > F.col("_owner.since")
    moved = under.join(moves, (F.col("_owner.chain") == F.col("_last")) & later & (F.col("_cut").isNull() | (F.col("change_ts") < F.col("_cut"))))
    moved = moved.select("device_id", *TIME, F.lit(False).alias("_gone"), value(F.col("id")).alias("_account"))
    marks = own.unionByName(ended, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)

    marks = prepare_scan(marks, ["device_id"], TIME, chunked=chunked)
    for c in ("_fixed", "_name", "_account", "_text"):
        marks = scan_before(marks, ["device_id"], TIME, F.col(c), "_earlier").withColumn(c, F.coalesce(c, "_earlier")).drop("_earlier")
    now = F.when(~F.col("_gone"), F.struct("_fixed", "_name", "_account", "_text"))
    marks = scan_before(marks.withColumn("_now", now), ["device_id"], TIME, value(F.col("_now")), "_before")
    marks = marks.where(F.col("_gone") | ~F.col("_now").eqNullSafe(F.col("_before.v")))
    marks = scan_before(marks, ["device_id"], TIME, (~F.col("_gone")).cast("bigint"), "_count", how="sum")
    marks = scan_before(marks, ["device_id"], TIME, F.col("change_ts"), "valid_to", reverse=True)
    return marks.where("not _gone").select(
        "device_id", (F.col("_count") + 1).alias("version"), F.col("change_ts").alias("valid_from"), "valid_to", "_fixed.*",
        F.col("_name.v").alias("device_name"), F.col("_account.v").alias("account_id"), F.col("_text.v").alias("description"),
    ).select(*HISTORY_COLUMNS)


def _refused_device_changes(changes: DataFrame, rows: DataFrame) -> DataFrame:
    """Every refused device change with its reasons."""
    op, there = F.col("op"), F.col("_present")
    met = F.array(
        F.when((op == "insert") & there, F.lit("id_taken")),
        F.when((op == "insert") & F.col("chip_taken"), F.lit("chip_taken")),
        F.when((op == "update") & ~there, F.lit("absent_device")),
    )
    later = rows.where("_is_change").select("change_id", F.array_compact(met).alias("_met"))
    reasons = F.array_sort(F.array_union("_static", F.coalesce("_met", F.array().cast("array<string>"))))
    found = changes.join(later, "change_id", "left").withColumn("reasons", reasons)
    return found.where(F.size("reasons") > 0).select("change_id", "device_id", "op", "reasons")


def history_of(accounts: DataFrame, devices: DataFrame, device_changes: DataFrame, account_changes: DataFrame) -> dict[str, DataFrame]:
    """The versions of all devices under both feeds, and the refused changes of each."""
    prepared = materialize(prepare_account_changes(account_changes))
    all_stays, refused = resolve_account_changes(accounts, prepared)
    stays = materialize(last_stays(all_stays).withColumn("_feed", F.lit(1)))
    changes = materialize(judged_changes(_with_owners(filled_changes(device_changes), accounts, stays)))
    rows, chunked = _resolve(materialize(_events(devices, changes, stays)))
    return {
        "history": _versions(rows, stays, chunked),
        "refused_device_changes": _refused_device_changes(changes, rows),
        "refused_account_changes": refused_account_changes(prepared, all_stays, refused),
    }


def device_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every device with its owner and the time it was valid.

    Stored devices are version 1 without a beginning; a version without an end is still valid.
    Writes the history and both feeds' refused changes, committed together.
    """
    t = Tables(spark, folder)
    store = output_store(spark, "device-history", out_dir)
    return commit_tables(spark, store.root, history_of(t.accounts, t.devices, t.device_changes, t.account_changes))["history"]


def statement_of(history: DataFrame) -> DataFrame:
    """Per account id and month: devices held at the start, gained, lost, held at the end and at most.

    Changes of one moment count by their joint effect.  Versions are first summed per moment, so an
    account with very many devices has one row for each moment in the running count.
    """
    nearby = history.select("device_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("_from"), F.col("account_id").alias("_next"))
    linked = history.join(nearby, ["device_id", "version"], "left")
    stays_on = fx.is_true((F.col("valid_to") == F.col("_from")) & (F.col("account_id") == F.col("_next")))
    # A version that goes on under the same account loses nothing, and the next one gains nothing.
    lost = linked.where(F.col("valid_to").isNotNull() & ~stays_on).select("account_id", F.col("valid_to").alias("ts"), F.lit(0).alias("gain"), F.lit(1).alias("loss"))
    gained = history.select("account_id", F.col("valid_from").alias("ts"), F.lit(1).alias("gain"), F.lit(0).alias("loss"))
    kept = linked.where(stays_on).select("account_id", F.col("valid_to").alias("ts"), F.lit(-1).alias("gain"), F.lit(0).alias("loss"))
    moments = gained.unionByName(lost).unionByName(kept).where("account_id is not null").groupBy("account_id", "ts").agg(
        F.sum("gain").alias("gain"), F.sum("loss").alias("loss")
    ).where("gain > 0 or loss > 0")
    change = F.col("gain") - F.col("loss")
    moments = scan_before(prepare_scan(moments, ["account_id"], ["ts"]), ["account_id"], ["ts"], change, "before", how="sum")
    moments = moments.where("ts is not null").withColumn("after", F.col("before") + change)
    months = moments.groupBy("account_id", F.trunc("ts", "month").alias("month")).agg(
        F.min_by("before", "ts").alias("opening"), F.sum("gain").alias("gained"), F.sum("loss").alias("lost"),
        F.max_by("after", "ts").alias("closing"), F.max("after").alias("_most"),
    )
    return months.withColumn("peak", F.greatest("opening", "_most")).drop("_most")


def monthly_device_statement(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What each account gained and lost in every month that changed its devices."""
    return statement_of(device_history(spark, folder, out_dir))
