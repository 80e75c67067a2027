"""Applying the device change feed under the table's rules.

Changes count once per change id and apply in (change_ts, change_id) order.  Inserts take the
defaults and auto-naming and are refused when the id is present, the chip breaks a rule or is
held by a present device, the type or name breaks a rule, or the owner is unknown.  Updates are
refused when they assign chip, type or power, name an absent device or assign an unknown
owner.  Deletes remove a present device and leave an audit line.  Any other op is refused.

The feed is applied as one plan instead of a loop:

* Per device, the stored row and the device's changes form a timeline.  Whether the device is
  present before a change is the last "set" event before it (stored row or accepted insert:
  present; delete: absent).  It is found with a two-level ordered scan (``keelson.operators.scan``)
  so that a device with a very long history is still spread over many tasks.  Updates and
  deletes succeed exactly when the device is present; an insert succeeds when it is absent.
* Chip holding couples devices: an insert is refused while another present device holds its
  chip.  The holding intervals follow from the presence timelines, and the timelines from the
  accepted inserts, so the refused-by-chip set is found by iterating both until it stops
  changing.  Every step decides each change from strictly earlier ones, so the fixed point is
  the sequential result.  Only inserts whose chip occurs more than once among stored chips and
  candidate inserts can ever be refused this way; the loop usually ends after one round.
* The final row of a device is its last accepted insert (or stored row) with the columns that
  later accepted updates assign, taken with ``max_by`` aggregates that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import scalar as fx
from keelson.operators.changes import once_per_id
from keelson.operators.constraints import apply_defaults
from keelson.operators.scan import CHUNK, has_hot_key, prepare_scan, scan_before
from keelson.plans.common import DEVICE_DEFAULTS, DEVICE_VALUE_COLUMNS, output_store
from keelson.sources.store import commit_tables, materialize, settle
from keelson.sources.tables import DEVICE_COLUMNS, Tables

GUARDED = ["chip_id", "device_type", "powered_by"]
UPDATABLE = ["device_name", "description", "account_id"]
EVENT_ORDER = ["_is_change", "change_ts", "change_id"]


def _order() -> Column:
    """Event order: the stored row first, then changes by (change_ts, change_id)."""
    return F.struct(
        (F.col("op") != F.lit("stored")).alias("is_change"), F.col("change_ts").alias("ts"), F.col("change_id").alias("id")
    )


def filled_changes(changes: DataFrame) -> DataFrame:
    """Changes once per id, inserts with the defaults of the columns they leave out."""
    once = once_per_id(changes, "change_id")
    defaults = apply_defaults(once.where(F.col("op") == "insert"), DEVICE_VALUE_COLUMNS, DEVICE_DEFAULTS)
    return defaults.unionByName(once.where(~fx.is_true(F.col("op") == "insert")))


def prepare_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Changes once per id with defaults on inserts and every check that needs no history."""
    rows = filled_changes(changes)
    known = accounts.where(F.col("account_id").isNotNull()).select(F.col("account_id").alias("_known")).distinct()
    rows = rows.join(known, F.col("account_id") == F.col("_known"), "left").withColumn(
        "_account_known", F.col("_known").isNotNull()
    ).drop("_known")
    return judged_changes(rows).drop("_account_known")


def judged_changes(rows: DataFrame) -> DataFrame:
    """In ``_static`` what is wrong with each change by itself; ``_account_known`` tells whether its account exists."""
    insert_rules = [
        ("chip_null", F.col("chip_id").isNull()),
        ("chip_length", fx.longer_than("chip_id", fx.CHIP_LENGTH)),
        ("chip_case", fx.not_upper("chip_id")),
        ("type_domain", fx.not_in_domain("device_type", fx.DEVICE_TYPES)),
        ("name_length", fx.longer_than("device_name", fx.NAME_LENGTH)),
        ("account_missing", ~F.col("_account_known")),
    ]
    update_rules = [
        ("guarded_column", fx.assigns_any(GUARDED)),
        ("account_missing", fx.assigned("account_id") & ~F.col("_account_known")),
    ]
    op = F.col("op")
    static = (
        F.when(op == "insert", fx.sorted_violations(insert_rules))
        .when(op == "update", fx.sorted_violations(update_rules))
        .when(op == "delete", F.array().cast("array<string>"))
        .otherwise(F.array(F.lit("unknown_op")))
    )
    return rows.withColumn("_static", static)


def _timeline(base: DataFrame, changes: DataFrame, blocked: DataFrame, chunked: bool = False) -> DataFrame:
    """Events per device with presence before each event and the outcome of each change."""
    stored = base.select(
        F.lit(None).cast("timestamp_ntz").alias("change_ts"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("stored").alias("op"),
        "device_id",
        F.lit(None).cast("array<string>").alias("set_columns"),
        *DEVICE_VALUE_COLUMNS,
        F.array().cast("array<string>").alias("_static"),
    )
    marks = blocked.select("change_id", F.lit(True).alias("_chip_held"))
    events = (
        changes.where(F.col("op").isin("insert", "update", "delete"))
        .select(*stored.columns)
        .join(marks, "change_id", "left")
        .unionByName(stored.withColumn("_chip_held", F.lit(None).cast("boolean")))
        .withColumn("_chip_held", F.coalesce(F.col("_chip_held"), F.lit(False)))
    )
    op = F.col("op")
    events = prepare_scan(
        events.withColumn("_is_change", op != F.lit("stored")), ["device_id"], EVENT_ORDER, chunked=chunked
    )
    clean_insert = (op == "insert") & (F.size("_static") == 0) & ~F.col("_chip_held")
    sets = F.when(op == "stored", F.lit(True)).when(clean_insert, F.lit(True)).when(op == "delete", F.lit(False))
    timed = scan_before(events, ["device_id"], EVENT_ORDER, sets, "_present_before")
    timed = timed.withColumn("_present_before", F.coalesce(F.col("_present_before"), F.lit(False)))
    present = F.col("_present_before")
    ok = (
        F.when(op == "stored", F.lit(True))
        .when(op == "insert", clean_insert & ~present)
        .when(op == "update", (F.size("_static") == 0) & present)
        .when(op == "delete", present)
    )
    timed = timed.withColumn("_ok", ok)
    start = (op.isin("stored", "insert")) & F.col("_ok")
    name_set = start | ((op == "update") & F.col("_ok") & fx.assigned("device_name"))
    named = F.when(op == "insert", fx.auto_name("device_name", "device_id")).otherwise(F.col("device_name"))
    timed = timed.withColumn("_start", start)
    timed = scan_before(timed, ["device_id"], EVENT_ORDER, F.when(op == "delete", _order()), "_end", reverse=True)
    return scan_before(
        timed, ["device_id"], EVENT_ORDER, F.when(name_set, F.struct(named.alias("v"))), "_name_before"
    ).drop(CHUNK)


def _chip_held(timeline: DataFrame, inserts: DataFrame, chunked: bool = False) -> DataFrame:
    """Inserts whose chip a present device holds at their moment: change ids to refuse.

    Each start event opens a holding interval on its chip, closed by the device's next delete.
    Open and close marks and the inserts are merged per chip in order; a running count of open
    intervals above zero at an insert means the chip is held.
    """
    chips = inserts.select("chip_id").distinct()
    starts = timeline.where("_start").join(chips, "chip_id", "left_semi")
    # At one moment a close comes before a probe, and a probe before an open, so an insert
    # never sees the interval it opens itself.
    opens = starts.select("chip_id", F.col("change_ts"), F.col("change_id"), F.lit(2).alias("_kind"), F.lit(1).alias("_delta"))
    closes = starts.where(F.col("_end").isNotNull()).select(
        "chip_id", F.col("_end.ts").alias("change_ts"), F.col("_end.id").alias("change_id"),
        F.lit(0).alias("_kind"), F.lit(-1).alias("_delta"),
    )
    probes = inserts.select("chip_id", "change_ts", "change_id", F.lit(1).alias("_kind"), F.lit(0).alias("_delta"))
    merged = prepare_scan(
        opens.unionByName(closes).unionByName(probes), ["chip_id"], ["change_ts", "change_id", "_kind"], chunked=chunked
    )
    held = scan_before(merged, ["chip_id"], ["change_ts", "change_id", "_kind"], F.col("_delta"), "_open", how="sum")
    return held.where((F.col("_kind") == 1) & (F.col("_open") > 0)).select("change_id")


def resolve_changes(base: DataFrame, changes: DataFrame, named: DataFrame) -> DataFrame:
    """The timeline of every device that a change names, with the chip-held set at its fixed point.

    Only inserts whose chip is also stored or inserted elsewhere ("contested") can be refused
    for a held chip, and only devices that ever hold a contested chip or receive a contested
    insert can change from one round to the next.  The loop therefore runs on that small slice
    of devices; the timeline of all ``named`` devices is built once, with the final refused set.
    """
    clean_inserts = changes.where((F.col("op") == "insert") & (F.size("_static") == 0))
    holders = base.select("chip_id").unionByName(clean_inserts.select("chip_id")).where(F.col("chip_id").isNotNull())
    shared = holders.groupBy("chip_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("chip_id")
    contested = materialize(
        clean_inserts.join(shared, "chip_id", "left_semi").select("chip_id", "change_ts", "change_id", "device_id")
    )
    spark = changes.sparkSession
    blocked = spark.createDataFrame([], "change_id bigint")
    # Whether one device or one chip is hot enough to need chunked scans: decided once, since
    # the events do not change between rounds.
    hot_device = has_hot_key(base.select("device_id").unionByName(changes.select("device_id")), ["device_id"])
    hot_chip = has_hot_key(holders, ["chip_id"])
    if contested.limit(1).count() > 0:
        involved = (
            base.join(contested.select("chip_id").distinct(), "chip_id", "left_semi")
            .select("device_id")
            .unionByName(contested.select("device_id"))
            .distinct()
        )
        slice_base = materialize(base.join(involved, "device_id", "left_semi"))
        slice_changes = materialize(changes.join(involved, "device_id", "left_semi"))
        while True:
            timeline = _timeline(slice_base, slice_changes, blocked, hot_device)
            held = materialize(_chip_held(timeline, contested, hot_chip))
            changed = held.join(blocked, "change_id", "left_anti").limit(1).count() + blocked.join(
                held, "change_id", "left_anti"
            ).limit(1).count()
            blocked = held
            if changed == 0:
                break
    return materialize(_timeline(base.join(named, "device_id", "left_semi"), changes, blocked, hot_device))


def final_devices(timeline: DataFrame) -> DataFrame:
    """Each device present at the end, as its last start with the later accepted updates."""
    order = _order()
    last_start = (
        timeline.where("_start")
        .groupBy("device_id")
        .agg(
            F.max_by(
                F.struct(
                    order.alias("o"),
                    F.col("chip_id"),
                    F.when(F.col("op") == "insert", fx.auto_name("device_name", "device_id"))
                    .otherwise(F.col("device_name"))
                    .alias("device_name"),
                    F.col("device_type"),
                    F.col("powered_by"),
                    F.col("account_id"),
                    F.col("description"),
                ),
                order,
            ).alias("_s")
        )
    )
    last_set = (
        timeline.where(F.col("_start") | ((F.col("op") == "delete") & F.col("_ok")))
        .groupBy("device_id")
        .agg(F.max_by(F.col("op") != "delete", order).alias("_present"))
    )
    updates = timeline.where((F.col("op") == "update") & F.col("_ok"))
    latest = updates.groupBy("device_id").agg(
        *[
            F.max_by(F.when(fx.assigned(c), F.struct(order.alias("o"), F.col(c).alias("v"))), F.when(fx.assigned(c), order)).alias(f"_u_{c}")
            for c in UPDATABLE
        ]
    )
    rows = last_start.join(last_set, "device_id").where("_present").join(latest, "device_id", "left")

    def value(c: str) -> Column:
        upd = F.col(f"_u_{c}")
        return F.when(upd.isNotNull() & (upd["o"] > F.col("_s.o")), upd["v"]).otherwise(F.col(f"_s.{c}"))

    return rows.select(
        "device_id",
        F.col("_s.chip_id").alias("chip_id"),
        value("device_name").alias("device_name"),
        F.col("_s.device_type").alias("device_type"),
        F.col("_s.powered_by").alias("powered_by"),
        value("account_id").alias("account_id"),
        value("description").alias("description"),
    )


def audit_lines(timeline: DataFrame) -> DataFrame:
    """One line per delete that removed a present device, with its name at removal."""
    deletes = timeline.where((F.col("op") == "delete") & F.col("_ok"))
    name = F.col("_name_before.v")
    return deletes.select("change_id", "device_id", name.alias("device_name"), fx.delete_audit_message(name).alias("message"))


def refused_changes(timeline: DataFrame, changes: DataFrame) -> DataFrame:
    """Refused changes with every reason: static ones plus those that need history."""
    judged = timeline.where((F.col("op") != "stored") & ~F.col("_ok") & (F.col("op") != "delete")).select(
        "change_id",
        "device_id",
        "op",
        F.array_sort(
            F.array_union(
                "_static",
                F.filter(
                    F.array(
                        F.when((F.col("op") == "insert") & F.col("_present_before"), F.lit("id_taken")),
                        F.when((F.col("op") == "insert") & F.col("_chip_held"), F.lit("chip_taken")),
                        F.when((F.col("op") == "update") & ~F.col("_present_before"), F.lit("absent_device")),
                    ),
                    lambda v: v.isNotNull(),
                ),
            )
        ).alias("reasons"),
    )
    unknown = changes.where(~F.col("op").isin("insert", "update", "delete")).select(
        "change_id", "device_id", "op", F.col("_static").alias("reasons")
    )
    return judged.unionByName(unknown)


def apply_changes(base: DataFrame, changes: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    """Apply a raw change feed to a device table: next devices, audit lines, refused changes."""
    prepared = materialize(prepare_changes(changes, accounts))
    base = base.select(*DEVICE_COLUMNS)
    named = settle(prepared.select("device_id").distinct(), "named-devices")
    timeline = resolve_changes(base, prepared, named)
    return {
        "devices": final_devices(timeline).unionByName(base.join(named, "device_id", "left_anti")),
        "audit": audit_lines(timeline),
        "refused": refused_changes(timeline, prepared),
    }


def run_device_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    out = apply_changes(t.devices, t.device_changes, t.accounts)
    store = output_store(spark, "device-changes", out_dir)
    return commit_tables(spark, store.root, out)


def apply_device_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The device table after the whole change feed, one row per remaining device."""
    return run_device_changes(spark, folder, out_dir)["devices"].select(*DEVICE_COLUMNS)


def delete_audit_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One audit line per delete of the change feed that removed a present device."""
    return run_device_changes(spark, folder, out_dir)["audit"]


def device_snapshot_diff(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Label devices changed, inserted or deleted between the stored table and the table after
    the change feed; two NULLs count as equal, unchanged devices are left out."""
    before = Tables(spark, folder).devices.select(*DEVICE_COLUMNS)
    after = apply_device_changes(spark, folder, out_dir)
    return snapshot_diff(before, after, "device_id")


def snapshot_diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows changed, inserted or deleted between two reads of a table with a unique key."""
    cols = [c for c in before.columns if c != key]
    a = before.select(key, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    b = after.select(key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    joined = a.join(b, key, "full_outer")
    same = F.col("_a").eqNullSafe(F.col("_b"))
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("inserted"))
        .when(F.col("_in_b").isNull(), F.lit("deleted"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(key, change.alias("change")).where(F.col("change").isNotNull())
