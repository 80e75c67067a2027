import pytest
import sequential as seq
from oracle import rows_of_spark

from keelson.plans import changes
from keelson.sources.tables import DEVICE_CHANGES_SCHEMA, DEVICE_SCHEMA


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_change_feed_matches_row_by_row(spark, data_root, which, tmp_path):
    folder = f"{data_root}/{which}"
    out = changes.run_device_changes(spark, folder, str(tmp_path / "out"))
    want_devices, want_audit = seq.apply_device_changes(folder)
    got = rows_of_spark(out["devices"].select(*changes.DEVICE_COLUMNS))
    assert got == sorted(want_devices, key=repr)
    assert rows_of_spark(out["audit"]) == sorted(want_audit, key=repr)


def test_snapshot_diff_labels(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, v string")
    after = spark.createDataFrame([(1, "a"), (2, "c"), (3, None), (4, "d")], "k long, v string")
    got = sorted(tuple(r) for r in changes.snapshot_diff(before, after, "k").collect())
    assert got == [(2, "changed"), (4, "inserted")]
    got = sorted(tuple(r) for r in changes.snapshot_diff(after, before, "k").collect())
    assert got == [(2, "changed"), (4, "deleted")]


def test_snapshot_diff_job_labels_what_the_feed_changed(spark, odd_dir):
    before = {d["device_id"]: tuple(d[c] for c in seq.DEVICE_FIELDS) for d in seq.table(odd_dir, "devices")}
    after = {d[0]: d[1:] for d in seq.apply_device_changes(odd_dir)[0]}
    want = {i: "inserted" for i in after.keys() - before.keys()} | {i: "deleted" for i in before.keys() - after.keys()}
    want |= {i: "changed" for i in after.keys() & before.keys() if after[i] != before[i]}
    assert {r["device_id"]: r["change"] for r in changes.device_snapshot_diff(spark, odd_dir).collect()} == want


def test_only_devices_that_a_change_names_get_a_timeline(spark, monkeypatch):
    """The other devices pass as they are."""
    seen, final = [], changes.final_devices
    monkeypatch.setattr(changes, "final_devices", lambda timeline: seen.append(timeline) or final(timeline))
    devices = spark.createDataFrame([(i, f"C{i}", "x", 1, False, 1, "") for i in (1, 2, 3)], DEVICE_SCHEMA)
    feed = spark.createDataFrame([(7, None, "update", 2, ["device_name"], "y", None, None, None, None, None)], DEVICE_CHANGES_SCHEMA)
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    after = changes.apply_changes(devices, feed, accounts)["devices"]
    assert {r.device_id: r.device_name for r in after.collect()} == {1: "x", 2: "y", 3: "x"}
    assert {r.device_id for r in seen[0].collect()} == {2}
