import os

import pytest
import sequential as seq
from oracle import rows_of_spark

from keelson.plans.feeds import RUNS, apply_all_feeds, run_feeds
from keelson.sources.tables import DEVICE_COLUMNS, read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feeds_match_row_by_row_and_may_stop_after_any_run(spark, data_root, which, tmp_path):
    folder, work = f"{data_root}/{which}", str(tmp_path)
    states = [run_feeds(spark, folder, work, runs).latest_state() for runs in (1, 2)]
    # The feeds beside the tables of each run, as the row-by-row versions read them.
    for state in states:
        for feed in RUNS:
            os.symlink(f"{folder}/{feed}.parquet", f"{state}/{feed}.parquet")
    decided = seq.quota_load(folder)
    loaded = {d["device_id"]: d["account_id"] for d in seq.table(states[0], "devices")}
    stored = {d["device_id"]: d["account_id"] for d in seq.table(folder, "devices")}
    assert loaded == stored | {r[4]: r[3] for r in decided if r[1] == "accepted"}

    devices, audit = seq.apply_device_changes(states[0])
    assert rows_of_spark(read_table(spark, states[1], "devices").select(*DEVICE_COLUMNS)) == sorted(devices, key=repr)
    assert rows_of_spark(read_table(spark, states[1], "audit")) == sorted(audit, key=repr)

    left, owned, _ = seq.apply_account_changes(*(seq.table(states[1], n) for n in ("accounts", "devices", "account_changes")))
    emails = {a["account_id"]: a["email"] for a in left}
    want = [tuple(d[c] for c in DEVICE_COLUMNS) + (emails.get(d["account_id"]),) for d in owned]
    assert rows_of_spark(apply_all_feeds(spark, folder, work)) == sorted(want, key=repr)
    if which == "odd":
        assert rows_of_spark(apply_all_feeds(spark, folder)) == sorted(want, key=repr)
