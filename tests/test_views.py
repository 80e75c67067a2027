import datetime as dt
import random

import pytest
import sequential as seq
from oracle import  rows_of_spark

from keelson.plans import keys
from keelson.sources.tables import read_table


def test_guid_keys_are_v4_unique_and_stable(spark, sf01):
    import re

    df = keys.guid_keys(spark, sf01)
    rows = df.collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r.guid) for r in rows)
    assert len({r.guid for r in rows}) == len(rows) == len({r.request_id for r in rows})
    again = {r.request_id: r.guid for r in df.collect()}
    assert again == {r.request_id: r.guid for r in rows}


def test_cutting_a_sequence_load_into_runs_changes_nothing(spark, tmp_path):
    """Made-up rows: kept ids that drawn values run into, before and after they are drawn."""
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    when = lambda: start + dt.timedelta(hours=rng.randrange(240))
    requests = [(i, when()) for i in range(60)]
    changes = [(i, when(), rng.choice(["insert", "insert", "INSERT"]), rng.randrange(90)) for i in range(60)]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(requests, "request_id long, received_ts timestamp_ntz").write.parquet(f"{folder}/device_requests.parquet")
    spark.createDataFrame(changes, "change_id long, change_ts timestamp_ntz, op string, device_id long").write.parquet(
        f"{folder}/device_changes.parquet"
    )
    rows = [(ts, "request", i, None) for i, ts in requests] + [(ts, "change", i, d) for i, ts, op, d in changes if op == "insert"]
    held, counter, want = set(), 0, []
    for _, source, i, device in sorted(rows, key=lambda r: r[:3]):
        if source == "request":
            device = counter = counter + 1
        want.append((source, i, device, "refused" if device in held else "loaded"))
        held.add(device)
    assert {r[3] for r in want} == {"loaded", "refused"}
    assert rows_of_spark(keys.sequence_keyed_load(spark, folder)) == sorted(want, key=repr)
    for until in (dt.date(2025, 1, 2), dt.date(2025, 1, 2), dt.date(2025, 1, 7), None):
        ledger = keys.run_sequence_load(spark, folder, str(tmp_path / "runs"), until)
    assert ledger.latest_batch() == 3 and rows_of_spark(ledger.read_parts("rows", 0, 3)) == sorted(want, key=repr)
