import datetime as dt
import random
from collections import defaultdict

import pytest
import sequential as seq
from oracle import rows_of_spark
from pyspark.sql import functions as F

from keelson.plans import history
from keelson.sources.tables import ACCOUNT_CHANGES_SCHEMA, ACCOUNT_SCHEMA, DEVICE_CHANGES_SCHEMA, DEVICE_SCHEMA, read_table

TABLES = ("accounts", "devices", "device_changes", "account_changes")


def statement(versions):
    """Devices held per account, month by month, from a list of versions."""
    held = defaultdict(lambda: [0, defaultdict(lambda: [0, 0])])
    by_place = {v[:2]: v for v in versions}
    for dev, n, start, end, *_, owner, _ in versions:
        if owner is None:
            continue
        before, after = by_place.get((dev, n - 1)), by_place.get((dev, n + 1))
        if start is None:
            held[owner][0] += 1
        elif not (before and before[3] == start and before[-2] == owner):
            held[owner][1][start][0] += 1
        if end is not None and not (after and after[2] == end and after[-2] == owner):
            held[owner][1][end][1] += 1
    rows = []
    for owner, (count, moments) in held.items():
        months = defaultdict(list)
        for ts in sorted(moments):
            months[ts.date().replace(day=1)].append(moments[ts])
        for month, changes in months.items():
            opening = peak = count
            for gain, loss in changes:
                count += gain - loss
                peak = max(peak, count)
            rows.append((owner, month, opening, sum(c[0] for c in changes), sum(c[1] for c in changes), count, peak))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_and_statement_match_row_by_row(spark, data_root, which, tmp_path):
    folder, out = f"{data_root}/{which}", str(tmp_path / "out")
    want = seq.device_history(*(seq.table(folder, n) for n in TABLES))
    got = history.device_history(spark, folder, out)
    assert rows_of_spark(got) == sorted(want, key=repr)
    assert rows_of_spark(history.statement_of(got)) == statement(want)
    refused = read_table(spark, out, "refused_device_changes").collect()
    assert refused and all(r["reasons"] for r in refused)


@pytest.mark.parametrize("seed, hot", [(0, False), (1, False), (2, False), (3, True)])
def test_devices_whose_accounts_move_and_vanish(spark, seed, hot, monkeypatch):
    """Made-up feeds over few ids, chips and moments, so that nearly every change meets others.

    ``hot`` scans devices and chips in chunks, as for one with a very long history.
    """
    if hot:
        monkeypatch.setattr(history, "has_hot_key", lambda *_: True)
    rng, start = random.Random(seed), dt.datetime(2025, 1, 25)
    moment = lambda: start + dt.timedelta(days=rng.randrange(14))
    stored = [
        {"account_id": i, "email": f"e{i}", "users_count_limit": 1, "devices_limit": 2, "create_date": start.date(), "last_login_date": None, "creator_id": None}
        for i in range(3)
    ]
    device = lambda i: {"device_id": i, "chip_id": rng.choice("ABCDEF"), "device_name": rng.choice(["Device", "x", None]), "device_type": 1,
                        "powered_by": None, "account_id": rng.choice([0, 1, 2, 3, 4, None]), "description": rng.choice(["", "y"])}
    devices = [device(i) for i in range(5)]
    assigned = {"insert": ["chip_id", "device_type", "account_id"]}
    device_changes = [
        device(rng.randrange(8)) | {"change_id": i, "change_ts": moment(), "op": op, "set_columns": assigned.get(op, [rng.choice(["account_id", "device_name"])])}
        for i, op in enumerate(rng.choices(["insert", "update", "delete"], [4, 4, 1], k=40))
    ]
    account_changes = [
        {"change_id": i, "change_ts": moment(), "op": rng.choice(["insert", "delete", "rekey", "rekey"]), "account_id": rng.randrange(5), "email": f"n{i}",
         "set_columns": ["account_id", "email"], "devices_limit": None, "users_count_limit": None, "new_account_id": rng.randrange(5)}
        for i in range(20)
    ]
    tables = (stored, devices, device_changes, account_changes)
    schemas = (ACCOUNT_SCHEMA, DEVICE_SCHEMA, DEVICE_CHANGES_SCHEMA, ACCOUNT_CHANGES_SCHEMA)
    found = rows_of_spark(history.history_of(*(spark.createDataFrame(r, s) for r, s in zip(tables, schemas)))["history"])
    assert found == sorted(seq.device_history(*tables), key=repr)


def test_devices_of_one_large_account_are_spread(spark):
    devices = spark.range(400).selectExpr(
        "id device_id", "string(id) chip_id", "'x' device_name", "1S device_type", "true powered_by", "1L account_id", "'' description"
    )
    moment = "timestamp_ntz'2025-01-01'"
    stays = spark.range(1).selectExpr(
        "1L id", "true _is_change", f"{moment} change_ts", "1 _feed", "5L change_id", "1L _last",
        f"named_struct('role', 'delete', 'change_ts', {moment}, 'change_id', 6L) _last_end",
    )
    changes = spark.createDataFrame([], DEVICE_CHANGES_SCHEMA + ", _static array<string>, _account_known boolean")
    changes = changes.withColumn("_owner", F.lit(None).cast(stays.select(history._owner(True).alias("o")).schema["o"].dataType))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        events = history._events(devices, changes, stays)
        assert events.where("_owner.until.id = 6").count() == 400
        parts = events.groupBy(F.spark_partition_id()).count().collect()
        assert len(parts) > 1 and sum(r["count"] for r in parts) == 400
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
