import datetime as dt
import random

import pytest
import sequential as seq
from oracle import rows_of_spark
from keelson.plans import accounts
from keelson.sources.tables import ACCOUNT_CHANGES_SCHEMA, ACCOUNT_SCHEMA, DEVICE_SCHEMA, read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_account_changes_match_row_by_row(spark, data_root, which, tmp_path):
    folder, out = f"{data_root}/{which}", str(tmp_path / "next")
    got = rows_of_spark(accounts.apply_account_changes(spark, folder, out_dir=out))
    left, devices, refused = seq.apply_account_changes(*(seq.table(folder, n) for n in ("accounts", "devices", "account_changes")))
    assert got == seq.account_rows(left, devices)
    assert rows_of_spark(read_table(spark, out, "devices").select("device_id", "account_id")) == sorted(
        ((d["device_id"], d["account_id"]) for d in devices), key=repr
    )
    quarantine = read_table(spark, out, "refused").collect()
    assert sorted(r["change_id"] for r in quarantine) == refused and all(r["reasons"] for r in quarantine)


@pytest.mark.parametrize("seed", range(3))
def test_ids_and_emails_that_are_freed_and_taken_again(spark, seed):
    """Made-up feeds over few ids and emails, so that nearly every change meets others."""
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    stored = [
        {"account_id": i, "email": rng.choice(["a", "b", None]), "users_count_limit": 1, "devices_limit": 2,
         "create_date": start.date(), "last_login_date": start.date(), "creator_id": 7}
        for i in range(3)
    ]
    devices = [
        {"device_id": i, "chip_id": None, "device_name": None, "device_type": 1, "powered_by": None,
         "account_id": rng.choice([0, 1, 2, 3, 4, None]), "description": None}
        for i in range(20)
    ]
    changes = []
    for i in range(24):
        op = rng.choice(["insert", "insert", "update", "delete", "rekey", "rekey", "INSERT"])
        assigned = {"insert": ["account_id", "email", "devices_limit"], "update": [rng.choice(["devices_limit", "users_count_limit"])]}
        changes.append(
            {"change_id": i if rng.random() < 0.95 else max(0, i - 1), "change_ts": start + dt.timedelta(hours=rng.randrange(40)), "op": op,
             "account_id": rng.randrange(6), "email": rng.choice("abcd"), "set_columns": assigned.get(op), "devices_limit": rng.choice([None, 3, 9, 300]),
             "users_count_limit": rng.randrange(9), "new_account_id": rng.choice([None, *range(6)])}
        )
    changes = seq.once(changes, "change_id")
    frames = [
        spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
        for rows, schema in ((stored, ACCOUNT_SCHEMA), (devices, DEVICE_SCHEMA), (changes, ACCOUNT_CHANGES_SCHEMA))
    ]
    found = accounts.account_changes_applied(*frames)
    left, owned, refused = seq.apply_account_changes(stored, devices, changes)
    fields = [c.split()[0] for c in ACCOUNT_SCHEMA.split(", ")]
    assert rows_of_spark(found["accounts"]) == sorted((tuple(a[f] for f in fields) for a in left), key=repr)
    assert rows_of_spark(found["devices"].select("device_id", "account_id")) == sorted(((d["device_id"], d["account_id"]) for d in owned), key=repr)
    assert sorted(r["change_id"] for r in found["refused"].collect()) == refused
