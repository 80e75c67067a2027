import pytest
from oracle import assert_same, duck, rows_of_spark

from pyspark.sql import functions as F

from keelson.plans import loads

CASES = [
    (loads.apply_device_defaults, loads.APPLY_DEVICE_DEFAULTS_SQL),
    (loads.auto_name_new_devices, loads.AUTO_NAME_NEW_DEVICES_SQL),
    (loads.guarded_device_updates, loads.GUARDED_DEVICE_UPDATES_SQL),
    (loads.restricted_account_update, loads.RESTRICTED_ACCOUNT_UPDATE_SQL),
    (loads.restricted_device_update, loads.RESTRICTED_DEVICE_UPDATE_SQL),
    (loads.insert_devices_if_account, loads.INSERT_DEVICES_IF_ACCOUNT_SQL),
    (loads.account_limits_materialized, loads.ACCOUNT_LIMITS_MATERIALIZED_SQL),
    (loads.device_name_lookup, loads.DEVICE_NAME_LOOKUP_SQL),
    (loads.account_migration, loads.ACCOUNT_MIGRATION_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_job_matches_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


MORE = [
    (loads.checked_device_load_quarantine, loads.CHECKED_DEVICE_LOAD_QUARANTINE_SQL),
    (loads.checked_device_load_strict, loads.CHECKED_DEVICE_LOAD_STRICT_SQL),
    (loads.checked_account_load, loads.CHECKED_ACCOUNT_LOAD_SQL),
    (loads.refresh_account_limits, loads.REFRESH_ACCOUNT_LIMITS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_checked_load_matches_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_strict_load_refuses_whole_batch(spark, sf01, tmp_path):
    out = str(tmp_path / "strict")
    row = loads.checked_device_load_strict(spark, sf01, out).first()
    devices = spark.read.parquet(f"{out}/next/devices.parquet")
    stored = spark.read.parquet(f"{sf01}/devices.parquet")
    if row.bad_rows > 0:
        assert row.loaded == 0 and devices.count() == stored.count()
    else:
        assert devices.count() == stored.count() + row.batch_rows


def test_two_refreshes_of_stored_limits_equal_a_rebuild(spark):
    # Made-up accounts for the test: b's second holder comes and goes, c is deleted, d is new.
    kind = "account_id long, email string, users_count_limit short"
    versions = [
        spark.createDataFrame(rows, kind)
        for rows in (
            [(1, "a", 5), (2, "b", 6), (3, "c", 7)],
            [(1, "a", 5), (2, "b", 6), (4, "b", 8)],
            [(1, "a", 5), (4, "b", 8), (5, "d", 9), (6, None, 1)],
        )
    ]
    state = loads.limits_state(versions[0])
    for accounts, changed in ((versions[1], ["b", "c"]), (versions[2], ["b", "d", None])):
        state = loads.refresh_limits(state, accounts, spark.createDataFrame([(e,) for e in changed], "email string"))
    assert sorted(state.collect()) == sorted(loads.limits_state(versions[2]).collect())


def test_limits_refresh_starts_from_the_stored_state(spark, sf01):
    stored = loads.limits_state(spark.read.parquet(f"{sf01}/accounts.parquet"))
    untouched = stored.withColumn("users_count_limit", F.lit(-1).cast("short"))
    refreshed = loads.refresh_account_limits(spark, sf01, stored_limits=untouched)
    rebuilt = loads.refresh_account_limits(spark, sf01)
    assert refreshed.count() == rebuilt.count()
    assert refreshed.where("users_count_limit = -1").count() > 0
