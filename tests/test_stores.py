import pytest
from pyspark.sql import functions as F
from oracle import assert_same, duck

from keelson.plans import checks, stores
from keelson.sources.store import Store
from keelson.sources.tables import read_table

JOBS = {
    "migrate_store": (stores.migrate_store, stores.MIGRATE_STORE_SQL),
    "merge_duplicate_accounts": (stores.merge_duplicate_accounts, stores.MERGE_DUPLICATE_ACCOUNTS_SQL),
    "unite_device_stores": (stores.unite_device_stores, stores.UNITE_DEVICE_STORES_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_store_job_matches_sql(spark, data_root, which, name):
    job, sql = JOBS[name]
    assert_same(job(spark, f"{data_root}/{which}"), duck(f"{data_root}/{which}"), sql)


def test_migrated_store_passes_the_checks(spark, odd_dir, tmp_path):
    out = str(tmp_path / "strict")
    moved = stores.migrate_store(spark, odd_dir, out)
    assert Store(spark, out).committed() and moved.count() == read_table(spark, out, "accounts").count() > 0
    assert checks.check_unique_keys(spark, out).isEmpty() and checks.check_foreign_keys(spark, out).isEmpty()
    for name, key in (("members", "member_id"), ("devices", "device_id"), ("device_groups", "group_id")):
        stayed = read_table(spark, out, f"quarantine/{name}")
        whole = read_table(spark, odd_dir, name)
        assert stayed.where("reason is null").isEmpty()
        assert stayed.count() + read_table(spark, out, name).count() == whole.count() == whole.select(key).distinct().count()


def test_a_second_run_changes_nothing(spark, odd_dir, tmp_path):
    first = str(tmp_path / "merge")
    assert not stores.merge_duplicate_accounts(spark, odd_dir, first).isEmpty()
    assert stores.merge_duplicate_accounts(spark, f"{first}/next").isEmpty()
    for name in ("devices", "device_groups"):
        assert read_table(spark, f"{first}/next", name).count() == read_table(spark, odd_dir, name).count()
    first = tmp_path / "union"
    stores.unite_device_stores(spark, odd_dir, str(first))
    for name in ("device_info", "device_params"):
        (first / "next" / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    again = stores.unite_device_stores(spark, str(first / "next"))
    assert again.where("status = 'inserted'").isEmpty() and not again.where("status = 'known'").isEmpty()


def test_rows_are_judged_once(spark, tmp_path):
    judged = spark.sparkContext.accumulator(0)

    def seen(chip):
        judged.add(1)
        return chip

    rows = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (4, "B")], "device_id long, chip_id string")
    rows = rows.withColumn("chip_id", F.udf(seen, "string").asNondeterministic()("chip_id"))
    store = Store(spark, str(tmp_path))
    moved = stores._move(store, rows, "devices", ["device_id", "chip_id"], [("chip", F.col("chip_id").isNull())], ["chip_id"])
    assert sorted(map(tuple, moved.collect())) == [(1, "A"), (4, "B")]
    assert sorted(map(tuple, read_table(spark, str(tmp_path), "quarantine/devices").collect())) == [(2, "duplicate_chip_id"), (3, "chip")]
    assert judged.value == 4
