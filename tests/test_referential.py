import pytest
from oracle import assert_same, duck

from keelson.plans import referential as refp

CASES = [
    (refp.delete_accounts_no_action, refp.DELETE_ACCOUNTS_NO_ACTION_SQL),
    (refp.delete_accounts_cascade, refp.DELETE_ACCOUNTS_CASCADE_SQL),
    (refp.delete_accounts_set_null, refp.DELETE_ACCOUNTS_SET_NULL_SQL),
    (refp.delete_accounts_set_default, refp.DELETE_ACCOUNTS_SET_DEFAULT_SQL),
    (refp.rekey_accounts_no_action, refp.REKEY_ACCOUNTS_NO_ACTION_SQL),
    (refp.rekey_accounts_cascade, refp.REKEY_ACCOUNTS_CASCADE_SQL),
    (refp.rekey_accounts_set_null, refp.REKEY_ACCOUNTS_SET_NULL_SQL),
    (refp.rekey_accounts_set_default, refp.REKEY_ACCOUNTS_SET_DEFAULT_SQL),
    (refp.cascade_delete_full_chain, refp.CASCADE_DELETE_FULL_CHAIN_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_referential_job_matches_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_cascade_leaves_no_orphans(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    refp.delete_accounts_cascade(spark, sf01, str(tmp_path / "out"))
    accounts = spark.read.parquet(str(tmp_path / "out" / "accounts.parquet"))
    devices = spark.read.parquet(str(tmp_path / "out" / "devices.parquet"))
    targets = refp.delete_targets(spark.read.parquet(f"{sf01}/account_changes.parquet"))
    assert devices.join(targets, "account_id", "left_semi").count() == 0
    assert accounts.join(targets, "account_id", "left_semi").count() == 0
    before = spark.read.parquet(f"{sf01}/devices.parquet")
    kept = before.join(targets, "account_id", "left_anti").select(*before.columns)
    assert kept.exceptAll(devices).count() == 0 and devices.exceptAll(kept).count() == 0
    assert devices.where(F.col("device_id").isNull()).count() == 0
