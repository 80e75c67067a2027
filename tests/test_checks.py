import pytest
from oracle import assert_same, duck

from keelson.plans import checks

CASES = [
    (checks.check_device_columns, checks.CHECK_DEVICE_COLUMNS_SQL),
    (checks.check_account_columns, checks.CHECK_ACCOUNT_COLUMNS_SQL),
    (checks.check_device_rows, checks.CHECK_DEVICE_ROWS_SQL),
    (checks.check_account_shard_suffix, checks.CHECK_ACCOUNT_SHARD_SUFFIX_SQL),
    (checks.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    (checks.check_request_chips_against_stored, checks.CHECK_REQUEST_CHIPS_AGAINST_STORED_SQL),
    (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    (checks.check_cardinality, checks.CHECK_CARDINALITY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_job_matches_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_null_passes_check_but_fails_not_null(spark):
    from pyspark.sql import functions as F

    from keelson.functions import scalar as fx
    from keelson.operators.constraints import violations_long

    df = spark.createDataFrame(
        [(1, None, None), (2, "ab", 7), (3, "AB", 2)], "device_id long, chip_id string, device_type short"
    )
    rules = [
        ("chip_null", F.col("chip_id").isNull()),
        ("chip_case", fx.not_upper("chip_id")),
        ("type_domain", ~F.col("device_type").isin(1, 2, 3)),
    ]
    got = sorted(tuple(r) for r in violations_long(df, ["device_id"], rules).collect())
    assert got == [(1, "chip_null"), (2, "chip_case"), (2, "type_domain")]
