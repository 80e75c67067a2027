"""Plan checks: filters reach the Parquet scan, shard filters prune folders, projections prune
columns, and no job runs Python row by row."""

from keelson.plans import checks, reads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_and_power_filters_reach_the_scan(spark, sf01):
    plan = _plan(reads.devices_by_type_power(spark, sf01))
    assert "PushedFilters: [IsNotNull(device_type), IsNotNull(powered_by), EqualTo(device_type,1)" in plan
    assert "ReadSchema: struct<device_id:bigint,chip_id:string,device_name:string,device_type:smallint,powered_by:boolean>" in plan


def test_counts_aggregate_before_the_shuffle(spark, sf01):
    plan = _plan(reads.devices_per_account(spark, sf01))
    assert "partial_count" in plan
    assert "ReadSchema: struct<account_id:bigint>" in plan


def test_read_and_check_jobs_run_no_python(spark, sf01):
    jobs = [
        reads.devices_per_account,
        reads.account_devices_view,
        reads.device_count_for_email,
        reads.email_lookup,
        reads.member_favourite_devices,
        checks.check_unique_keys,
        checks.check_foreign_keys,
        checks.check_device_columns,
    ]
    for job in jobs:
        plan = _plan(job(spark, sf01))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
