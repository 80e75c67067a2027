from oracle import rows_of_spark

from keelson.plans import reads
from keelson.sources.catalog import register_functions, register_views


def test_sql_functions_match_jobs(spark, sf01):
    register_views(spark, sf01)
    register_functions(spark)
    got = spark.sql(
        "SELECT email, device_count(email) AS device_count FROM (SELECT DISTINCT email FROM device_requests WHERE email IS NOT NULL)"
    )
    assert rows_of_spark(got) == rows_of_spark(reads.device_count_for_email(spark, sf01))
    assert rows_of_spark(spark.sql("SELECT * FROM devices_by(1, false)")) == rows_of_spark(
        reads.devices_by_type_power(spark, sf01)
    )
    assert rows_of_spark(spark.sql("SELECT * FROM devices_per_account()")) == rows_of_spark(
        reads.devices_per_account(spark, sf01)
    )
    assert rows_of_spark(spark.sql("SELECT device_id, is_named(device_name) FROM devices")) == rows_of_spark(
        reads.device_is_named(spark, sf01)
    )
