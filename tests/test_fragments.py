import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from keelson.plans import fragments as fr


@pytest.mark.parametrize("column", ["chip_id", "device_type", "powered_by", "device_id"])
def test_refused_fragment_update_writes_nothing(spark, sf01, tmp_path, column):
    out = tmp_path / "out"
    with pytest.raises(ValueError, match=column):
        fr.fragment_update(spark, sf01, {"device_name": F.lit("x"), column: F.lit(None)}, F.lit(True), str(out))
    assert not out.exists()


def test_fragment_update_swaps_columns_where_the_condition_holds(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    assigned = {"device_name": F.col("description"), "description": F.col("device_name")}
    updated = fr.fragment_update(spark, folder, assigned, F.col("description") == "Broken", str(tmp_path / "out"))
    assert_same(
        updated,
        duck(folder),
        """SELECT device_id, CASE WHEN description = 'Broken' THEN description ELSE device_name END AS device_name,
             CASE WHEN description = 'Broken' THEN device_name ELSE description END AS description
           FROM device_info""",
    )
    assert [p.name for p in (tmp_path / "out").rglob("device_*.parquet")] == ["device_info.parquet"]


def test_stored_fragments_join_without_a_shuffle(spark, sf01, tmp_path):
    names = fr.store_fragments(spark, sf01, "second_store", 4, str(tmp_path))
    # As for tables too large to be sent whole to every executor.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = fr.reassemble_stored(spark, *names)
        plan = whole._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert_same(whole, duck(sf01), fr.REASSEMBLE_FRAGMENTS_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for name in names:
            spark.sql(f"DROP TABLE {name}")
