from keelson.sources.store import Store, commit_tables


def test_joint_commit_writes_manifest_last(spark, tmp_path):
    a = spark.createDataFrame([(1, "x"), (2, None)], "id long, v string")
    b = spark.createDataFrame([(3,)], "id long")
    root = str(tmp_path / "version-1")
    written = commit_tables(spark, root, {"a": a, "b": b})
    assert sorted(tuple(r) for r in written["a"].collect()) == [(1, "x"), (2, None)]
    assert Store(spark, root).committed()
    partial = Store(spark, str(tmp_path / "version-2"))
    partial.write(a, "a")
    assert not partial.committed()


def test_an_empty_table_reads_back_and_feeds_the_next_job(spark, tmp_path):
    from keelson.sources.store import Store
    from keelson.sources.tables import read_table

    store = Store(spark, str(tmp_path))
    empty = spark.createDataFrame([], "shard string, n long")
    assert store.write(empty, "plain").count() == 0
    assert store.write(empty, "parted", partition_by=["shard"]).count() == 0
    store.write(spark.range(3), "devices")
    assert read_table(spark, str(tmp_path), "devices").count() == 3
