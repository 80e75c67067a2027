"""Property tests on small generated batches: results must not depend on partitioning, and
the set-based admission must equal a row-by-row loop."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators.keys import consecutive_ids, first_n_per_group

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 6), st.one_of(st.none(), st.integers(0, 4))),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows, st.integers(1, 6))
def test_consecutive_ids_ignore_partitioning(spark, batch, parts):
    df = spark.createDataFrame([(i, t, g) for i, (t, g, _) in enumerate(batch)], "id long, t long, g long")
    got = {r.id: r.k for r in consecutive_ids(df.repartition(parts), ["t", "id"], "k", start=100, partitions=parts).collect()}
    order = sorted(range(len(batch)), key=lambda i: (batch[i][0], i))
    assert got == {i: 101 + rank for rank, i in enumerate(order)}


@SETTINGS
@given(rows, st.integers(0, 3))
def test_first_n_per_group_equals_sorting(spark, batch, n):
    data = [(i, t, g) for i, (t, g, _) in enumerate(batch)]
    df = spark.createDataFrame(data, "id long, t long, g long").withColumn("n", F.lit(n))
    got = {r.id for r in first_n_per_group(df, ["g"], ["t", "id"], "n", salts=3).collect()}
    want = set()
    for g in {r[2] for r in data}:
        members = sorted((r for r in data if r[2] == g), key=lambda r: (r[1], r[0]))
        want |= {r[0] for r in members[:n]}
    assert got == want
