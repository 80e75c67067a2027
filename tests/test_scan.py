import random

from pyspark.sql import functions as F

from keelson.operators.scan import scan_before, with_chunks


def _rows():
    # Made-up events: key 0 holds most rows, so it spans several chunks.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 0 if i % 3 else rnd.randint(1, 20)
        value = rnd.choice([None, None, rnd.randint(-5, 5)])
        rows.append((key, i, value))
    return rows


def _expected(rows, how, reverse):
    out = {}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        items.sort(reverse=reverse)
        acc_last, acc_sum = None, 0
        for o, v in items:
            out[(k, o)] = acc_last if how == "last" else acc_sum
            if v is not None:
                acc_last = v
                acc_sum += v
    return out


def test_two_level_scan_matches_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, o long, v long")
    chunked = with_chunks(df, ["k"], ["o"], partitions=7)
    assert chunked.where("k = 0").select("_chunk").distinct().count() > 1
    for how in ("last", "sum"):
        for reverse in (False, True):
            got = {
                (r.k, r.o): r.out
                for r in scan_before(chunked, ["k"], ["o"], F.col("v"), "out", how=how, reverse=reverse).collect()
            }
            assert got == _expected(rows, how, reverse), (how, reverse)


def test_plain_and_chunked_scans_agree(spark):
    from keelson.operators.scan import prepare_scan

    rows = [(k, o, (o * 7) % 5 - 2 if o % 3 else None) for k in range(30) for o in range(20)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    plain = prepare_scan(df, ["k"], ["o"], partitions=4)
    assert "_chunk" not in plain.columns
    for how in ("last", "sum"):
        got = {(r.k, r.o): r.out for r in scan_before(plain, ["k"], ["o"], F.col("v"), "out", how=how).collect()}
        assert got == _expected(rows, how, False)


def test_hot_key_is_chunked(spark):
    from keelson.operators.scan import prepare_scan

    rows = _rows()
    df = spark.createDataFrame(rows, "k long, o long, v long")
    chunked = prepare_scan(df, ["k"], ["o"], partitions=7, min_rows=10)
    assert "_chunk" in chunked.columns
    got = {(r.k, r.o): r.out for r in scan_before(chunked, ["k"], ["o"], F.col("v"), "out").collect()}
    assert got == _expected(rows, "last", False)


def test_plain_reverse_scan(spark):
    from keelson.operators.scan import prepare_scan

    rows = _rows()
    df = prepare_scan(spark.createDataFrame(rows, "k long, o long, v long"), ["k"], ["o"])
    for how in ("last", "sum"):
        got = {(r.k, r.o): r.out for r in scan_before(df, ["k"], ["o"], F.col("v"), "out", how=how, reverse=True).collect()}
        assert got == _expected(rows, how, True)
