"""Exact medians against a brute-force computation, with exact and with coarse sketches."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from deedlake.operators import median as M


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # one hot group with a third of the rows, many ties, and nulls
    for _ in range(3000):
        rows.append(("hot", None, rnd.choice([100.0, 200.0, 250.0, 1e6, rnd.uniform(1, 1e6)]), rnd.uniform(1, 9)))
    for g in range(40):
        for _ in range(rnd.randint(1, 120)):
            rows.append((f"g{g}", "x" if g % 3 else None, rnd.uniform(-50, 5e5), None if rnd.random() < 0.2 else rnd.random()))
    rows += [("only_nulls", "y", None, None), ("evens", "z", 1.0, 1.0), ("evens", "z", 2.0, 1.0),
             ("evens", "z", 3.0, None), ("evens", "z", 10.0, None)]
    return rows


def _brute(rows):
    groups = {}
    for k1, k2, a, b in rows:
        groups.setdefault((k1, k2), ([], []))
        if a is not None:
            groups[(k1, k2)][0].append(a)
        if b is not None:
            groups[(k1, k2)][1].append(b)
    return {k: tuple(statistics.median(v) if v else None for v in vs) for k, vs in groups.items()}


@pytest.mark.parametrize("accuracy, broadcast", [(M.ACCURACY, "10m"), (50, "10m"), (M.ACCURACY, "-1")])
def test_group_medians_exact(spark, request, accuracy, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    rows = _rows()
    df = spark.createDataFrame(rows, "k1 string, k2 string, a double, b double").repartition(5)
    out = M.aggregate_with_medians(df, ["k1", "k2"], [F.count(F.lit(1)).alias("n")],
                                   {"ma": F.col("a"), "mb": F.col("b")}, accuracy)
    got = {(r.k1, r.k2): (r.ma, r.mb) for r in out.collect()}
    expected = _brute(rows)
    assert got.keys() == expected.keys()
    for k, (ea, eb) in expected.items():
        ga, gb = got[k]
        assert (ga is None and ea is None) or ga == pytest.approx(ea, rel=1e-12), k
        assert (gb is None and eb is None) or gb == pytest.approx(eb, rel=1e-12), k
    assert got[("evens", "z")] == (2.5, 1.0)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_large_groups_are_dealt_to_parts(spark, request, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    df = spark.createDataFrame(_rows(), "k1 string, k2 string, a double, b double")
    out = M.aggregate_with_medians(df, ["k1", "k2"], [], {"ma": F.col("a"), "mb": F.col("b")}, large_group=100)
    assert {(r.k1, r.k2): (r.ma, r.mb) for r in out.collect()} == _brute(_rows())


def test_bounds_are_repeated_for_large_groups_only(spark):
    stats = spark.range(1000).select(
        F.col("id").alias("k"), F.when(F.col("id") == 7, 2_000_000).otherwise(40).alias("_n0"), F.array(F.lit(1.0), F.lit(2.0)).alias("_q0"))
    bounds = M.bounds_by_part(stats, ["k"], 1).groupBy("_of_k").count()
    assert bounds.where("_of_k = 7").first()["count"] == M.PARTS
    assert bounds.where("_of_k <> 7").agg(F.max("count")).first()[0] == 1


def test_matches_built_in_median(spark):
    df = spark.createDataFrame(_rows(3), "k1 string, k2 string, a double, b double")
    keys, total = ["k1", "k2"], F.sum("a").alias("s")
    a = sorted(map(tuple, df.groupBy(*keys).agg(total, F.median("a")).collect()), key=str)
    b = sorted(map(tuple, M.aggregate_with_medians(df, keys, [total], {"ma": F.col("a")}).collect()), key=str)
    assert [x[:2] for x in a] == [x[:2] for x in b]
    for x, y in zip(a, b):
        assert x[3] == y[3]


def test_large_groups_and_ties(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "ties").otherwise("distinct").alias("k"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 2).otherwise(F.xxhash64("id") / 1e9).cast("double").alias("x"))
    expected = {r.k: r.m for r in df.groupBy("k").agg(F.median("x").alias("m")).collect()}
    got = M.aggregate_with_medians(df, ["k"], [F.count("*").alias("n")], {"m": F.col("x")})
    assert {r.k: r.m for r in got.collect()} == expected


def test_medians_of_counts_add_up_over_deliveries(spark):
    rows = _rows(5) + [("far", "a", x, -x) for x in (-1e300, -2.0, 0.0, 1e-9, 1e300)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, a double, b double").withColumn("delivery", F.abs(F.xxhash64("a", "b")) % 3)
    counts = [M.count_values(df.where(F.col("delivery") == d), ["k1", "k2"], {"a": F.col("a"), "b": F.col("b")}) for d in range(3)]
    out = M.medians_of_counts(counts[0].union(counts[1]).union(counts[2]), ["k1", "k2"], ["a", "b"])
    got = {(r.k1, r.k2): (r.a, r.b) for r in out.collect()}
    expected = _brute(rows)
    del expected[("only_nulls", "y")]
    assert got == expected


def test_only_counts_around_the_middle_are_added_up_by_value(spark):
    df = spark.createDataFrame([("g", float(v)) for v in range(9)], "k string, a double")
    out = M.medians_of_counts(M.count_values(df, ["k"], {"a": F.col("a")}).localCheckpoint(), ["k"], ["a"])
    assert out.first().a == 4.0
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Join Inner")[0] and "Aggregate" not in plan.split("Join Inner")[1]
