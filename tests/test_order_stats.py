import math
import random

from burstline.operators.order_stats import exact_quantile, previous_in_order


def test_exact_quantile_matches_sorting(spark):
    rng = random.Random(3)
    data = [(rng.choice("abc"), rng.choice([rng.randint(-10**15, 10**15), rng.randint(-3, 3), None]))
            for _ in range(2000)] + [("d", 42)]
    df = spark.createDataFrame(data, "g string, v long")
    for q in (0.01, 0.5, 0.9, 1.0):
        got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", q).collect()}
        for g in "abcd":
            vals = sorted(v for gg, v in data if gg == g and v is not None)
            assert got[g] == vals[max(1, math.ceil(q * len(vals))) - 1]


def test_exact_quantile_over_the_full_long_range(spark):
    extremes = [-(2**63), -(2**63) + 1, -5, 0, 7, 2**62, 2**63 - 1]
    df = spark.createDataFrame([("g", v) for v in extremes], "g string, v long")
    for q in (0.1, 0.5, 0.9, 1.0):
        got = exact_quantile(df, ["g"], "v", q).first().quantile
        assert got == sorted(extremes)[max(1, math.ceil(q * len(extremes))) - 1]


def test_a_group_is_spread_between_join_and_count(spark):
    df = spark.createDataFrame([("g", v % 50) for v in range(500)], "g string, v long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = exact_quantile(df, ["g"], "v")._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [i for i, line in enumerate(plan) if "SortMergeJoin" in line]
    assert joins
    for i in joins:
        above = [line for line in plan[:i] if "Exchange" in line or "Aggregate" in line]
        assert "Aggregate" in above[-1] and "partial_sum" in above[-1] and "Exchange" in above[-2], plan


def test_previous_in_order_across_buckets(spark):
    rng = random.Random(4)
    times = sorted(rng.randint(0, 100_000) for _ in range(500))
    df = spark.createDataFrame([("k", t, i) for i, t in enumerate(times)] + [("j", 5, 0)], "k string, t long, i long")
    got = {(r.k, r.i): r.prev_i for r in previous_in_order(df, ["k"], ["t", "i"], ["i"], bucket_width=700).collect()}
    assert got[("j", 0)] is None
    assert all(got[("k", i)] == (i - 1 if i else None) for i in range(500))
