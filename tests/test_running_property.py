"""Running totals equal a brute-force running sum on generated ledgers."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kedai.operators.running import running_totals

ROW = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.integers(-50, 50)),
)


def brute_force(rows):
    """Sum of non-NULL values of the key's rows at or before each time; NULL times last."""
    def rank(t):
        return (1, 0) if t is None else (0, t)

    out = {}
    for key, t, _ in rows:
        if key is None:
            continue
        peers = [v for k, u, v in rows if k == key and rank(u) <= rank(t) and v is not None]
        out[(key, t)] = sum(peers) if peers else None
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_running_totals_match_brute_force(spark, rows):
    check(spark, rows)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40), st.sampled_from([0, 3, 12]))
def test_totals_are_the_same_bucket_by_bucket(spark, rows, split_above):
    check(spark, rows, split_above=split_above)


def test_only_large_keys_are_cut_into_buckets(spark):
    rows = [("A", dt.datetime(2024, 1, day), 1) for day in range(1, 9)] + [("B", dt.datetime(2024, 1, 1), 1)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    shuffles = {}
    for split_above in (5, 20):
        totals = running_totals(df, "k", "t", "v", split_above=split_above)
        assert {(r.k, r.t.day): r.run_sum for r in totals.collect()} == {("B", 1): 1} | {("A", d): d for d in range(1, 9)}
        plan = totals._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        shuffles[split_above] = plan.count("Exchange hashpartitioning")
        assert ("_b_sum" in plan) == (split_above == 5)
    assert shuffles[20] < shuffles[5]


def check(spark, rows, **options):
    base = dt.datetime(2024, 1, 1)
    data = [(k, None if t is None else base + dt.timedelta(hours=7 * t), None if v is None else Decimal(v))
            for k, t, v in rows]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v decimal(18,2)")
    got = {(r.k, r.t): r.run_sum for r in running_totals(df, "k", "t", "v", **options).collect()}
    want = {(k, None if t is None else base + dt.timedelta(hours=7 * t)): s for (k, t), s in brute_force(rows).items()}
    assert got == want
