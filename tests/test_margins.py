"""Purchase prices at the time of issue, order proposals and stored changes. Rows are made up for the tests."""

import datetime as dt
import random

import pytest

from kedai.operators.as_of import as_of_join
from kedai.plans import changes, costing, purchasing
from tests.helpers import assert_same, duck

JOBS = [(costing.issue_purchase_price_job, costing.ISSUE_PURCHASE_PRICE_SQL), (purchasing.purchase_proposal_job, purchasing.PURCHASE_PROPOSAL_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, root, job, sql):
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(3)
    time = lambda: rng.choice([None, dt.datetime(2026, 1, rng.randint(1, 6), rng.choice([0, 8, 8, 23]))])
    rows = [(i % 50, rng.choice(["a", "b", None]), time()) for i in range(300)] + [(1, "c", dt.datetime(2026, 1, 1))]
    events = [(rng.choice(["a", "a", "b", None]), time(), rng.randint(1, 3), i) for i in range(60)]
    found = as_of_join(spark.createDataFrame(rows, "n int, k string, t timestamp_ntz"),
                       spark.createDataFrame(events, "k string, at timestamp_ntz, o int, v int"), "k", "t", "at", ["o", "v"], "e").collect()
    def latest(k, t):
        return max(((at, o, v) for key, at, o, v in events if k and t and at and key == k and at <= t), default=None)
    key = lambda r: (r[0], r[1] or "", str(r[2]), str(r[3]))
    assert sorted(((r.n, r.k, r.t, tuple(r.e) if r.e else None) for r in found), key=key) == sorted(
        ((n, k, t, latest(k, t)) for n, k, t in rows), key=key)


def test_changes_rebuild_the_later_snapshot(spark):
    schema = "id string, a int, b string"
    before = spark.createDataFrame([("1", 1, "x"), ("1", 1, "x"), ("2", None, None), ("3", 3, "z"), ("4", 4, "w"), ("6", 1, None), (None, 1, "n")], schema)
    after = spark.createDataFrame([("1", 1, "x"), ("2", None, ""), ("3", 3, "z"), ("5", 5, "v"), ("6", None, None), ("6", 1, None), (None, 2, "n")], schema)
    found = {tuple(r) for r in changes.snapshot_changes(before, after, "id").collect()}
    assert found == {("1", "update", 2, 1, ""), ("2", "update", 1, 1, "b"), ("4", "delete", 1, 0, None), ("5", "insert", 0, 1, None),
                     ("6", "update", 1, 2, "a"), (None, "update", 1, 1, "a")}
    assert changes.same_rows(changes.rebuild(before, changes.stored_changes(before, after)), after)
    assert not changes.same_rows(before, after)
