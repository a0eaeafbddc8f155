"""Members, baskets and sales levels. Names, phones and amounts are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from kedai.plans import baskets, breaks, members
from kedai.sources import load
from kedai.sources.tables import SCHEMAS
from tests.helpers import assert_same, duck


def history(spark, rows):
    at = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(m, n, p, r, at, None, i) for m, n, p, r, i in rows], SCHEMAS["member_history"])


def test_reach_is_close_to_the_exact_number(spark, root):
    sketches = members.month_sketches(load(spark, root, "member_history"))
    found = {(r.from_month, r.to_month): r.members for r in members.member_reach(sketches).collect()}
    exact = duck(root).execute(members.MEMBER_REACH_EXACT_SQL).fetchall()
    assert len(found) == len(exact)
    assert all(abs(found[a, b] - n) <= max(1, 0.05 * n) for a, b, n in exact)


def test_retention_matches_reference_sql(spark, root):
    assert assert_same(members.member_retention_job(spark, root), duck(root), members.MEMBER_RETENTION_SQL) > 0


def test_second_registrations_are_found(spark):
    rows = [
        ("M5", "Siti Aminah", "0812-3456-7890", "1", "A"), ("M2", "SITI AMNAH", "+62 812 3456 7890", "2", "A"),
        ("M9", "Siti Amnh", "6281234567890", "3", "A"),
        ("M1", "Budi", "081234567890", "4", "A"), ("M3", "Siti Aminah", "081999999999", "5", "A"),
        ("M6", None, "081234567890", "6", "A"), ("M7", "Siti Aminah", None, "7", "A"), ("M8", " ", "", "8", "A"), ("M4", "", "", "9", "A"),
    ]
    found = {r.member_id: r.person_id for r in members.duplicate_members(history(spark, rows * 2)).collect()}
    assert found == {"M5": "M2", "M2": "M2", "M9": "M2", **{m: m for m in ("M1", "M3", "M6", "M7", "M8", "M4")}}


def test_frequent_pairs_match_reference_sql(spark, root):
    found = baskets.products_bought_together_job(spark, root).where("size(bought) = 1").selectExpr(
        "bought[0] AS bought", "also_bought", "purchases", "confidence", "lift")
    assert_same(found, duck(root), baskets.PAIRS_BOUGHT_TOGETHER_SQL)


def test_all_frequent_sets_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [("M", "n", "p", f"r{r}", rng.choice("ABCDE")) for r in range(60) for _ in range(rng.randint(1, 6))] + [("M", "n", "p", "r0", None)]
    by_ref = {}
    for _, _, _, ref, item in rows:
        by_ref.setdefault(ref, set()).update(item or ())
    count = lambda items: sum(set(items) <= b for b in by_ref.values())
    expected = set()
    for bits in range(1, 32):
        items = [c for i, c in enumerate("ABCDE") if bits >> i & 1]
        if len(items) > 1 and count(items) >= 5:
            for c in items:
                rest = [i for i in items if i != c]
                share = count(items) / count(rest)
                expected.add((tuple(rest), c, count(items), round(share, 9), round(share / count([c]) * len(by_ref), 9)))
    found = baskets.products_bought_together(history(spark, rows)).collect()
    assert {(tuple(r.bought), r.also_bought, r.purchases, round(r.confidence, 9), round(r.lift, 9)) for r in found} == expected
    assert len(found) == len(expected) > 20
    assert baskets.products_bought_together(history(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(10))
def test_level_changes_are_dated_and_steady_series_raise_no_alarm(seed):
    rng = np.random.default_rng(seed)
    noise = rng.normal(0, 0.15, 300)
    assert breaks.level_changes(noise) == []
    found = breaks.level_changes(noise + np.r_[np.zeros(120), np.full(100, -0.5), np.full(80, 0.1)])
    assert len(found) == 2 and abs(found[0] - 120) <= 2 and abs(found[1] - 220) <= 2


def test_days_without_sales_are_no_change(spark):
    day = lambda i: int((dt.date(2026, 1, 1) + dt.timedelta(days=i)).strftime("%Y%m%d"))
    rows = [("A", day(i), None if i % 5 == 0 else 0 if i % 7 == 0 else 100 + i % 3) for i in range(90)] + [("A", None, 5), ("A", 20261399, 5)]
    rows += [("B", day(i), 100 + i % 3 if i < 40 else 200 + i % 3) for i in range(90) if not 50 < i < 60] * 2
    found = breaks.outlet_sales_breaks(spark.createDataFrame(rows, "outlet_code string, dt int, average_omset_daily_as_of_date int"))
    assert [tuple(r) for r in found.collect()] == [("B", dt.date(2026, 2, 10), 101.0, 201.0)]
