"""Cost, demand, supply and roll-up reports: reference SQL and hand-computed cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kedai.plans import costing, demand, reminders, sales, therapy
from kedai.sources import load
from kedai.sources.tables import SCHEMAS
from tests.helpers import assert_same, duck

PAIRS = [
    (costing.issue_cost_fifo_job, costing.ISSUE_COST_FIFO_SQL),
    (costing.purchase_posting_check_job, costing.PURCHASE_POSTING_CHECK_SQL),
    (costing.purchase_overspend_job, costing.PURCHASE_OVERSPEND_SQL),
    (therapy.therapy_episodes_job, therapy.THERAPY_EPISODES_SQL),
    (sales.manager_sales_rollup_job, sales.MANAGER_SALES_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, root, job, sql):
    assert assert_same(job(spark, root), duck(root), sql) > 0


def _ledger(spark, rows):
    return spark.createDataFrame(
        [("T", p, d, d, Decimal(q), None if c is None else Decimal(c), None, None) for p, d, q, c in rows],
        SCHEMAS["stock_ledger"])


def test_issues_cost_what_was_received_first(spark):
    day = dt.datetime
    got = costing.issue_cost_fifo(_ledger(spark, [
        ("P", day(2026, 4, 1), "10", "2.00"), ("P", day(2026, 4, 2), "10", "3.00"), ("P", day(2026, 5, 3), "-4", None),
        ("P", day(2026, 6, 3), "-8", None), ("Q", day(2026, 5, 1), "-3", "9"), ("Q", day(2026, 6, 1), "1", None),
        ("Q", day(2026, 6, 1), "1", "5.00"), (None, day(2026, 6, 1), "-1", "5.00"), ("R", None, "-1", "5.00"),
    ])).collect()
    assert {(r.product_code, r.month.month, r.issued_qty, r.uncosted_qty, r.issue_cost) for r in got} == {
        ("P", 5, 4, 0, 8), ("P", 6, 8, 0, 18), ("Q", 5, 3, 2, 5)}


def test_short_supply_inside_a_longer_one_does_not_end_an_episode(spark):
    def refill(ref, start, end):
        return ("M", "N", "08", ref, dt.datetime(2026, 1, start, 9), dt.datetime(2026, 1, end), "I")

    got = therapy.therapy_episodes(spark.createDataFrame(
        [refill("a", 1, 10), refill("b", 2, 3), refill("b", 2, 3), refill("c", 11, 12), refill("d", 14, 14),
         refill("e", 20, 19)], SCHEMAS["member_history"])).collect()
    assert sorted((r.start_date.day, r.end_date.day, r.days, r.refills, r.gap_days) for r in got) == [
        (1, 12, 12, 3, 1), (14, 14, 1, 1, None)]


def test_growth_rounds_halves_away_from_zero(spark):
    rows = [("O", 20260101, Decimal(800)), ("O", 20260201, Decimal("800.04")), ("O", 20260401, Decimal(1))]
    got = sales.manager_sales_rollup(
        spark.createDataFrame(rows, SCHEMAS["outlet_day_sales"]), spark.createDataFrame([], SCHEMAS["outlet_recode"]),
        spark.createDataFrame([], SCHEMAS["outlet_directory"])).where("level = 'all'").orderBy("month").collect()
    assert [r.growth for r in got] == [None, Decimal("0.01"), None]


def test_forecast_beats_repeating_the_last_week(spark, root):
    as_of = dt.date(2026, 6, 1)
    ledger = load(spark, root, "stock_ledger")
    forecast = demand.demand_forecast_weekly(ledger, as_of)
    before = ledger.where(F.col("transaction_date") < F.lit("2026-06-01").cast("timestamp_ntz"))
    assert sorted(forecast.collect()) == sorted(demand.demand_forecast_weekly(before, as_of).collect())
    issued = {}
    for r in ledger.where("qty_changes < 0 AND transaction_date IS NOT NULL").collect():
        key = r.product_code, (r.transaction_date.date() - as_of).days // 7
        issued[key] = issued.get(key, 0) + float(-r.qty_changes)
    error = naive = 0
    for r in forecast.collect():
        actual = issued.get((r.product_code, (r.week_start - as_of).days // 7), 0)
        error += abs(r.forecast - actual)
        naive += abs(issued.get((r.product_code, -1), 0) - actual)
    assert 0 < error < naive


def test_stopped_delivery_resumes_and_logs_once(spark, tmp_path):
    # Recipients made up for the test.
    names = ['Ann "A"', "B\\b", "Cid", "Dee", "Eve", "Fay"]
    outbox = spark.createDataFrame([(n, n, "{}") for n in names], "message_key string, to_name string, body string")
    calls = str(tmp_path / "calls")

    def transport(key, body):
        with open(calls, "a") as f:
            f.write(key + "\n")
        return key != "Fay", ""

    where = {"as_of": dt.date(2026, 6, 18), "record": str(tmp_path / "record"), "log": str(tmp_path / "log")}
    options = {"slices": 4, "max_attempts": 2, "sleep": lambda seconds: None}
    first = reminders.deliver(outbox, transport, **where, **options, go_on=lambda done: done < 2).count()
    rows = reminders.deliver(outbox, transport, **where, **options).collect()
    assert 0 < first < len(names)
    assert {(r.name, r.status, r.attempts, r.accepted) for r in rows} == {
        (n, "failed", 2, 0) if n == "Fay" else (n, "success", 1, 1) for n in names}
    sent = open(calls).read().split("\n")
    assert all(sent.count(n) == 1 for n in names if n != "Fay")
    assert sorted(r.name for r in spark.read.parquet(where["log"]).collect()) == sorted(names)
