"""Inventory jobs against reference SQL, plus hand-computed ledger cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kedai.plans import inventory as inv
from kedai.sources.tables import SCHEMAS
from tests.helpers import assert_same, duck

PAIRS = [
    (inv.stock_recalculate_job, inv.REPAIRED_LEDGER_SQL),
    (inv.stock_recalculate_product_job, inv.BUSIEST_PRODUCT_REPAIR_SQL),
    (inv.stock_value_rows_job, inv.STOCK_VALUE_ROWS_SQL),
    (inv.last_update_per_product_job, inv.LAST_UPDATE_PER_PRODUCT_SQL),
    (inv.stock_drift_report_job, inv.STOCK_DRIFT_SQL),
    (inv.stock_balance_as_of_job, inv.BALANCE_AS_OF_SQL),
    (inv.stock_daily_balance_job, inv.DAILY_BALANCE_SQL),
    (inv.stock_negative_products_job, inv.NEGATIVE_PRODUCTS_SQL),
    (inv.ledger_duplicate_report_job, inv.DUPLICATE_KEYS_SQL),
    (inv.ledger_monthly_movements_job, inv.MONTHLY_MOVEMENTS_SQL),
    (inv.ledger_unknown_products_job, inv.UNKNOWN_PRODUCTS_SQL),
    (inv.ledger_ingest_job, inv.LEDGER_AS_LOADED_SQL),
    (inv.dead_stock_report_job, inv.DEAD_STOCK_SQL),
    (inv.stock_valuation_monthly_job, inv.STOCK_VALUATION_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, root, job, sql):
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0


def _ledger(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stock_ledger"])


def _row(i, product, day, change, cost, stored=Decimal("99")):
    ts = None if day is None else dt.datetime(2024, 1, day)
    return (i, product, ts, dt.datetime(2024, 2, 1), None if change is None else Decimal(change),
            Decimal(cost), stored, None)


def test_equal_times_share_a_balance_and_undated_rows_come_last(spark):
    rows = [_row("A", "P", 1, "10", "2"), _row("B", "P", 2, "5", "2"), _row("C", "P", 2, "-3", "3"),
            _row("D", "P", 3, "-20", "2"), _row("E", "P", None, "1", "2"), _row("F", None, 1, "4", "2"),
            _row(None, "P", 1, "0", "2")]
    out = {r["inventory_transaction_id"]: r for r in inv.stock_recalculate(_ledger(spark, rows)).collect()}
    assert [out[k]["qty_balance"] for k in "ABCDE"] == [Decimal(x) for x in ("10", "12", "12", "-8", "-7")]
    assert [out[k]["value_balance"] for k in "ABCD"] == [Decimal(x) for x in ("20", "24", "36", "-16")]
    assert out["F"]["qty_balance"] == Decimal("99")
    assert out[None]["qty_balance"] == Decimal("99")


def test_repair_is_idempotent_and_ignores_null_movements(spark):
    rows = [_row("A", "P", 1, None, "2"), _row("B", "P", 2, "5", "2"), _row("C", "Q", 1, None, "1")]
    once = inv.stock_recalculate(_ledger(spark, rows))
    twice = inv.stock_recalculate(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    out = {r["inventory_transaction_id"]: r["qty_balance"] for r in once.collect()}
    assert out == {"A": None, "B": Decimal("5.00"), "C": None}


def test_hot_product_spread_over_many_days(spark):
    rows = [_row(f"T{i}", "HOT", 1 + i % 28, "1", "1") for i in range(500)]
    out = inv.stock_recalculate(_ledger(spark, rows))
    last = out.where(F.col("transaction_date") == dt.datetime(2024, 1, 28)).select("qty_balance").distinct()
    assert [r[0] for r in last.collect()] == [Decimal(500)]


def test_latest_stock_keeps_ties(spark):
    rows = [_row("A", "P", 1, "10", "2"), _row("B", "P", 2, "5", "2"), _row("C", "P", 2, "-3", "3")]
    cat = spark.createDataFrame([("P", "Prod", None, "PCS", None, None)], SCHEMAS["product_catalog"])
    out = inv.current_stock(_ledger(spark, rows), cat).collect()
    assert sorted((r["stock"], r["value_stock"]) for r in out) == [
        (Decimal("12.00"), Decimal("24.0000")), (Decimal("12.00"), Decimal("36.0000"))]


def test_keyed_update_applies_null_values(spark):
    rows = [_row("ADJ-1", "P", 1, "1", "5"), _row("SO-1", "P", 1, "1", "5"), _row("ADJ-1", None, 1, "1", "5")]
    target = _ledger(spark, rows)
    updates = target.where(F.col("inventory_transaction_id").startswith("ADJ-") & F.col("product_code").isNotNull()) \
        .select("inventory_transaction_id", "product_code", F.lit(None).cast("decimal(18,2)").alias("cost")).distinct()
    out = inv.keyed_update(target, updates, ["inventory_transaction_id", "product_code"], {"cost": "cost"})
    got = sorted(((r[0], r[1], r["cost"]) for r in out.collect()), key=str)
    assert got == sorted([("ADJ-1", "P", None), ("SO-1", "P", Decimal("5.00")), ("ADJ-1", None, Decimal("5.00"))], key=str)


def test_approx_counts_close_to_exact(spark, root):
    got = inv.product_movement_counts_approx_job(spark, root)
    exact = duck(root).execute("""
        SELECT product_code, CAST(date_trunc('month', transaction_date) AS DATE), count(DISTINCT inventory_transaction_id), count(*)
        FROM stock_ledger WHERE product_code IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2""").fetchall()
    approx = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    assert len(approx) == len(exact)
    close = sum(1 for p, m, n, rows in exact if abs(approx[(p, m)][0] - n) <= 0.05 * n and approx[(p, m)][1] == rows)
    assert close >= 0.95 * len(exact)
