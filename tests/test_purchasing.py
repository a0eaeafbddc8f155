"""Purchasing jobs against reference SQL, plus hand-computed net cost cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kedai.plans import purchasing as pur
from kedai.sources.tables import SCHEMAS
from tests.helpers import assert_same, duck

PAIRS = [
    (pur.purchase_lines_net_cost_job, pur.NET_COST_LINES_SQL),
    (pur.purchase_lines_unreturned_job, pur.UNRETURNED_LINES_SQL),
    (pur.purchase_outlet_remap_job, pur.OUTLET_REMAP_SQL),
    (pur.purchases_since_last_year_job, pur.SINCE_LAST_YEAR_SQL),
    (pur.purchase_lines_joined_job, pur.LINES_JOINED_SQL),
    (pur.latest_purchase_per_outlet_product_job, pur.LATEST_PURCHASE_SQL),
    (pur.branch_outlet_map_job, pur.BRANCH_OUTLET_MAP_SQL),
    (pur.vendor_rank_positions_job, pur.VENDOR_RANK_POSITIONS_SQL),
    (pur.vendor_ranking_job, pur.VENDOR_RANKING_SQL),
    (pur.vendor_cheapest_per_branch_job, pur.VENDOR_CHEAPEST_SQL),
    (pur.returned_purchase_summary_job, pur.RETURNED_SUMMARY_SQL),
    (pur.vendor_monthly_spend_job, pur.VENDOR_MONTHLY_SPEND_SQL),
    (pur.vendor_price_drift_job, pur.VENDOR_PRICE_DRIFT_SQL),
    (pur.vendor_wins_per_branch_job, pur.VENDOR_WINS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, root, job, sql):
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0


def _line_df(spark, price, qty, disc, unit, purchase_unit, factor):
    lines = spark.createDataFrame(
        [("D1", 1, "P", unit, Decimal(qty), Decimal(price), Decimal(disc))], SCHEMAS["purchase_details"])
    cat = spark.createDataFrame([("P", "Prod", "M", "PCS", purchase_unit, Decimal(factor))],
                                SCHEMAS["product_catalog"])
    return pur.purchase_lines_net_cost(lines, cat).collect()[0]


def test_net_cost_rounds_before_and_after_conversion(spark):
    r = _line_df(spark, "100", "3", "10", "PCS", "BOX", "12")
    assert (r.discount_amount, r.hpp, r.conversion_hpp) == (Decimal("3.33"), Decimal("96.67"), Decimal("1160.04"))
    assert r.discount == 3.33
    same = _line_df(spark, "100", "3", "10", "BOX", "BOX", "12")
    assert (same.unit_conversion, same.conversion_hpp) == (Decimal("1.00"), Decimal("96.67"))
    no_unit = _line_df(spark, "100", "3", "10", None, "BOX", "12")
    assert (no_unit.unit_conversion, no_unit.conversion_hpp) == (Decimal("12.00"), Decimal("96.67"))


def test_latest_purchase_skips_approved_returns_and_breaks_ties(spark):
    h = spark.createDataFrame([
        (7, "INV7", dt.datetime(2026, 1, 2), "O1", "Outlet", "V7"),
        (8, "INV8", dt.datetime(2026, 1, 2), "O1", "Outlet", "V8"),
        (9, "INV9", dt.datetime(2026, 1, 3), "O1", "Outlet", "V9"),
    ], SCHEMAS["purchase_headers"])
    d = spark.createDataFrame([
        (f"L{i}", i, "P", "PCS", Decimal(1), Decimal(10), Decimal(0)) for i in (7, 8, 9)
    ], SCHEMAS["purchase_details"])
    cm = spark.createDataFrame([("O1", None)], SCHEMAS["outlet_recode"])
    approved = spark.createDataFrame([(1, 2, "L9", Decimal(1))], SCHEMAS["purchase_return_lines"])
    pending = spark.createDataFrame([(1, 1, "L9", Decimal(1))], SCHEMAS["purchase_return_lines"])
    got = pur.latest_purchase_per_outlet_product(h, d, approved, cm, dt.date(2026, 6, 15)).collect()
    assert [(r.outlet_id, r.purchase_invoice_id) for r in got] == [("O1", 8)]
    got = pur.latest_purchase_per_outlet_product(h, d, pending, cm, dt.date(2026, 6, 15)).collect()
    assert [r.purchase_invoice_id for r in got] == [9]


def test_dense_rank_puts_null_costs_last(spark):
    from pyspark.sql import Window
    df = spark.createDataFrame([("B", "P", Decimal(x) if x else None) for x in ("5", "5", "7", None)],
                               "branch_name string, product_code string, conversion_hpp decimal(38,2)")
    w = Window.partitionBy("branch_name", "product_code").orderBy(F.col("conversion_hpp").asc_nulls_last())
    ranks = sorted(r[0] for r in df.select(F.dense_rank().over(w)).collect())
    assert ranks == [1, 1, 2, 3]


def test_approx_products_close_to_exact(spark, root):
    got = {(r.outlet_id, r.year): r for r in pur.outlet_distinct_products_approx_job(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT h.outlet_id, year(h.purchase_invoice_date), count(DISTINCT d.product_code), count(*)
        FROM purchase_details d JOIN purchase_headers h USING (purchase_invoice_id)
        WHERE h.outlet_id IS NOT NULL AND d.product_code IS NOT NULL AND h.purchase_invoice_date IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    ok = sum(1 for o, y, n, lines in exact
             if abs(got[(o, y)].approx_products - n) <= 0.05 * n and got[(o, y)].lines == lines)
    assert ok >= 0.95 * len(exact)


def test_quantiles_within_rank_tolerance(spark, root):
    got = {r.product_code: r for r in pur.vendor_net_cost_quantiles_job(spark, root).collect()}
    rows = duck(root).execute("""
        SELECT product_code, list(CAST(price - discount_per_unit / qty AS DOUBLE) ORDER BY 1)
        FROM purchase_details WHERE qty > 0 AND price IS NOT NULL AND discount_per_unit IS NOT NULL
          AND product_code IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(rows)
    for code, values in rows:
        n = len(values)
        values = sorted(values)
        assert got[code].lines == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_remap_keep_null_and_drop(spark):
    from kedai.operators.recode import remap

    cm = spark.createDataFrame([("A", "B"), ("C", None)], SCHEMAS["outlet_recode"])
    df = spark.createDataFrame([("A",), ("C",), ("Z",)], "code string")
    got = {mode: sorted((r.code for r in remap(df, cm, "code", unmapped=mode).collect()), key=str)
           for mode in ("keep", "null", "drop")}
    assert got == {"keep": ["B", "C", "Z"], "null": ["B", "C", None], "drop": ["B", "C"]}


def test_free_latest_purchase_removes_the_pair(spark):
    h = spark.createDataFrame([
        (1, "INV1", dt.datetime(2026, 1, 1), "O1", "Outlet", "V1"),
        (2, "INV2", dt.datetime(2026, 1, 2), "O1", "Outlet", "V2"),
    ], SCHEMAS["purchase_headers"])
    d = spark.createDataFrame([
        ("L1", 1, "P", "PCS", Decimal(1), Decimal(10), Decimal(0)),
        ("L2", 2, "P", "PCS", Decimal(1), Decimal(0), Decimal(0)),
    ], SCHEMAS["purchase_details"])
    cm = spark.createDataFrame([("O1", None)], SCHEMAS["outlet_recode"])
    returns = spark.createDataFrame([], SCHEMAS["purchase_return_lines"])
    cat = spark.createDataFrame([("P", "Prod", "M", "PCS", "PCS", Decimal(1))], SCHEMAS["product_catalog"])
    directory = spark.createDataFrame(
        [("O1", "Outlet", "City", "R", "OPEN", "ACTIVE", dt.date(2020, 1, 1), None, None, "B1", "Branch City A", "PKP")],
        SCHEMAS["outlet_directory"])
    out = pur.vendor_ranking(h, d, returns, cm, cat, directory, dt.date(2026, 6, 15))
    assert out.count() == 0


def test_decimal_rounding_is_half_away_from_zero(spark):
    row = spark.createDataFrame([(Decimal("1.005"), Decimal("-2.5"))], "a decimal(18,3), b decimal(18,1)").select(
        F.round("a", 2), F.round("b", 0)).collect()[0]
    assert (row[0], row[1]) == (Decimal("1.01"), Decimal("-3"))
