"""Daily sales and outlet-code jobs against reference SQL, plus chain cases."""

import datetime as dt
from decimal import Decimal

import pytest

from kedai.operators.recode import resolve_chains
from kedai.plans import outlets, sales
from kedai.sources.tables import SCHEMAS
from tests.helpers import assert_same, duck

PAIRS = [
    (sales.day_sales_validate_job, sales.DAY_SALES_VALIDATE_SQL),
    (sales.day_sales_current_codes_job, sales.DAY_SALES_CURRENT_CODES_SQL),
    (sales.outlet_monthly_sales_job, sales.OUTLET_MONTHLY_SALES_SQL),
    (sales.period_refresh_job, sales.PERIOD_REFRESH_SQL),
    (outlets.recode_chain_resolve_job, outlets.RECODE_CHAIN_SQL),
    (outlets.outlet_code_coverage_job, outlets.OUTLET_CODE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, root, job, sql):
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0


def test_chains_hops_and_cycles(spark):
    cm = spark.createDataFrame([
        ("A", "B"), ("B", "C"), ("C", "D"), ("X", None), ("P", "Q"), ("Q", "P"), ("R", "P"), ("A", "B"),
        ("S", "T"), ("S", "U"),
    ], SCHEMAS["outlet_recode"])
    got = {r.old_outlet_code: (r.final_code, r.hops, r.cyclic) for r in resolve_chains(cm).collect()}
    assert got["A"] == ("D", 3, False)
    assert got["B"] == ("D", 2, False)
    assert got["X"] == ("X", 0, False)
    assert got["S"] == ("T", 1, False)
    for code in "PQR":
        assert got[code][0] is None and got[code][2] is True


def test_refresh_replaces_only_the_chosen_month(spark, tmp_path):
    rows = [("O1", 20240105, Decimal(1)), ("O1", 20240210, Decimal(2)), ("O1", 20240230, Decimal(3))]
    df = spark.createDataFrame(rows, SCHEMAS["outlet_day_sales"])
    target = str(tmp_path / "target")
    sales.period_refresh(df, dt.date(2024, 2, 1), target)
    sales.period_refresh(df, dt.date(2024, 2, 15), target)
    assert sales.period_refresh(df, dt.date(2024, 2, 16), target).count() == 0
    months = sorted((r.year, r.month, r.dt) for r in spark.read.parquet(target).collect())
    assert months == [(2024, 1, 20240105), (2024, 2, 20240210)]
    again = spark.createDataFrame([("O1", 20240111, Decimal(5))], SCHEMAS["outlet_day_sales"])
    sales.period_refresh(again, dt.date(2024, 2, 1), target)
    months = sorted((r.year, r.month, r.dt) for r in spark.read.parquet(target).collect())
    assert months == [(2024, 1, 20240111), (2024, 2, 20240210)]
