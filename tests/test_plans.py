"""Plan checks: no single-task stages, no row-at-a-time Python, filters at the scan."""

import contextlib
import datetime as dt
import io
import re

import pytest

from kedai.plans import reminders
from kedai.sources import load
# A gate answers with at most one row: its limit is the point of the query.
LIMITED = {reminders.reminder_gate_job}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_ledger_windows_never_span_a_whole_product(spark, root):
    from kedai.plans import inventory

    plan = plan_of(inventory.stock_recalculate(load(spark, root, "stock_ledger")))
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_repair_reads_whole_ledger_rows_once(spark, root):
    from kedai.plans import inventory

    plan = plan_of(inventory.stock_recalculate(load(spark, root, "stock_ledger")))
    assert len([s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "entered_at" in s]) == 1


def test_drift_report_moves_rows_and_their_totals_only(spark, root):
    from kedai.plans import inventory

    report = inventory.stock_drift_report(load(spark, root, "stock_ledger"))
    assert report.collect()
    ran = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Totals by time, by product and back by time, and the rows that they are joined to.
    assert ran.count("Exchange hashpartitioning") <= 4
