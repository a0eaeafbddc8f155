"""Streaming jobs: totals equal the batch SQL; restarts resume; incremental repair equals a full rebuild."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kedai.plans.inventory import REPAIRED_LEDGER_SQL
from kedai.sources import load
from kedai.sources.tables import SCHEMAS
from kedai.streaming import aggregates as agg
from kedai.streaming.incremental import IncrementalLedger
from tests.helpers import assert_same, duck

PAIRS = [
    (agg.stock_balance_stream_job, agg.STOCK_BALANCE_STREAM_SQL),
    (agg.ledger_late_rows_job, agg.LEDGER_LATE_ROWS_SQL),
    (agg.day_sales_stream_job, agg.DAY_SALES_STREAM_SQL),
    (agg.call_status_stream_job, agg.CALL_STATUS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_totals_match_reference_sql(spark, root, job, sql):
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_restart_resumes_from_checkpoint(spark, root, tmp_path):
    ledger = load(spark, root, "stock_ledger")
    landing, ckpt, out = (str(tmp_path / p) for p in ("landing", "ckpt", "out"))
    cut = dt.datetime(2026, 1, 1)
    ledger.where(F.col("entered_at") < cut).write.parquet(landing)
    first = agg.stock_balance_stream(spark, landing, ckpt, out)
    early = {r.product_code: r.postings for r in first.collect()}
    ledger.where(F.col("entered_at") >= cut).write.mode("append").parquet(landing)
    second = agg.stock_balance_stream(spark, landing, ckpt, out)
    assert_same(second, duck(root), agg.STOCK_BALANCE_STREAM_SQL)
    assert sum(early.values()) < sum(r.postings for r in second.collect())


def test_incremental_repair_equals_full_rebuild(spark, root, tmp_path):
    ledger = load(spark, root, "stock_ledger")
    cut = dt.datetime(2026, 1, 1)
    state = IncrementalLedger(spark, str(tmp_path / "state"), buckets=2)
    batch1 = ledger.where(F.col("entered_at") < cut)
    batch2 = ledger.where(F.col("entered_at") >= cut)
    state.apply(batch1, 0)
    state.apply(batch2, 1)
    state.apply(batch2, 1)
    assert state.committed() == [0, 1]
    assert_same(state.current(), duck(root), REPAIRED_LEDGER_SQL)


def test_incremental_stream_resumes(spark, root, tmp_path):
    ledger = load(spark, root, "stock_ledger")
    cut = dt.datetime(2026, 1, 1)
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    state = IncrementalLedger(spark, str(tmp_path / "state"), buckets=2)
    ledger.where(F.col("entered_at") < cut).write.parquet(landing)
    state.run_stream(landing, ckpt)
    ledger.where(F.col("entered_at") >= cut).write.mode("append").parquet(landing)
    assert_same(state.run_stream(landing, ckpt), duck(root), REPAIRED_LEDGER_SQL)


def test_batch_rewrites_only_touched_buckets(spark, root, tmp_path):
    ledger = load(spark, root, "stock_ledger")
    state = IncrementalLedger(spark, str(tmp_path / "state"), buckets=4)
    state.apply(ledger, 0)
    one = ledger.where(F.col("product_code").isNotNull()).orderBy("product_code").limit(1)
    late = one.withColumn("transaction_date", F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz"))
    state.apply(late, 1)
    written = list((tmp_path / "state" / "v=1" / "rows").glob("bucket=*"))
    assert len(written) == 1
    full = ledger.unionByName(late)
    con = duck(root)
    con.register("late_rows", late.toPandas())
    sql = REPAIRED_LEDGER_SQL.replace("FROM stock_ledger", "FROM (SELECT * FROM stock_ledger UNION ALL SELECT * FROM late_rows)")
    assert_same(state.current(), con, sql)
    assert full.count() == state.current().count()


def test_late_rows_stream_one_file_per_batch(spark, root, tmp_path):
    ledger = load(spark, root, "stock_ledger")
    landing = str(tmp_path / "landing")
    cuts = [dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2026, 1, 1)]
    for lo, hi in zip(cuts, cuts[1:]):
        part = ledger.where((F.col("entered_at") >= lo) & (F.col("entered_at") < hi))
        part.coalesce(1).write.mode("append").parquet(landing)
    stream = agg.read_stream(spark, "stock_ledger", landing, max_files_per_trigger=1)
    out = agg.run_to_table(agg.late_postings(stream), ["product_code"], str(tmp_path / "ckpt"), str(tmp_path / "out"))
    whole = ledger.where((F.col("entered_at") >= cuts[0]) & (F.col("entered_at") < cuts[-1]))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, agg.late_postings(whole).collect()))


def _posting(id, product, date, qty):
    return (id, product, date, dt.datetime(2026, 3, 1), Decimal(qty), Decimal(1), None, None)


def test_batch_rewrites_no_month_before_its_first(spark, tmp_path):
    def apply(rows, batch_id):
        state.apply(spark.createDataFrame(rows, SCHEMAS["stock_ledger"]), batch_id)
        return {p.name for p in (tmp_path / "state" / f"v={batch_id}" / "rows").glob("bucket=*/month=*")}

    state = IncrementalLedger(spark, str(tmp_path / "state"), buckets=2)
    apply([_posting("A", "P", dt.datetime(2026, 1, 5), 10), _posting("B", "P", dt.datetime(2026, 2, 5), -3),
           _posting("C", "P", None, 1), _posting("D", None, dt.datetime(2026, 1, 5), 9)], 0)
    assert apply([_posting("E", "P", dt.datetime(2026, 3, 5), -2)], 1) == {"month=2026-03", "month=undated"}
    assert apply([_posting("F", "P", dt.datetime(2026, 2, 1), 5)], 2) == {
        "month=2026-02", "month=2026-03", "month=undated"}
    balances = {r.inventory_transaction_id: r.qty_balance for r in state.current().collect()}
    assert balances == {"A": 10, "F": 15, "B": 12, "E": 10, "C": 11, "D": None}
    with pytest.raises(ValueError):
        IncrementalLedger(spark, str(tmp_path / "state"), buckets=3)


def test_rows_without_product_or_date_survive_every_batch(spark, tmp_path):
    state = IncrementalLedger(spark, str(tmp_path / "state"), buckets=2)
    jan = dt.datetime(2026, 1, 5)
    batches = [[], [_posting("A", None, None, 4), _posting("A", None, None, 4), _posting(None, "P", jan, 2),
                    _posting("B", "P", jan, 0)],
               [_posting(None, None, None, 1), _posting("C", "P", None, 3)]]
    for batch_id, rows in enumerate(batches):
        state.apply(spark.createDataFrame(rows, SCHEMAS["stock_ledger"]), batch_id)
    assert state.committed() == [1, 2]
    got = sorted(((r.inventory_transaction_id, r.product_code, r.qty_balance) for r in state.current().collect()), key=str)
    assert got == sorted([("A", None, None), ("A", None, None), (None, "P", None), ("B", "P", 2), (None, None, None),
                          ("C", "P", 5)], key=str)


def test_stream_writes_only_changed_totals(spark, tmp_path):
    landing, ckpt, out = (str(tmp_path / p) for p in ("landing", "ckpt", "out"))
    for rows in ([("O1", 20260101, Decimal(1)), ("O2", 20260101, Decimal(2))], [("O2", 20260101, Decimal(5))]):
        spark.createDataFrame(rows, SCHEMAS["outlet_day_sales"]).coalesce(1).write.mode("append").parquet(landing)
        totals = agg.day_sales_stream(spark, landing, ckpt, out)
    assert {(r.outlet_code, r.amount) for r in totals.collect()} == {("O1", 1), ("O2", 7)}
    assert [r.outlet_code for r in spark.read.parquet(f"{out}/batch=1").collect()] == ["O2"]
