"""Streams with timers and joins: the same result in one go and in parts, with stops between. Rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from kedai.sources import load
from kedai.sources.tables import SCHEMAS
from kedai.streaming import receipts, refills
from tests.helpers import assert_same, duck, rows_of_spark


def test_refill_reminders_match_reference_sql_with_stops_between(spark, root, tmp_path):
    history = load(spark, root, "member_history")
    where = [str(tmp_path / p) for p in ("landing", "checkpoint", "reminders")]
    days = [dt.datetime(2024, 1, 1), dt.datetime(2025, 3, 10, 12), dt.datetime(2025, 11, 2), dt.datetime(2027, 1, 1)]
    sizes = []
    for start, end in zip(days[:-1], days[1:]):
        history.where((F.col("ref_time") >= start) & (F.col("ref_time") < end)).coalesce(1).write.mode("append").parquet(where[0])
        found = refills.refill_watch(spark, *where)
        sizes.append(found.count())
        assert found.agg(F.max("remind_on")).first()[0] <= end.date()
    assert 0 < sizes[0] < sizes[1] < sizes[2]
    assert_same(found.select("member_id", "item_code", "remind_on", "supply_end"), duck(root), refills.REFILL_WATCH_SQL)


def test_a_refill_moves_the_reminder_unless_it_comes_too_late(spark, tmp_path):
    day = lambda m, d: dt.datetime(2026, m, d, 10)
    rows = [("M", day(4, 20), day(5, 20)), ("M", day(5, 10), day(6, 9)), ("late", day(4, 20), day(5, 20)), ("late", day(5, 17), day(6, 9)),
            ("short", day(5, 1), day(5, 3)), ("last", day(6, 1), day(6, 30))]
    spark.createDataFrame([(m, "n", "081234567890", "r", at, end, "A") for m, at, end in rows] + [
        ("M", "n", "081234567890", "r", day(6, 27), day(6, 28), "B")], SCHEMAS["member_history"]).write.parquet(str(tmp_path / "in"))
    found = refills.refill_watch(spark, str(tmp_path / "in"), str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    assert {(r.member_id, r.remind_on.isoformat()) for r in found.collect()} == {
        ("M", "2026-06-06"), ("late", "2026-05-17"), ("late", "2026-06-06"), ("last", "2026-06-27")}


def test_only_supplies_that_still_wait_are_kept_between_batches(spark, tmp_path):
    day = lambda m, d: dt.datetime(2026, m, d, 10)
    rows = [(f"M{i}", "n", "081234567890", "r", day(1, 1 + i % 20), day(2, 1), "A") for i in range(500)] + [
        ("last", "n", "081234567890", "r", day(6, 1), day(6, 30), "A")]
    spark.createDataFrame(rows, SCHEMAS["member_history"]).write.parquet(str(tmp_path / "in"))
    found = refills.refill_watch(spark, str(tmp_path / "in"), str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    assert found.count() == 500
    assert [r.member_id for r in spark.read.parquet(str(tmp_path / "out")).where("not due").collect()] == ["last"]


def test_lines_and_receipts_are_forgotten_after_the_waiting_time(spark):
    day = lambda d: dt.datetime(2026, 1, 1, 9) + dt.timedelta(days=d)
    arrived = [(f"L{i}", None, day(i), None) for i in range(100)] + [(f"L{i}", None, None, day(i + 1)) for i in range(0, 99, 2)]
    rows = receipts.match_receipts(spark.createDataFrame([], receipts.OUTCOMES), spark.createDataFrame(arrived, receipts.OUTCOMES))
    assert rows.where("settled and status = 'received'").count() == 50
    kept = rows.where("not settled").agg(F.min(F.coalesce("invoiced_at", "received_at")), F.count("*")).first()
    assert kept[0] == day(85) and kept[1] < 25


def test_receipts_settle_lines_once(spark, tmp_path):
    day = lambda d: dt.datetime(2026, 1, 1, 9) + dt.timedelta(days=d)
    lines, came = [("a", day(0)), ("b", day(1)), ("c", day(2)), ("d", day(3)), ("e", day(60))], [("a", day(0)), ("b", day(15)), ("c", day(17)), ("x", day(40))]
    where = [str(tmp_path / p) for p in ("lines", "receipts", "checkpoint", "out")]
    seen = []
    for start, end in ((0, 10), (10, 30), (30, 99)):
        for rows, schema, path in ((lines, receipts.LINES, where[0]), (came, receipts.RECEIPTS, where[1])):
            spark.createDataFrame([r for r in rows if day(start) <= r[1] < day(end)], schema).coalesce(1).write.mode("append").parquet(path)
        outcomes = receipts.receipt_watch(spark, *where)
        seen.append(outcomes.count())
    assert seen[0] < seen[1] < seen[2]
    final = receipts.close_watch(outcomes, spark.read.parquet(where[0]), spark.read.parquet(where[1]))
    assert sorted((r.purchase_invoice_detail_id, r.status) for r in final.collect()) == [
        ("a", "received"), ("b", "received"), ("c", "late receipt"), ("c", "not received"), ("d", "not received"), ("e", "not received"),
        ("x", "late receipt")]
    assert sum(rows_of_spark(final).values()) == 7
