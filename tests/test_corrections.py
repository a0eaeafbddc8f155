"""Hand-computed cases: repeated feed rows, refreshed months, damaged files, interrupted sends."""

import datetime as dt
from decimal import Decimal as D

import pytest

from kedai.__main__ import main
from kedai.functions.text import normalize_phone
from kedai.plans import inventory, operations, reminders, sales
from kedai.sources.tables import SCHEMAS, SchemaMismatch
from kedai.streaming.aggregates import late_postings

DAY = dt.date(2026, 6, 15)


def table(spark, name, *rows):
    """Rows of a site table from the columns given; others are NULL."""
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def at(*parts):
    return dt.datetime(2026, *parts)


def test_refresh_of_a_month_without_rows(spark, tmp_path):
    target = str(tmp_path / "months")
    rows = [{"outlet_code": "1", "dt": d, "average_omset_daily_as_of_date": D(1)} for d in (20260502, 20260602)]
    assert sales.period_refresh(table(spark, "outlet_day_sales"), DAY, target).count() == 0
    assert sales.period_refresh(table(spark, "outlet_day_sales", *rows), DAY, target).count() == 1
    assert sales.period_refresh(table(spark, "outlet_day_sales", *rows), dt.date(2026, 6, 1), target).count() == 1
    assert sales.period_refresh(table(spark, "outlet_day_sales"), DAY, target).count() == 0
    assert [r.month for r in spark.read.parquet(target).collect()] == [5]


def test_stock_at_latest_time(spark):
    move = lambda code, day, change, **more: {"product_code": code, "transaction_date": day and at(6, day), "qty_changes": D(change),
                                              "cost": D(2), "entered_at": at(6, 9), "inventory_transaction_id": "t", **more}
    ledger = table(spark, "stock_ledger", move("A", 1, 5, qty_balance=D(9)), move("A", 2, 1, qty_balance=D(8)),
                   move("A", 2, -2, qty_balance=D(7)), move("A", None, 50, qty_balance=D(1)), move("X", 1, 1, qty_balance=D(1)))
    catalog = table(spark, "product_catalog", {"product_code": "A", "product_name": "a"}, {"product_code": "B"})
    stored = inventory.stock_latest(ledger, catalog).collect()
    assert sorted((r.product_code, r.stock, r.value_stock) for r in stored) == [("A", 7, 14), ("A", 8, 16)]
    assert {(r.product_code, r.stock, r.value_stock) for r in inventory.current_stock(ledger, catalog).collect()} == {("A", 4, 8)}


def test_dead_stock_ignores_later_movements(spark):
    row = {"product_code": "A", "inventory_transaction_id": "t", "entered_at": at(1, 1)}
    ledger = table(spark, "stock_ledger", row | {"transaction_date": at(1, 1), "qty_changes": D(5)},
                   row | {"transaction_date": at(7, 1), "qty_changes": D(-5)})
    catalog = table(spark, "product_catalog", {"product_code": "A"})
    assert [r.qty_on_hand for r in inventory.dead_stock_report(ledger, catalog, DAY).collect()] == [5]


def test_delay_across_a_clock_change(spark):
    ledger = table(spark, "stock_ledger", {"product_code": "A", "transaction_date": at(3, 7), "entered_at": at(3, 8, 23)})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert late_postings(ledger).first().max_delay_hours == 47
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_phone_is_cut_only_in_the_raw_form(spark):
    phones = spark.createDataFrame([("08" + "1" * 30,)], "phone string")
    raw, clean = phones.select(normalize_phone(phones.phone), normalize_phone(phones.phone, clean_first=True)).first()
    assert (len(raw), len(clean)) == (23, 33)


@pytest.mark.parametrize("bad", ["a", "z"])
def test_ledger_with_one_bad_file_is_rejected(spark, tmp_path, bad):
    good = table(spark, "stock_ledger", {"product_code": "A"}).coalesce(1)
    folder = tmp_path / "stock_ledger.parquet"
    folder.mkdir()
    for name, frame in (("m", good), (bad, good.drop("cost"))):
        frame.toPandas().astype(object).to_parquet(folder / f"{name}.parquet", schema=_arrow(frame))
    with pytest.raises(SchemaMismatch, match="missing column cost"):
        inventory.ledger_ingest_job(spark, str(tmp_path))


def _arrow(frame):
    return frame.toArrow().schema


def test_site_tables_keep_undeclared_columns(spark, root, tmp_path):
    import shutil

    shutil.copytree(root, tmp_path / "site", copy_function=shutil.copyfile)
    recode = spark.read.parquet(f"{root}/outlet_recode.parquet").selectExpr("*", "1 as note").toArrow()
    import pyarrow.parquet as pq

    pq.write_table(recode, tmp_path / "site" / "outlet_recode.parquet")
    assert "note" in operations.site_tables(spark, str(tmp_path / "site"))["outlet_recode"].columns


def test_stopped_dispatch_resumes_with_the_rest(spark, tmp_path):
    outbox = spark.createDataFrame([(f'{i}|d|Ana "{i}"', "{}") for i in range(8)], "message_key string, body string")
    path = str(tmp_path / "sent")

    def made_up_service(key, body):
        return True, "ok"

    reminders.dispatch(outbox.where("message_key < '4'"), made_up_service, path=path, slices=3)
    rest = reminders.dispatch_resume(outbox, reminders.sent_keys_from_results(spark, path), made_up_service)
    assert sorted(r.message_key[0] for r in rest.collect()) == list("4567")


def test_sent_name_with_a_quote_is_recognised(spark):
    # A made-up response that echoes a name with quotes.
    body = r'{"status":"success","data":{"to_number":"628","parameters":{"value_1":"Ana \"Bo\"","value_3":"01-06-2026"}}}'
    log = table(spark, "api_call_log", {"call_id": 1, "endpoint": "broadcast_direct", "body": body})
    assert reminders.sent_keys_from_log(log).first().message_key == '628|01-06-2026|Ana "Bo"'


def test_waits_between_attempts():
    waits = []
    send = reminders._send_partition(lambda key, body: (False, "down"), 5, 5.0, waits.append)
    import pandas as pd

    assert next(send(iter([pd.DataFrame({"message_key": ["k"], "body": ["{}"]})]))).attempts[0] == 5
    assert waits == [5.0] * 4


def test_reporting_date_is_refused_where_there_is_none():
    with pytest.raises(SystemExit):
        main(["stock_latest", "--root", "x", "--out", "y", "--as-of", "2026-01-01"])


def test_a_failed_count_is_told_apart_from_a_failed_append(spark, tmp_path, monkeypatch, caplog):
    def unreadable(spark, target):
        raise OSError("site is gone")

    monkeypatch.setattr(operations, "_count_rows", unreadable)
    (tmp_path / "file").write_text("not a folder")
    sites = {"a": str(tmp_path / "a"), "b": str(tmp_path / "file" / "b")}
    found = operations.append_to_sites(spark.range(3), sites).collect()
    assert [tuple(r) for r in found] == [("a", 3, None), ("b", None, None)]
    assert spark.read.parquet(sites["a"]).count() == 3 and "site is gone" in caplog.text


def test_repeated_update_keys_raise(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k string, v int")
    with pytest.raises(ValueError, match="more than once"):
        inventory.keyed_update(rows, rows, ["k"], {"v": "v"})
    assert inventory.keyed_update(rows, rows.where("v > 1"), ["k"], {"v": "v"}).count() == 4
