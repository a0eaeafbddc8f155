"""Reminder and call-log jobs against reference SQL, plus hand-computed cases."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kedai.functions.text import normalize_phone, quote_literal, title_case
from kedai.plans import reminders as rem
from kedai.sources.tables import SCHEMAS


def _strings(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_phone_forms(spark):
    raw = ["081234567890", "+6281234567890", "62 812 3456 789", "0812 3456 7890", " 081234567890"]
    assert _strings(spark, raw, normalize_phone) == [
        "6281234567890", "6281234567890", "628123456789", "62812 3456 7890", "62881234567890"]
    clean = _strings(spark, raw[3:], lambda c: normalize_phone(c, clean_first=True))
    assert clean == ["6281234567890", "6281234567890"]


def test_title_case_and_quoting(spark):
    assert _strings(spark, ["anne-marie o'neil 500MG/tab", None], title_case) == [
        "Anne-Marie O'Neil 500mg/Tab", None]
    assert _strings(spark, ["a'b", None], quote_literal) == ["'a''b'", None]


def test_reminder_lists_keep_repeats_in_order(spark):
    # Member rows made up for the test.
    due = dt.datetime(2026, 6, 18, 9, 0)
    history = spark.createDataFrame([
        ("M1", "ana", "081234567890", "1", dt.datetime(2026, 6, 1, 8), due, "B"),
        ("M1", "ana", "081234567890", "1", dt.datetime(2026, 6, 1, 8), due, "B"),
        ("M1", "ana", "081234567890", "1", dt.datetime(2026, 6, 1, 8), due, "A"),
        ("M1", "ana", "081234567890", "2", dt.datetime(2026, 6, 1, 9), due, "A"),
        ("M2", "bo", "0812", "3", dt.datetime(2026, 6, 1, 9), due, "A"),
    ], SCHEMAS["member_history"])
    catalog = spark.createDataFrame([("A", "a", None, "PCS", None, None), ("B", "b", None, "PCS", None, None)],
                                    SCHEMAS["product_catalog"])
    out = rem.member_reminders(history, catalog, dt.date(2026, 6, 15)).collect()
    assert [(r.name, r.phone, r.ref_date, r.items, r.refs) for r in out] == [
        ("Ana", "6281234567890", "01-06-2026", "A; A; B", "'1','1','2'")]


def test_payload_bodies_parse_back(spark, root):
    outbox = rem.reminder_payloads_job(spark, root)
    rows = outbox.collect()
    assert rows
    for r in rows:
        body = json.loads(r.body)
        assert body["language"] == {"code": "id"}
        texts = [p["value_text"] for p in body["parameters"]["body"]]
        assert [p["key"] for p in body["parameters"]["body"]] == ["1", "2", "3"]
        assert texts[0] == (r.to_name or "") and texts[2] == (r.ref_date or "")
        assert r.message_key == "|".join([r.to_number or "", r.ref_date or "", r.to_name or ""])


def test_dispatch_retries_per_message(spark):
    outbox = spark.createDataFrame([("k1", "{}"), ("k2", "{}")], "message_key string, body string")

    def transport(key, body):
        # A made-up transport: k1 fails on every attempt, k2 succeeds.
        return (key == "k2", "ok" if key == "k2" else "down")

    out = {r.message_key: r for r in rem.dispatch(outbox, transport, delay=0.0, sleep=lambda s: None,
                                                   parallelism=2).collect()}
    assert (out["k1"].attempts, out["k1"].sent) == (5, False)
    assert (out["k2"].attempts, out["k2"].sent) == (1, True)


def test_resume_sends_only_unsent_messages(spark):
    outbox = spark.createDataFrame([("k1", "{}"), ("k2", "{}"), ("k3", "{}")], "message_key string, body string")
    sent = spark.createDataFrame([("k2",)], "message_key string")

    def transport(key, body):
        # A made-up transport that accepts everything.
        return True, key

    out = rem.dispatch_resume(outbox, sent, transport, delay=0.0, sleep=lambda s: None).collect()
    assert sorted(r.message_key for r in out) == ["k1", "k3"]


def test_payload_escapes_quotes_and_backslashes(spark):
    # A made-up reminder whose name holds a quote and a backslash.
    reminders = spark.createDataFrame([('Ana "Bo" \\ Ce', "628123", "01-06-2026", None, "'1'")],
                                      "name string, phone string, ref_date string, items string, refs string")
    row = rem.reminder_payloads(reminders, "t1", "c1").collect()[0]
    body = json.loads(row.body)
    assert body["to_name"] == 'Ana "Bo" \\ Ce'
    assert [p["value_text"] for p in body["parameters"]["body"]] == ['Ana "Bo" \\ Ce', "", "01-06-2026"]
    assert body["message_template_id"] == "t1" and body["channel_integration_id"] == "c1"


def test_sent_keys_rebuilt_from_log(spark):
    log = spark.createDataFrame([
        (1, "s", "broadcast_direct", None, dt.datetime(2026, 1, 1),
         '{"status":"success","data":{"to_number":"628","parameters":{"value_1":"Ana","value_3":"01-06-2026"}}}'),
        (2, "s", "broadcast_direct", None, dt.datetime(2026, 1, 1),
         '{"status":"failed","data":{"to_number":"629","parameters":{"value_1":"Bo","value_3":"01-06-2026"}}}'),
    ], SCHEMAS["api_call_log"])
    assert [r.message_key for r in rem.sent_keys_from_log(log).collect()] == ["628|01-06-2026|Ana"]
