"""Member refill reminders: who is due, what to send, sending and logging.

A member is due when the supply bought on a purchase runs out exactly three
days after the reporting date. Reminders are grouped per title-cased name,
normalised phone and purchase day, listing the items and purchase
references. Each reminder becomes a JSON request body in an outbox table,
which is written before anything is sent; ``dispatch`` then sends the outbox
through a caller-supplied transport with per-message retries.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.functions.dates import as_date, day_month_year, due_in_days, truncate_to_second
from kedai.functions.text import field_text, json_text, normalize_phone, quote_literal, title_case, valid_phone_length
from kedai.sources import export_delimited, load, load_many, write_version
from kedai.sources.send_record import Transport, attempt, read_record, send_recorded
from kedai.session import new_location

# Reporting date used when a job is run without one.
DEFAULT_AS_OF = dt.date(2026, 6, 18)
LEAD_DAYS = 3
LANGUAGE = "id"
DEFAULT_TEMPLATE_ID = "refill_reminder"
DEFAULT_CHANNEL_ID = "whatsapp"


def phone_normalize(history: DataFrame) -> DataFrame:
    """Each distinct phone with its international form and a raw-length check."""
    phones = history.where(F.col("phone").isNotNull()).select("phone").distinct()
    return phones.select(
        "phone", normalize_phone(F.col("phone")).alias("normalized_phone"),
        valid_phone_length(F.col("phone")).alias("valid_length"),
    )


def reminder_gate(history: DataFrame, as_of: dt.date, lead_days: int = LEAD_DAYS) -> DataFrame:
    """One row holding ``lead_days`` when anyone's supply ends then, else no row."""
    due = history.where(due_in_days(F.col("finish_date"), as_of, lead_days))
    return due.select(F.lit(lead_days).cast("int").alias("remaining_days")).limit(1)


def reminders_due_daily(history: DataFrame) -> DataFrame:
    """Rows, members and members with a usable phone due on each day."""
    rows = history.where(F.col("finish_date").isNotNull())
    return rows.groupBy(F.to_date("finish_date").alias("due_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("member_id").alias("members"),
        F.countDistinct(F.when(valid_phone_length(F.col("phone")), F.col("member_id"))).alias("valid_phone_members"),
    )


def member_reminders(history: DataFrame, catalog: DataFrame, as_of: dt.date, lead_days: int = LEAD_DAYS,
                     clean_first: bool = False) -> DataFrame:
    """Reminders due ``lead_days`` after ``as_of``, one per name, phone and purchase day.

    Rows with a raw phone of 10-15 characters whose supply ends on the due
    day are de-duplicated on reference, member, name, phone, both times cut
    to the second and item name, then grouped. ``items`` lists title-cased
    item names joined by '; ' and ``refs`` the quoted references joined by
    ',', both ascending; an item bought under two references appears twice.
    """
    due = history.where(due_in_days(F.col("finish_date"), as_of, lead_days) & valid_phone_length(F.col("phone")))
    names = catalog.select(F.col("product_code").alias("_pc"), "product_name")
    rows = due.join(names, due["item_code"] == names["_pc"], "left")
    distinct = rows.select(
        "ref", "member_id", "name",
        normalize_phone(F.col("phone"), clean_first).alias("phone"),
        truncate_to_second(F.col("ref_time")).alias("ref_time"),
        truncate_to_second(F.col("finish_date")).alias("finish_date"),
        "product_name",
    ).distinct()
    grouped = distinct.select(
        title_case(F.col("name")).alias("name"), "phone",
        day_month_year(F.col("ref_time")).alias("ref_date"),
        title_case(F.col("product_name")).alias("_item"),
        quote_literal(F.col("ref")).alias("_ref"),
    )
    return grouped.groupBy("name", "phone", "ref_date").agg(
        F.expr("string_agg(_item, '; ') WITHIN GROUP (ORDER BY _item)").alias("items"),
        F.expr("string_agg(_ref, ',') WITHIN GROUP (ORDER BY _ref)").alias("refs"),
    )


def message_key(phone, ref_date, name):
    """Identity of a message: phone, day and name joined by '|', NULL parts empty."""
    return F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in (phone, ref_date, name)])


def reminder_payloads(reminders: DataFrame, template_id: str, channel_id: str) -> DataFrame:
    """The messaging request body of each reminder, as JSON text.

    A NULL value is sent as an empty string; ``to_json`` escapes quotes and
    backslashes, so every body parses.
    """
    def s(c):
        return F.coalesce(F.col(c), F.lit(""))

    def param(key, value, text):
        return F.struct(F.lit(key).alias("key"), F.lit(value).alias("value"), text.alias("value_text"))

    body = F.struct(
        s("phone").alias("to_number"), s("name").alias("to_name"),
        F.lit(template_id).alias("message_template_id"), F.lit(channel_id).alias("channel_integration_id"),
        F.struct(F.lit(LANGUAGE).alias("code")).alias("language"),
        F.struct(F.array(param("1", "value_1", s("name")), param("2", "value_2", s("items")),
                         param("3", "value_3", s("ref_date"))).alias("body")).alias("parameters"),
    )
    return reminders.select(
        message_key(F.col("phone"), F.col("ref_date"), F.col("name")).alias("message_key"),
        F.col("phone").alias("to_number"), F.col("name").alias("to_name"), "ref_date",
        F.to_json(body).alias("body"),
    )


# -- sending ------------------------------------------------------------------

DISPATCH_SCHEMA = T.StructType([
    T.StructField("message_key", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("sent", T.BooleanType()),
    T.StructField("response", T.StringType()),
])

def _send_partition(transport: Transport, max_attempts: int, delay: float, sleep) -> Callable:
    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            rows = [(key, *attempt(transport, key, body, max_attempts, delay, sleep))
                    for key, body in zip(batch["message_key"], batch["body"])]
            yield pd.DataFrame(rows, columns=DISPATCH_SCHEMA.names)
    return run


def dispatch(outbox: DataFrame, transport: Transport, max_attempts: int = 5, delay: float = 5.0,
             sleep=time.sleep, path: str | None = None, parallelism: int | None = None, slices: int = 1,
             go_on: Callable[[int], bool] = lambda done: True) -> DataFrame:
    """Send every outbox message; return the written result table.

    Each message gets up to ``max_attempts`` attempts ``delay`` seconds
    apart; a failure is a result row, never an abort, and other messages are
    unaffected. Messages are spread over the outbox's partitions, so sends
    run in parallel across executors. A retried task may send a message
    again (at-least-once), so the transport receives the message key to
    de-duplicate on. The results are written once and read back: acting
    twice on an unwritten result would send twice. ``parallelism`` spreads
    the outbox over that many tasks first, so one slow recipient holds up
    only the messages sharing its task. With ``slices``, the outbox is sent
    in so many parts whose results are written one after the other under
    ``path``; ``sent_keys_from_results`` reads there what a stopped run sent.
    ``go_on`` is asked before each slice but the first, with the number of
    slices done, and stops the run by returning False.
    """
    send = _send_partition(transport, max_attempts, delay, sleep)
    messages = outbox.select("message_key", "body")
    if parallelism:
        messages = messages.repartition(parallelism, "message_key")
    path = path or new_location(outbox.sparkSession, "tables", "dispatch_results")
    for i in range(slices):
        if i and not go_on(i):
            break
        part = messages.where(F.pmod(F.xxhash64("message_key"), F.lit(slices)) == i)
        write_version(part.mapInPandas(send, DISPATCH_SCHEMA), "dispatch_results", f"{path}/slice={i}")
    return _results(outbox.sparkSession, path)


def _results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DISPATCH_SCHEMA).parquet(path).select(*DISPATCH_SCHEMA.names)


def sent_keys_from_results(spark: SparkSession, path: str) -> DataFrame:
    """Keys of messages that a dispatch writing to ``path`` has sent, be it finished or stopped."""
    return _results(spark, path).where("sent").select("message_key").distinct()


def sent_keys_from_log(call_log: DataFrame) -> DataFrame:
    """Keys of messages the call log records as successfully sent.

    A successful ``broadcast_direct`` response echoes the recipient number,
    name and day, from which the message key is rebuilt.
    """
    sends = call_log.where((F.col("endpoint") == "broadcast_direct")
                           & (field_text(F.col("body"), "status") == "success"))
    return sends.select(message_key(*[json_text(F.col("body"), name) for name in ("to_number", "value_3", "value_1")])
                        .alias("message_key")).distinct()


def pending_messages(outbox: DataFrame, sent_keys: DataFrame) -> DataFrame:
    """Outbox messages without a recorded successful send."""
    return outbox.join(sent_keys.select(F.col("message_key").alias("_sent")),
                       outbox["message_key"] == F.col("_sent"), "left_anti")


def dispatch_resume(outbox: DataFrame, sent_keys: DataFrame, transport: Transport, **kwargs) -> DataFrame:
    """Restart a stopped dispatch: send only messages not yet sent successfully."""
    return dispatch(pending_messages(outbox, sent_keys), transport, **kwargs)


def deliver(outbox: DataFrame, transport: Transport, as_of: dt.date, record: str, log: str, slices: int = 16,
            go_on: Callable[[int], bool] = lambda done: True, **options) -> DataFrame:
    """Send what ``record`` does not hold as sent; return where every recorded message stands.

    ``record`` gets each message as it is finished, so a run that stops or
    crashes is resumed by calling this again, and only the rest is sent. The
    outbox is sent in so many ``slices``; ``go_on`` is asked before each but the
    first, with the number done, and stops the run by returning False. Results
    new to the delivery log are appended to ``log``. ``accepted`` counts a
    message's recorded successful sends over all runs. ``options`` go to
    ``send_recorded``.
    """
    spark = outbox.sparkSession
    outbox_left = pending_messages(outbox, read_record(spark, record).where("sent").select("message_key").distinct())
    # Written first: what is left must not change while its own record grows.
    outbox_left = write_version(outbox_left, "pending_messages")
    run = f"{record}/run={uuid.uuid4().hex}"
    for i in range(slices):
        if i and not go_on(i):
            break
        part = outbox_left.where(F.pmod(F.xxhash64("message_key"), F.lit(slices)) == i)
        send_recorded(write_version(part, "pending_messages"), transport, f"{run}/slice={i}", **options)
    results = read_record(spark, record).groupBy("message_key").agg(
        F.max(F.struct("sent", "attempts")).alias("_best"), F.sum(F.col("sent").cast("int")).cast("int").alias("accepted"))
    names = outbox.select(F.col("message_key").alias("_key"), F.col("to_name").alias("name"))
    rows = results.join(names, F.col("message_key") == F.col("_key")).select(
        "message_key", "name", F.lit(as_of.strftime("%d-%m-%Y")).alias("log_date"), F.col("_best.attempts").alias("attempts"),
        F.when(F.col("_best.sent"), "success").otherwise("failed").alias("status"), "accepted")
    entries = rows.select("message_key", "name", "log_date", "status")
    try:
        logged = spark.read.schema(entries.schema).parquet(log).select("message_key", "log_date", "status")
        entries = entries.join(logged, logged.columns, "left_anti").select(*entries.columns)
    except AnalysisException:  # no log yet
        pass
    entries.write.mode("append").parquet(log)
    return rows


def delivery_log(call_log: DataFrame) -> DataFrame:
    """Date, response status and recipient name of each message-send response."""
    sends = call_log.where(F.col("endpoint") == "broadcast_direct")
    return sends.select(
        "call_id", day_month_year(F.col("called_at")).alias("log_date"),
        field_text(F.col("body"), "status").alias("status"),
        field_text(F.col("body"), "value_1").alias("name"),
    )


def delivery_status_daily(call_log: DataFrame) -> DataFrame:
    """Message sends per day by response status: sent, succeeded, failed, queued, other.

    ``other`` counts responses with any other status or none readable
    (truncated or HTML bodies), which usually need a resend.
    """
    sends = call_log.where(F.col("endpoint") == "broadcast_direct").select(
        F.to_date("called_at").alias("call_day"), field_text(F.col("body"), "status").alias("_s"))
    s = F.col("_s")
    return sends.groupBy("call_day").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count(F.when(s == "success", 1)).alias("succeeded"),
        F.count(F.when(s == "failed", 1)).alias("failed"),
        F.count(F.when(s == "queued", 1)).alias("queued"),
        F.count(F.when(~s.isin("success", "failed", "queued") | s.isNull(), 1)).alias("other"),
    )


# -- jobs over a table root ---------------------------------------------------


def _history(spark, root):
    return tuple(load_many(spark, root, "member_history", "product_catalog"))


def member_reminders_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return member_reminders(*_history(spark, root), as_of=as_date(as_of))


def member_reminders_clean_phone_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return member_reminders(*_history(spark, root), as_of=as_date(as_of), clean_first=True)


def reminder_gate_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reminder_gate(load(spark, root, "member_history"), as_date(as_of))


def reminders_due_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return reminders_due_daily(load(spark, root, "member_history"))


def phone_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return phone_normalize(load(spark, root, "member_history"))


def reminder_payloads_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, template_id=DEFAULT_TEMPLATE_ID,
                          channel_id=DEFAULT_CHANNEL_ID, outbox_path: str | None = None) -> DataFrame:
    """Build the outbox for ``as_of`` and write it; the written outbox is returned."""
    payloads = reminder_payloads(member_reminders_job(spark, root, as_of), template_id, channel_id)
    return write_version(payloads, "reminder_outbox", outbox_path)


def reminder_export_delimited_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                  path: str | None = None) -> DataFrame:
    path = path or new_location(spark, "exports", "reminders")
    return export_delimited(member_reminders_job(spark, root, as_of),
                            ["name", "phone", "ref_date", "items", "refs"], path)


def delivery_status_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_status_daily(load(spark, root, "api_call_log"))


def delivery_log_job(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append this run's delivery rows to the delivery log table and return them."""
    rows = delivery_log(load(spark, root, "api_call_log"))
    path = log_path or new_location(spark, "logs", "delivery")
    rows.write.mode("append").parquet(path)
    return rows


# -- reference SQL (DuckDB) over the same tables, for the reporting date 2026-06-18 --

_TITLE_SQL = ("CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform("
              "regexp_extract_all({x}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'), "
              "lambda r: CASE WHEN regexp_matches(r, '^[\\p{{L}}\\p{{N}}]') "
              "THEN upper(left(r, 1)) || lower(substr(r, 2)) ELSE r END), '') END")


def _phone_sql(x: str, clean_first: bool) -> str:
    c = f"replace({x}, ' ', '')"
    src = c if clean_first else x
    return (f"CASE WHEN {c} LIKE '08%' THEN '628' || substr({src}, 3, 20) "
            f"WHEN {c} LIKE '+62%' THEN '62' || substr({src}, 4, 20) ELSE {c} END")


def _reminders_sql(clean_first: bool) -> str:
    return f"""
WITH d AS (
  SELECT DISTINCT h.ref, h.member_id, h.name, {_phone_sql("h.phone", clean_first)} AS phone,
         date_trunc('second', h.ref_time) AS ref_time, date_trunc('second', h.finish_date) AS finish_date,
         c.product_name
  FROM member_history h LEFT JOIN product_catalog c ON h.item_code = c.product_code
  WHERE length(h.phone) BETWEEN 10 AND 15
    AND h.finish_date >= TIMESTAMP '2026-06-21 00:00:00' AND h.finish_date < TIMESTAMP '2026-06-22 00:00:00'),
g AS (
  SELECT {_TITLE_SQL.format(x="name")} AS name, phone, strftime(ref_time, '%d-%m-%Y') AS ref_date,
         {_TITLE_SQL.format(x="product_name")} AS item, '''' || replace(ref, '''', '''''') || '''' AS qref
  FROM d)
SELECT name, phone, ref_date, string_agg(item, '; ' ORDER BY item) AS items,
       string_agg(qref, ',' ORDER BY qref) AS refs
FROM g GROUP BY name, phone, ref_date
"""


MEMBER_REMINDERS_SQL = _reminders_sql(False)
MEMBER_REMINDERS_CLEAN_PHONE_SQL = _reminders_sql(True)

REMINDER_GATE_SQL = """
SELECT DISTINCT CAST(3 AS INTEGER) AS remaining_days FROM member_history
WHERE finish_date >= TIMESTAMP '2026-06-21 00:00:00' AND finish_date < TIMESTAMP '2026-06-22 00:00:00'
"""

REMINDERS_DUE_DAILY_SQL = """
SELECT CAST(finish_date AS DATE) AS due_date, count(*) AS rows, count(DISTINCT member_id) AS members,
       count(DISTINCT CASE WHEN length(phone) BETWEEN 10 AND 15 THEN member_id END) AS valid_phone_members
FROM member_history WHERE finish_date IS NOT NULL GROUP BY 1
"""

PHONE_NORMALIZE_SQL = f"""
SELECT DISTINCT phone, {_phone_sql("phone", False)} AS normalized_phone,
       length(phone) BETWEEN 10 AND 15 AS valid_length
FROM member_history WHERE phone IS NOT NULL
"""

REMINDER_EXPORT_SQL = f"""
SELECT concat_ws('|', coalesce(name, ''), coalesce(phone, ''), coalesce(ref_date, ''), coalesce(items, ''),
                 coalesce(refs, '')) AS line
FROM ({MEMBER_REMINDERS_SQL}) r
"""

DELIVERY_LOG_SQL = """
SELECT call_id, strftime(called_at, '%d-%m-%Y') AS log_date,
       CASE WHEN body LIKE '%"status":"%' THEN regexp_extract(body, '"status":"([^"]*)', 1) END AS status,
       CASE WHEN body LIKE '%"value_1":"%' THEN regexp_extract(body, '"value_1":"([^"]*)', 1) END AS name
FROM api_call_log WHERE endpoint = 'broadcast_direct'
"""

DELIVERY_STATUS_DAILY_SQL = """
WITH s AS (
  SELECT CAST(called_at AS DATE) AS call_day,
         CASE WHEN body LIKE '%"status":"%' THEN regexp_extract(body, '"status":"([^"]*)', 1) END AS st
  FROM api_call_log WHERE endpoint = 'broadcast_direct')
SELECT call_day, count(*) AS sends, count(*) FILTER (WHERE st = 'success') AS succeeded,
       count(*) FILTER (WHERE st = 'failed') AS failed, count(*) FILTER (WHERE st = 'queued') AS queued,
       count(*) FILTER (WHERE st IS NULL OR st NOT IN ('success', 'failed', 'queued')) AS other
FROM s GROUP BY call_day
"""

REMINDER_PAYLOADS_SQL = f"""
SELECT concat_ws('|', coalesce(phone, ''), coalesce(ref_date, ''), coalesce(name, '')) AS message_key,
       phone AS to_number, name AS to_name, ref_date,
       CAST(json_object(
         'to_number', coalesce(phone, ''), 'to_name', coalesce(name, ''),
         'message_template_id', 'refill_reminder', 'channel_integration_id', 'whatsapp',
         'language', json_object('code', 'id'),
         'parameters', json_object('body', json_array(
             json_object('key', '1', 'value', 'value_1', 'value_text', coalesce(name, '')),
             json_object('key', '2', 'value', 'value_2', 'value_text', coalesce(items, '')),
             json_object('key', '3', 'value', 'value_3', 'value_text', coalesce(ref_date, ''))))) AS VARCHAR) AS body
FROM ({MEMBER_REMINDERS_SQL}) r
"""
