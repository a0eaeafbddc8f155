"""Inventory ledger jobs: repair running balances, report stock, audit the ledger.

The ledger ``stock_ledger`` holds one signed movement per transaction and
product with a stored running balance that may be stale. The balance of a
product at a row is the sum of its non-NULL movements dated at or before the
row; rows with equal times share one balance and undated rows come last as
one group. Running sums are computed with ``kedai.operators.running``, which
never sorts a whole product's history in one task.

Each ``*_job(spark, root, ...)`` function loads the tables from ``root`` and
runs the job; the other functions take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.functions.dates import as_date, month_start, ts_lit
from kedai.operators.latest import rows_at_latest
from kedai.operators.running import RUN_SUM, attach_running, running_totals
from kedai.sources import load, load_many, write_version
from kedai.sources.tables import SCHEMAS, check_files, table_path

LEDGER_COLUMNS = [
    "inventory_transaction_id", "product_code", "transaction_date", "entered_at",
    "qty_changes", "cost", "qty_balance", "value_balance",
]
BALANCE = "decimal(18,2)"
VALUE = "decimal(38,4)"
TOTAL = "decimal(28,2)"

# Default moment for the point-in-time balance report.
DEFAULT_BALANCE_MOMENT = dt.datetime(2026, 1, 1)


def _repair(rows: DataFrame, totals: DataFrame, assign) -> DataFrame:
    """Set balances of rows selected by ``assign`` from their running total."""
    joined = attach_running(rows, totals, "product_code", "transaction_date")
    qty = F.when(assign, F.col(RUN_SUM).cast(BALANCE)).otherwise(F.col("qty_balance"))
    value = F.when(assign, (F.col(RUN_SUM).cast(BALANCE) * F.col("cost")).cast(VALUE)).otherwise(
        F.col("value_balance"))
    return joined.select(
        *[c for c in LEDGER_COLUMNS if c not in ("qty_balance", "value_balance")],
        qty.alias("qty_balance"), value.alias("value_balance"),
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Running quantity per product at each distinct transaction time."""
    return running_totals(ledger, "product_code", "transaction_date", "qty_changes")


def stock_recalculate(ledger: DataFrame) -> DataFrame:
    """Repair every row's ``qty_balance`` and ``value_balance``.

    Rows with a non-NULL id and product get the running balance and that
    balance times their own cost; rows with a NULL id or product keep their
    stored balances (a NULL-id row still counts in its product's sums).
    There is no opening balance and negatives stay. Rows without a product go
    through the same join, which finds no total for them and deals them out by
    time, so the ledger isn't read again for these few. The result does not
    depend on input order, and repairing twice changes nothing.
    """
    assign = F.col("inventory_transaction_id").isNotNull() & F.col("product_code").isNotNull()
    return _repair(ledger, ledger_totals(ledger), assign)


def stock_recalculate_product(ledger: DataFrame, product: str) -> DataFrame:
    """Repair balances of one product only; every other row is kept as stored.

    Only that product's rows feed the sums; on it the result equals
    ``stock_recalculate``. The other rows are a filtered scan passed straight
    through, so repairing one product never shuffles the rest of the ledger.
    """
    is_chosen = F.col("product_code") == F.lit(product)
    chosen = ledger.where(is_chosen)
    others = ledger.where(~F.coalesce(is_chosen, F.lit(False)))
    assign = F.col("inventory_transaction_id").isNotNull()
    return _repair(chosen, ledger_totals(chosen), assign).unionByName(others)


def busiest_product(ledger: DataFrame) -> str | None:
    """The product with the most ledger rows (least code among ties)."""
    top = (
        ledger.where(F.col("product_code").isNotNull())
        .groupBy("product_code").count()
        .orderBy(F.desc("count"), F.asc("product_code"))
        .limit(1)
        .collect()
    )
    return top[0]["product_code"] if top else None


def stock_value_rows(ledger: DataFrame) -> DataFrame:
    """Stored stock and its value, ``qty_balance * cost``, for every row."""
    return ledger.select(
        "inventory_transaction_id", "product_code", "transaction_date",
        F.col("qty_balance").alias("stock"),
        (F.col("qty_balance") * F.col("cost")).cast(VALUE).alias("stock_value"),
    )


def _at_latest(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    latest = rows_at_latest(ledger, "product_code", "transaction_date", "last_update")
    names = catalog.select(F.col("product_code").alias("_pc"), "product_name")
    return latest.join(names, latest["product_code"] == names["_pc"], "inner").drop("_pc")


def stock_latest(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored stock and value at each catalogued product's latest transaction time.

    Ties on the latest time give several rows, repeated rows stay repeated,
    and products missing from the catalog produce nothing.
    """
    rows = _at_latest(ledger, catalog)
    return rows.select(
        "product_code", "product_name",
        F.col("qty_balance").alias("stock"),
        (F.col("qty_balance") * F.col("cost")).cast(VALUE).alias("value_stock"),
        "last_update",
    )


def current_stock(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Correct stock now: repaired balances read at each product's latest time.

    At the latest dated time the running balance is the sum of all the
    product's dated movements, so one partial aggregate per product gives it
    without a window. Rows with a NULL id keep their stored balance, as a
    repaired ledger does.
    """
    dated = ledger.where(F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull())
    per_product = dated.groupBy("product_code").agg(
        F.max("transaction_date").alias("_last"),
        F.sum("qty_changes").alias("_sum"),
    ).select(F.col("product_code").alias("_pk"), "_last", "_sum")
    rows = dated.join(
        per_product,
        (dated["product_code"] == per_product["_pk"]) & (dated["transaction_date"] == per_product["_last"]),
        "inner",
    )
    names = catalog.select(F.col("product_code").alias("_pc"), "product_name")
    rows = rows.join(names, rows["product_code"] == names["_pc"], "inner")
    stock = F.when(F.col("inventory_transaction_id").isNotNull(), F.col("_sum").cast(BALANCE)).otherwise(
        F.col("qty_balance"))
    return rows.select(
        "product_code", "product_name",
        stock.alias("stock"),
        (stock * F.col("cost")).cast(VALUE).alias("value_stock"),
        F.col("_last").alias("last_update"),
    )


def last_update_per_product(ledger: DataFrame) -> DataFrame:
    """Latest transaction time per product code; the NULL code is one group."""
    return ledger.groupBy("product_code").agg(F.max("transaction_date").alias("last_update"))


def stock_drift_report(ledger: DataFrame) -> DataFrame:
    """Rows whose stored quantity balance differs from the repaired one.

    Only rows with a non-NULL id and product are checked; NULL differs from
    any number and equals NULL.
    """
    keyed = ledger.where(F.col("inventory_transaction_id").isNotNull() & F.col("product_code").isNotNull())
    joined = attach_running(keyed, ledger_totals(ledger), "product_code", "transaction_date")
    running = F.col(RUN_SUM).cast(BALANCE)
    return joined.where(~F.col("qty_balance").eqNullSafe(running)).select(
        "inventory_transaction_id", "product_code", "transaction_date",
        F.col("qty_balance").alias("stored_qty_balance"),
        running.alias("qty_balance"),
        (F.col("qty_balance") - running).cast("decimal(19,2)").alias("difference"),
    )


def stock_balance_as_of(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Quantity on hand per product from all movements dated up to ``as_of``."""
    rows = ledger.where(F.col("product_code").isNotNull() & (F.col("transaction_date") <= ts_lit(as_of)))
    return rows.groupBy("product_code").agg(
        F.sum("qty_changes").cast(TOTAL).alias("qty_on_hand"),
        F.count(F.lit(1)).alias("movements"),
        F.max("transaction_date").alias("last_movement"),
    )


def stock_daily_balance(ledger: DataFrame) -> DataFrame:
    """Closing quantity of every product at the end of each day it moved."""
    days = ledger.where(F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "product_code", F.to_date("transaction_date").alias("day"), "qty_changes")
    totals = running_totals(days, "product_code", "day", "qty_changes", bucket=F.trunc("day", "month"))
    return totals.select(
        "product_code", "day",
        F.when(F.col("step_count") > 0, F.col("step_sum")).cast(TOTAL).alias("day_change"),
        F.col(RUN_SUM).cast(TOTAL).alias("closing_qty"),
    )


def stock_negative_products(ledger: DataFrame) -> DataFrame:
    """Products whose repaired balance drops below zero: lowest balance and when first negative."""
    totals = ledger_totals(ledger)
    negative = F.col(RUN_SUM) < 0
    return (
        totals.groupBy("product_code")
        .agg(
            F.min(RUN_SUM).alias("min_balance"),
            F.min(F.when(negative, F.col("transaction_date"))).alias("first_negative_at"),
            F.max(negative.cast("int")).alias("_neg"),
        )
        .where(F.col("_neg") == 1)
        .select("product_code", F.col("min_balance").cast(TOTAL).alias("min_balance"), "first_negative_at")
    )


def ledger_duplicate_report(ledger: DataFrame) -> DataFrame:
    """Keys ``(transaction id, product)`` posted more than once.

    ``exact_repeat`` tells copies of one row from conflicting postings.
    Identical rows are collapsed first (a partial aggregate), so a key with
    millions of copies costs one row per task in the shuffle.
    """
    distinct_rows = ledger.groupBy(*LEDGER_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("qty_changes").alias("_q"))
    return (
        distinct_rows.groupBy("inventory_transaction_id", "product_code")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("_q").cast(TOTAL).alias("total_qty_changes"),
        )
        .where(F.col("rows") > 1)
        .select("inventory_transaction_id", "product_code", "rows", "distinct_rows",
                (F.col("distinct_rows") == 1).alias("exact_repeat"), "total_qty_changes")
    )


def product_movement_counts_approx(ledger: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct transactions per product and month (HyperLogLog++).

    A relative standard deviation of 2% puts 5% at 2.5 deviations, so about
    99% of groups land within 5% of the exact count, while each group's
    sketch stays a few kilobytes in the aggregation buffer.
    """
    rows = ledger.where(F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull())
    return rows.groupBy("product_code", month_start(F.col("transaction_date")).alias("month")).agg(
        F.approx_count_distinct("inventory_transaction_id", rsd).alias("approx_transactions"),
        F.count(F.lit(1)).alias("rows"),
    )


def ledger_monthly_movements(ledger: DataFrame) -> DataFrame:
    """Monthly receipts, issues and net movement per product."""
    rows = ledger.where(
        F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull()
        & F.col("qty_changes").isNotNull())
    q = F.col("qty_changes")
    agg = rows.groupBy("product_code", month_start(F.col("transaction_date")).alias("month")).agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast(TOTAL).alias("receipts"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast(TOTAL).alias("issues"),
        F.count(F.lit(1)).alias("movements"),
    )
    return agg.select("product_code", "month", "receipts", "issues",
                      (F.col("receipts") - F.col("issues")).cast("decimal(29,2)").alias("net"), "movements")


def ledger_unknown_products(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ledger product codes missing from the catalog, which stock reports drop."""
    codes = catalog.select(F.col("product_code").alias("_pc"))
    products = ledger.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum("qty_changes").cast(TOTAL).alias("qty_sum"),
    )
    return products.join(codes, products["product_code"] == codes["_pc"], "left_anti")


def keyed_update(target: DataFrame, updates: DataFrame, keys: list[str], assignments: dict[str, str]) -> DataFrame:
    """``UPDATE target SET col = updates.src ... WHERE keys match``.

    ``assignments`` maps a target column to an ``updates`` column. Matched
    rows take the new value even when it is NULL; NULL keys never match;
    all other rows pass unchanged. A key that ``updates`` holds twice raises an
    error, as it would repeat rows.
    """
    if updates.dropna(subset=keys).groupBy(*keys).count().where("count > 1").take(1):
        raise ValueError(f"the updates hold a key of {keys} more than once")
    u = updates.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                       *[F.col(src).alias(f"_v_{dst}") for dst, src in assignments.items()],
                       F.lit(True).alias("_matched"))
    cond = None
    for k in keys:
        c = target[k] == u[f"_k_{k}"]
        cond = c if cond is None else cond & c
    joined = target.join(u, cond, "left")
    out = [
        F.when(F.col("_matched").isNotNull(), F.col(f"_v_{c}")).otherwise(F.col(c)).cast(
            target.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def stock_valuation_monthly(ledger: DataFrame) -> DataFrame:
    """Month-end closing quantity and value of every product, for each month it moved.

    ``closing_qty`` is the running balance after the month's last movement.
    ``closing_value`` prices it at the unit cost of the latest dated movement
    with a cost up to that month end (the highest cost among movements at
    that same time), carried forward from earlier months when the month has
    none. Both the month totals and the carried cost are windows over one
    row per product and month, never over the product's raw rows.
    """
    rows = ledger.where(F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull())
    months = rows.select(
        "product_code", month_start(F.col("transaction_date")).alias("month"), "qty_changes",
        F.when(F.col("cost").isNotNull(), F.struct("transaction_date", "cost")).alias("_priced"))
    per_month = months.groupBy("product_code", "month").agg(
        F.sum("qty_changes").alias("_change"), F.count("qty_changes").alias("_n"), F.max("_priced").alias("_last"))
    upto = Window.partitionBy("product_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total_n = F.sum("_n").over(upto)
    closing = F.when(total_n > 0, F.sum("_change").over(upto)).cast(TOTAL)
    cost = F.max("_last").over(upto)["cost"]
    return per_month.select(
        "product_code", "month",
        F.when(F.col("_n") > 0, F.col("_change")).cast(TOTAL).alias("month_change"),
        closing.alias("closing_qty"),
        cost.alias("unit_cost"),
        (closing * cost).cast(VALUE).alias("closing_value"),
    )


def dead_stock_report(ledger: DataFrame, catalog: DataFrame, as_of: dt.date, idle_days: int = 90) -> DataFrame:
    """Catalogued products with stock on hand but no issue in the last ``idle_days`` days.

    Stock on hand is the sum of all movements dated up to the end of
    ``as_of``; the last issue is the latest negative one among them. Products never issued count as
    idle. Slow movers tie up cash and, for medicines, run into expiry.
    """
    end = dt.datetime(as_of.year, as_of.month, as_of.day) + dt.timedelta(days=1)
    dated = ledger.where(F.col("product_code").isNotNull() & (F.col("transaction_date") < ts_lit(end)))
    issue = F.when(F.col("qty_changes") < 0, F.col("transaction_date"))
    per_product = dated.groupBy("product_code").agg(
        F.sum("qty_changes").cast(TOTAL).alias("qty_on_hand"), F.max(issue).alias("last_issue_at"))
    names = catalog.select(F.col("product_code").alias("_pc"), "product_name")
    rows = per_product.join(names, per_product["product_code"] == names["_pc"], "inner")
    idle = F.datediff(F.lit(as_of), F.to_date("last_issue_at"))
    return rows.where((F.col("qty_on_hand") > 0) & (F.col("last_issue_at").isNull() | (idle > idle_days))).select(
        "product_code", "product_name", "qty_on_hand", "last_issue_at", idle.alias("days_since_issue"))


# -- jobs over a table root ---------------------------------------------------


def ledger_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the ledger under its declared schema, failing on missing or mistyped columns in any file."""
    check_files(spark, table_path(root, "stock_ledger"), SCHEMAS["stock_ledger"])
    return load(spark, root, "stock_ledger")


def stock_recalculate_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair the whole ledger and write it as a new table version."""
    return write_version(stock_recalculate(load(spark, root, "stock_ledger")), "stock_ledger_repaired")


def stock_recalculate_product_job(spark: SparkSession, root: str, product: str | None = None) -> DataFrame:
    """Repair one product (by default the busiest) and write a new ledger version."""
    ledger = load(spark, root, "stock_ledger")
    product = product if product is not None else busiest_product(ledger)
    return write_version(stock_recalculate_product(ledger, product), "stock_ledger_repaired_product")


def stock_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_latest(*load_many(spark, root, "stock_ledger", "product_catalog"))


def current_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return current_stock(*load_many(spark, root, "stock_ledger", "product_catalog"))


def stock_value_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_value_rows(load(spark, root, "stock_ledger"))


def last_update_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    return last_update_per_product(load(spark, root, "stock_ledger"))


def stock_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_drift_report(load(spark, root, "stock_ledger"))


def stock_balance_as_of_job(spark: SparkSession, root: str,
                            as_of: dt.datetime | str = DEFAULT_BALANCE_MOMENT) -> DataFrame:
    """``as_of`` may be text: ``YYYY-MM-DD`` (its first moment), also with a time."""
    as_of = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return stock_balance_as_of(load(spark, root, "stock_ledger"), as_of)


def stock_daily_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_daily_balance(load(spark, root, "stock_ledger"))


def stock_negative_products_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_negative_products(load(spark, root, "stock_ledger"))


def ledger_duplicate_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_duplicate_report(load(spark, root, "stock_ledger"))


def product_movement_counts_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return product_movement_counts_approx(load(spark, root, "stock_ledger"))


def ledger_monthly_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_monthly_movements(load(spark, root, "stock_ledger"))


def stock_valuation_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_valuation_monthly(load(spark, root, "stock_ledger"))


def dead_stock_report_job(spark: SparkSession, root: str, as_of=dt.date(2026, 6, 15),
                          idle_days: int = 90) -> DataFrame:
    return dead_stock_report(*load_many(spark, root, "stock_ledger", "product_catalog"), as_date(as_of),
                             idle_days)


def ledger_unknown_products_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_unknown_products(*load_many(spark, root, "stock_ledger", "product_catalog"))


# -- reference SQL (DuckDB) over the same tables -------------------------------

_RUNNING_SQL = """
  SELECT *, SUM(qty_changes) OVER (
      PARTITION BY product_code ORDER BY transaction_date ASC NULLS LAST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_qty
  FROM stock_ledger
"""

REPAIRED_LEDGER_SQL = f"""
WITH r AS ({_RUNNING_SQL}),
k AS (SELECT *, inventory_transaction_id IS NOT NULL AND product_code IS NOT NULL AS keyed FROM r)
SELECT inventory_transaction_id, product_code, transaction_date, entered_at, qty_changes, cost,
  CASE WHEN keyed THEN CAST(run_qty AS DECIMAL(18,2)) ELSE qty_balance END AS qty_balance,
  CASE WHEN keyed THEN CAST(CAST(run_qty AS DECIMAL(18,2)) * cost AS DECIMAL(38,4))
       ELSE value_balance END AS value_balance
FROM k
"""

BUSIEST_PRODUCT_REPAIR_SQL = """
WITH p AS (
  SELECT product_code FROM stock_ledger WHERE product_code IS NOT NULL
  GROUP BY product_code ORDER BY count(*) DESC, product_code LIMIT 1),
r AS (
  SELECT l.*, SUM(qty_changes) OVER (ORDER BY transaction_date ASC NULLS LAST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_qty
  FROM stock_ledger l WHERE product_code = (SELECT product_code FROM p)),
keyed AS (SELECT * FROM r WHERE inventory_transaction_id IS NOT NULL)
SELECT inventory_transaction_id, product_code, transaction_date, entered_at, qty_changes, cost,
  CAST(run_qty AS DECIMAL(18,2)) AS qty_balance,
  CAST(CAST(run_qty AS DECIMAL(18,2)) * cost AS DECIMAL(38,4)) AS value_balance
FROM keyed
UNION ALL
SELECT * FROM stock_ledger
WHERE product_code IS DISTINCT FROM (SELECT product_code FROM p) OR inventory_transaction_id IS NULL
"""

STOCK_VALUE_ROWS_SQL = """
SELECT inventory_transaction_id, product_code, transaction_date, qty_balance AS stock,
       CAST(qty_balance * cost AS DECIMAL(38,4)) AS stock_value
FROM stock_ledger
"""

LAST_UPDATE_PER_PRODUCT_SQL = """
SELECT product_code, max(transaction_date) AS last_update FROM stock_ledger GROUP BY product_code
"""

STOCK_DRIFT_SQL = f"""
WITH r AS ({_RUNNING_SQL})
SELECT inventory_transaction_id, product_code, transaction_date,
       qty_balance AS stored_qty_balance, CAST(run_qty AS DECIMAL(18,2)) AS qty_balance,
       CAST(qty_balance - CAST(run_qty AS DECIMAL(18,2)) AS DECIMAL(19,2)) AS difference
FROM r
WHERE inventory_transaction_id IS NOT NULL AND product_code IS NOT NULL
  AND qty_balance IS DISTINCT FROM CAST(run_qty AS DECIMAL(18,2))
"""

BALANCE_AS_OF_SQL = """
SELECT product_code, CAST(sum(qty_changes) AS DECIMAL(28,2)) AS qty_on_hand,
       count(*) AS movements, max(transaction_date) AS last_movement
FROM stock_ledger
WHERE product_code IS NOT NULL AND transaction_date <= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY product_code
"""

DAILY_BALANCE_SQL = """
WITH d AS (
  SELECT product_code, CAST(transaction_date AS DATE) AS day, sum(qty_changes) AS day_change
  FROM stock_ledger WHERE product_code IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY 1, 2)
SELECT product_code, day, CAST(day_change AS DECIMAL(28,2)) AS day_change,
  CAST(sum(day_change) OVER (PARTITION BY product_code ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS closing_qty
FROM d
"""

NEGATIVE_PRODUCTS_SQL = f"""
WITH r AS ({_RUNNING_SQL})
SELECT product_code, CAST(min(run_qty) AS DECIMAL(28,2)) AS min_balance,
       min(CASE WHEN run_qty < 0 THEN transaction_date END) AS first_negative_at
FROM r WHERE product_code IS NOT NULL
GROUP BY product_code HAVING bool_or(run_qty < 0)
"""

DUPLICATE_KEYS_SQL = """
SELECT inventory_transaction_id, product_code, sum(n) AS rows, count(*) AS distinct_rows,
       count(*) = 1 AS exact_repeat, CAST(sum(q) AS DECIMAL(28,2)) AS total_qty_changes
FROM (SELECT inventory_transaction_id, product_code, transaction_date, entered_at, qty_changes, cost,
             qty_balance, value_balance, count(*) AS n, sum(qty_changes) AS q
      FROM stock_ledger GROUP BY ALL) d
GROUP BY inventory_transaction_id, product_code HAVING sum(n) > 1
"""

MONTHLY_MOVEMENTS_SQL = """
SELECT product_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(coalesce(sum(CASE WHEN qty_changes > 0 THEN qty_changes END), 0) AS DECIMAL(28,2)) AS receipts,
  CAST(coalesce(sum(CASE WHEN qty_changes < 0 THEN -qty_changes END), 0) AS DECIMAL(28,2)) AS issues,
  CAST(coalesce(sum(CASE WHEN qty_changes > 0 THEN qty_changes END), 0)
     - coalesce(sum(CASE WHEN qty_changes < 0 THEN -qty_changes END), 0) AS DECIMAL(29,2)) AS net,
  count(*) AS movements
FROM stock_ledger
WHERE product_code IS NOT NULL AND transaction_date IS NOT NULL AND qty_changes IS NOT NULL
GROUP BY 1, 2
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT product_code, count(*) AS rows, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, CAST(sum(qty_changes) AS DECIMAL(28,2)) AS qty_sum
FROM stock_ledger l
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_code = l.product_code)
GROUP BY product_code
"""

LEDGER_AS_LOADED_SQL = """
SELECT inventory_transaction_id, product_code, transaction_date, entered_at, qty_changes, cost,
       qty_balance, value_balance
FROM stock_ledger
"""

DEAD_STOCK_SQL = """
WITH p AS (
  SELECT product_code, CAST(sum(qty_changes) AS DECIMAL(28,2)) AS qty_on_hand,
         max(CASE WHEN qty_changes < 0 THEN transaction_date END) AS last_issue_at
  FROM stock_ledger WHERE product_code IS NOT NULL AND transaction_date < TIMESTAMP '2026-06-16 00:00:00'
  GROUP BY product_code)
SELECT p.product_code, c.product_name, p.qty_on_hand, p.last_issue_at,
       CAST(DATE '2026-06-15' - CAST(p.last_issue_at AS DATE) AS INTEGER) AS days_since_issue
FROM p JOIN product_catalog c ON p.product_code = c.product_code
WHERE p.qty_on_hand > 0
  AND (p.last_issue_at IS NULL OR DATE '2026-06-15' - CAST(p.last_issue_at AS DATE) > 90)
"""

STOCK_VALUATION_MONTHLY_SQL = """
WITH m AS (
  SELECT product_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         sum(qty_changes) AS change, count(qty_changes) AS n,
         max(CASE WHEN cost IS NOT NULL THEN {'t': transaction_date, 'c': cost} END) AS last_priced
  FROM stock_ledger WHERE product_code IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY 1, 2),
w AS (
  SELECT product_code, month, change, n,
         sum(change) OVER (PARTITION BY product_code ORDER BY month) AS run_change,
         sum(n) OVER (PARTITION BY product_code ORDER BY month) AS run_n,
         max(last_priced) OVER (PARTITION BY product_code ORDER BY month) AS priced
  FROM m)
SELECT product_code, month,
       CAST(CASE WHEN n > 0 THEN change END AS DECIMAL(28,2)) AS month_change,
       CAST(CASE WHEN run_n > 0 THEN run_change END AS DECIMAL(28,2)) AS closing_qty,
       priced.c AS unit_cost,
       CAST(CAST(CASE WHEN run_n > 0 THEN run_change END AS DECIMAL(28,2)) * priced.c AS DECIMAL(38,4))
         AS closing_value
FROM w
"""
