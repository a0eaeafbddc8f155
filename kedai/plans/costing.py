"""Cost control: what issued goods cost, what was overpaid, what was never booked.

The three reports compare money across the ledger and the purchase invoices.
Each reduces its large tables to small groups (product and month, or vendor
and month) by partial aggregation before anything is compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.functions.dates import as_date, month_start
from kedai.operators.as_of import as_of_join
from kedai.operators.recode import least_new_code, remap
from kedai.operators.running import RUN_SUM, running_totals
from kedai.plans.purchasing import (
    DEFAULT_AS_OF, NET_COST_LINES_SQL, UNRETURNED_LINES_SQL, join_headers, purchase_lines_unreturned,
    purchases_since_last_year, with_net_cost,
)
from kedai.sources import load, load_many

QUANTITY = "decimal(28,2)"
VALUE = "decimal(38,4)"

# Ledger ids of goods receipts from purchases start with this.
RECEIPT_PREFIX = "PO-"


def issue_cost_fifo(ledger: DataFrame) -> DataFrame:
    """Cost of the goods issued per product and month, first in first out.

    Receipts, in order of date and then cost, and issues, in order of date,
    are laid along the same line of units; a month's issues cost what the
    receipts beside them cost, even receipts dated later. ``uncosted_qty`` is
    what meets no receipt or one without a cost. There is no opening stock.

    Only month ends matter on the issue side, so a product has one span of
    units per month. Receipt positions come from the skew-safe running totals,
    and each receipt is cut at the few month spans it touches.
    """
    q = F.col("qty_changes")
    rows = ledger.where(F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull() & q.isNotNull())
    issued = rows.where(q < 0).groupBy("product_code", month_start(F.col("transaction_date")).alias("month")).agg(
        F.sum(-q).cast(QUANTITY).alias("issued_qty"))
    upto = Window.partitionBy("product_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spans = issued.withColumn("_to", F.sum("issued_qty").over(upto).cast(QUANTITY))
    per_product = spans.groupBy(F.col("product_code").alias("_pc")).agg(F.collect_list(F.struct(
        "month", (F.col("_to") - F.col("issued_qty")).cast(QUANTITY).alias("from"), F.col("_to").alias("to"),
    )).alias("_months"))

    layer = F.struct("transaction_date", F.col("cost").isNull().alias("no_cost"), "cost")
    receipts = rows.where(q > 0).select("product_code", layer.alias("_layer"), "qty_changes")
    layers = running_totals(receipts, "product_code", "_layer", "qty_changes",
                            bucket=F.to_date("_layer.transaction_date")).select(
        "product_code", F.col("_layer.cost").alias("cost"), F.col(RUN_SUM).cast(QUANTITY).alias("_end"),
        (F.col(RUN_SUM) - F.col("step_sum")).cast(QUANTITY).alias("_start"))
    touched = F.filter("_months", lambda m: (m["to"] > F.col("_start")) & (m["from"] < F.col("_end")))
    parts = (layers.where(F.col("cost").isNotNull())
             .join(per_product, F.col("product_code") == F.col("_pc"))
             .select("product_code", "cost", "_start", "_end", F.explode(touched).alias("_m")))
    met = (F.least("_end", "_m.to") - F.greatest("_start", "_m.from")).cast("decimal(20,2)")
    costed = parts.groupBy(F.col("product_code").alias("_pc"), F.col("_m.month").alias("_month")).agg(
        F.sum(met).cast(QUANTITY).alias("_costed"), F.sum(met * F.col("cost")).cast(VALUE).alias("_cost"))
    out = issued.join(costed, (F.col("product_code") == F.col("_pc")) & (F.col("month") == F.col("_month")), "left")
    return out.select(
        "product_code", "month", "issued_qty",
        (F.col("issued_qty") - F.coalesce("_costed", F.lit(0))).cast(QUANTITY).alias("uncosted_qty"),
        F.coalesce("_cost", F.lit(0)).cast(VALUE).alias("issue_cost"))


def purchase_posting_check(headers: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Invoiced purchases against goods receipts in the ledger, per product and month.

    An invoiced line is worth quantity times price less the line's discount,
    a receipt its quantity times cost. Products or months on one side only
    keep their row, so purchases never booked into stock show up.
    """
    dated = headers.select("purchase_invoice_id", "purchase_invoice_date")
    invoiced = join_headers(lines, dated).select(
        "product_code", F.col("purchase_invoice_date").alias("_at"), F.lit(1).alias("_line"), F.lit(0).alias("_receipt"),
        (F.col("qty") * F.col("price") - F.col("discount_per_unit")).cast(VALUE).alias("_invoiced"),
        F.lit(None).cast(VALUE).alias("_received"))
    received = ledger.where(F.col("inventory_transaction_id").startswith(RECEIPT_PREFIX)).select(
        "product_code", F.col("transaction_date").alias("_at"), F.lit(0).alias("_line"), F.lit(1).alias("_receipt"),
        F.lit(None).cast(VALUE).alias("_invoiced"), (F.col("qty_changes") * F.col("cost")).cast(VALUE).alias("_received"))
    both = invoiced.unionByName(received).where(F.col("product_code").isNotNull() & F.col("_at").isNotNull())
    return both.groupBy("product_code", month_start(F.col("_at")).alias("month")).agg(
        F.sum("_line").alias("invoice_lines"), F.sum("_receipt").alias("receipt_rows"),
        F.coalesce(F.sum("_invoiced"), F.lit(0)).cast(VALUE).alias("invoiced_value"),
        F.coalesce(F.sum("_received"), F.lit(0)).cast(VALUE).alias("received_value"),
    ).withColumn("difference", (F.col("invoiced_value") - F.col("received_value")).cast(VALUE))


def purchase_overspend(headers: DataFrame, lines: DataFrame, return_lines: DataFrame, catalog: DataFrame,
                       code_map: DataFrame, directory: DataFrame, as_of: dt.date) -> DataFrame:
    """What each branch paid each vendor per month above its own lowest price for the same product.

    Counts unreturned lines with a price, invoiced since 1 January of last
    year. The lowest price is that of all lines of the branch, product and
    invoice month. Outlets without a branch form one.

    Spend and price-weighted spend are summed per vendor first, so the lowest
    price is a window over one row per vendor, however many lines there are.
    """
    recent = purchases_since_last_year(headers, as_of).select(
        "purchase_invoice_id", "purchase_invoice_date", "outlet_id", "vendor_name")
    branches = directory.select(F.col("outlet_code").alias("_code"), "branch_name")
    placed = remap(recent, least_new_code(code_map), "outlet_id").join(
        branches, F.col("outlet_id") == F.col("_code"), "left").drop("_code")
    kept = purchase_lines_unreturned(
        lines.where((F.col("qty") > 0) & F.col("product_code").isNotNull()), return_lines)
    priced = with_net_cost(join_headers(kept, placed), catalog).where((F.col("hna") > 0) & (F.col("conversion_hpp") > 0))
    price, spend = F.col("conversion_hpp"), F.col("qty") * F.col("hpp")
    groups = ["branch_name", "product_code", "month"]
    per_vendor = priced.withColumn("month", month_start(F.col("purchase_invoice_date"))).groupBy(
        *groups, "vendor_name").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(spend).cast(VALUE).alias("_spend"),
        F.sum(spend.cast("double") / price.cast("double")).alias("_units"),
        F.min(price).alias("_least"), F.max(price).alias("_most"))
    best = F.min("_least").over(Window.partitionBy(*groups))
    over = F.greatest(F.lit(0.0), F.col("_spend").cast("double") - F.col("_best").cast("double") * F.col("_units"))
    return per_vendor.withColumn("_best", best).groupBy("branch_name", "vendor_name", "month").agg(
        F.sum("_lines").alias("lines"), F.sum("_spend").cast(VALUE).alias("spend"),
        F.sum(F.when(F.col("_most") == F.col("_best"), 0.0).otherwise(over)).alias("overspend"))


# -- jobs over a table root ---------------------------------------------------


def issue_purchase_price(ledger: DataFrame, headers: DataFrame, lines: DataFrame, return_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every stock issue with the net cost of its product's latest unreturned purchase at that time.

    Repeated issues stay; a purchase later on the same day is too late. Without an
    earlier purchase, product or date the last three columns are NULL.
    """
    issues = ledger.where("qty_changes < 0").select("inventory_transaction_id", "product_code", "transaction_date", "qty_changes", "cost")
    bought = join_headers(with_net_cost(purchase_lines_unreturned(lines.where("qty > 0"), return_lines), catalog), headers)
    purchases = bought.where("conversion_hpp is not null").select(
        "product_code", "purchase_invoice_date", "purchase_invoice_id", "purchase_invoice_detail_id", "conversion_hpp")
    order = ["purchase_invoice_id", "purchase_invoice_detail_id"]
    found = as_of_join(issues, purchases, "product_code", "transaction_date", "purchase_invoice_date", order, "purchase")
    return found.select(*issues.columns, "purchase.purchase_invoice_detail_id", F.col("purchase.purchase_invoice_date").alias("purchased_at"),
                        F.col("purchase.conversion_hpp").alias("purchase_cost"))


def issue_purchase_price_job(spark: SparkSession, root: str) -> DataFrame:
    return issue_purchase_price(*load_many(
        spark, root, "stock_ledger", "purchase_headers", "purchase_details", "purchase_return_lines", "product_catalog"))


def issue_cost_fifo_job(spark: SparkSession, root: str) -> DataFrame:
    return issue_cost_fifo(load(spark, root, "stock_ledger"))


def purchase_posting_check_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_posting_check(*load_many(spark, root, "purchase_headers", "purchase_details", "stock_ledger"))


def purchase_overspend_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return purchase_overspend(*load_many(
        spark, root, "purchase_headers", "purchase_details", "purchase_return_lines", "product_catalog",
        "outlet_recode", "outlet_directory"), as_of=as_date(as_of))


# -- reference SQL (DuckDB) over the same tables -------------------------------

ISSUE_COST_FIFO_SQL = """
WITH l AS (SELECT * FROM stock_ledger
           WHERE product_code IS NOT NULL AND transaction_date IS NOT NULL AND qty_changes IS NOT NULL),
r AS (SELECT product_code, cost, qty_changes AS q,
             sum(qty_changes) OVER (PARTITION BY product_code ORDER BY transaction_date, cost NULLS LAST, rowid
                                    ROWS UNBOUNDED PRECEDING) AS b
      FROM (SELECT *, row_number() OVER () AS rowid FROM l) WHERE qty_changes > 0),
i AS (SELECT product_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(-qty_changes) AS q
      FROM l WHERE qty_changes < 0 GROUP BY 1, 2),
s AS (SELECT *, sum(q) OVER (PARTITION BY product_code ORDER BY month) AS b FROM i),
c AS (SELECT s.product_code, s.month, sum(least(r.b, s.b) - greatest(r.b - r.q, s.b - s.q)) AS q,
             sum(CAST(least(r.b, s.b) - greatest(r.b - r.q, s.b - s.q) AS DECIMAL(18,2)) * r.cost) AS v
      FROM s JOIN r ON r.product_code = s.product_code AND r.b > s.b - s.q AND r.b - r.q < s.b
      WHERE r.cost IS NOT NULL GROUP BY 1, 2)
SELECT s.product_code, s.month, CAST(s.q AS DECIMAL(28,2)) AS issued_qty,
       CAST(s.q - coalesce(c.q, 0) AS DECIMAL(28,2)) AS uncosted_qty, CAST(coalesce(c.v, 0) AS DECIMAL(38,4)) AS issue_cost
FROM s LEFT JOIN c ON s.product_code = c.product_code AND s.month = c.month
"""

PURCHASE_POSTING_CHECK_SQL = """
WITH i AS (SELECT d.product_code, CAST(date_trunc('month', h.purchase_invoice_date) AS DATE) AS month, count(*) AS n,
                  coalesce(sum(d.qty * d.price - d.discount_per_unit), 0) AS v
           FROM purchase_details d JOIN purchase_headers h USING (purchase_invoice_id)
           WHERE d.product_code IS NOT NULL AND h.purchase_invoice_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT product_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n,
             coalesce(sum(qty_changes * cost), 0) AS v
      FROM stock_ledger WHERE inventory_transaction_id LIKE 'PO-%' AND product_code IS NOT NULL
        AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT product_code, month, coalesce(i.n, 0) AS invoice_lines, coalesce(r.n, 0) AS receipt_rows,
       CAST(coalesce(i.v, 0) AS DECIMAL(38,4)) AS invoiced_value, CAST(coalesce(r.v, 0) AS DECIMAL(38,4)) AS received_value,
       CAST(coalesce(i.v, 0) - coalesce(r.v, 0) AS DECIMAL(38,4)) AS difference
FROM i FULL JOIN r USING (product_code, month)
"""

PURCHASE_OVERSPEND_SQL = f"""
WITH n AS (SELECT DISTINCT * FROM ({NET_COST_LINES_SQL}) x WHERE hna > 0 AND conversion_hpp > 0),
c AS (SELECT old_outlet_code, min(new_outlet_code) AS code FROM outlet_recode GROUP BY 1),
l AS (SELECT o.branch_name, d.product_code, CAST(date_trunc('month', h.purchase_invoice_date) AS DATE) AS month,
             h.vendor_name, d.qty * n.hpp AS spend, CAST(n.conversion_hpp AS DOUBLE) AS price
      FROM ({UNRETURNED_LINES_SQL}) d
      JOIN n ON d.purchase_invoice_detail_id = n.purchase_invoice_detail_id
      JOIN purchase_headers h ON h.purchase_invoice_id = d.purchase_invoice_id
      LEFT JOIN c ON c.old_outlet_code = h.outlet_id
      LEFT JOIN outlet_directory o ON o.outlet_code = coalesce(c.code, h.outlet_id)
      WHERE d.qty > 0 AND d.product_code IS NOT NULL AND h.purchase_invoice_date >= DATE '2025-01-01'),
b AS (SELECT *, min(price) OVER (PARTITION BY branch_name, product_code, month) AS best FROM l)
SELECT branch_name, vendor_name, month, count(*) AS lines, CAST(sum(spend) AS DECIMAL(38,4)) AS spend,
       sum(CAST(spend AS DOUBLE) * (1 - best / price)) AS overspend
FROM b GROUP BY 1, 2, 3
"""

ISSUE_PURCHASE_PRICE_SQL = f"""
WITH n AS ({NET_COST_LINES_SQL}), u AS ({UNRETURNED_LINES_SQL}),
p AS (
  SELECT n.product_code, h.purchase_invoice_date AS purchased_at,
         max(struct_pack(i := h.purchase_invoice_id, d := n.purchase_invoice_detail_id, c := n.conversion_hpp)) AS best
  FROM n JOIN (SELECT DISTINCT purchase_invoice_detail_id, purchase_invoice_id FROM u) u USING (purchase_invoice_detail_id)
  JOIN purchase_headers h ON h.purchase_invoice_id = u.purchase_invoice_id
  WHERE n.conversion_hpp IS NOT NULL AND n.product_code IS NOT NULL AND h.purchase_invoice_date IS NOT NULL GROUP BY ALL)
SELECT l.inventory_transaction_id, l.product_code, l.transaction_date, l.qty_changes, l.cost,
       p.best.d AS purchase_invoice_detail_id, p.purchased_at, p.best.c AS purchase_cost
FROM (SELECT * FROM stock_ledger WHERE qty_changes < 0) l
ASOF LEFT JOIN p ON l.product_code = p.product_code AND l.transaction_date >= p.purchased_at
"""
