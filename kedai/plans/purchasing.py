"""Purchasing jobs: net purchase cost per line and vendor ranking per branch.

The vendor ranking takes every outlet's latest unreturned purchase of each
product since 1 January of last year, computes its net unit cost in the
product's purchase unit and ranks outlets (and so their vendors) by that
cost within each branch and product.

Plan shape at scale: header filters (date) reach the Parquet scan; headers
are re-coded through the small crosswalk before they meet the large line
table; approved returns are removed with an anti join; the latest line per
outlet and product is a partial ``max`` aggregate (no per-group sort); only
the ranking itself is a window, over at most one row per outlet in each
branch and product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.functions.dates import as_date, midnight, on_or_after, start_of_previous_year, ts_lit
from kedai.functions.numeric import safe_percent
from kedai.operators.latest import latest_per_key
from kedai.operators.recode import remap
from kedai.plans.sqlkit import round_ratio
from kedai.sources import load, load_many, write_quarantine

# Reporting date used when a job is run without one.
DEFAULT_AS_OF = dt.date(2026, 6, 15)

# Return status of an approved purchase return.
APPROVED_RETURN = 2

# Vendor area label of each branch name.
VENDOR_AREAS = {
    "Branch City A": "City A",
    "Branch City B": "City B",
    "Branch City C": "City C",
    "Branch City D": "City D",
    "Branch City E": "City E",
    "Branch City F": "City F",
}

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(38,2)"


def purchases_since_last_year(headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices dated on or after 1 January of the year before ``as_of``'s year."""
    return headers.where(on_or_after(F.col("purchase_invoice_date"), start_of_previous_year(as_of)))


def approved_returns(return_lines: DataFrame, status: int = APPROVED_RETURN) -> DataFrame:
    """Purchase line ids named by a return with the given (approved) status."""
    return return_lines.where(F.col("status") == status).select(
        F.col("transaction_detail_id").alias("_returned_id"))


def purchase_lines_unreturned(lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Drop lines named by any approved return; the returned quantity is not read."""
    returned = approved_returns(return_lines)
    return lines.join(returned, lines["purchase_invoice_detail_id"] == returned["_returned_id"], "left_anti")


def purchase_outlet_remap(headers: DataFrame, code_map: DataFrame) -> DataFrame:
    """Re-code invoice outlets one hop; outlets missing from the crosswalk are dropped."""
    h = headers.select("purchase_invoice_id", F.col("outlet_id").alias("original_outlet_id"),
                       F.col("outlet_id"))
    return remap(h, code_map, "outlet_id", unmapped="drop")


def join_headers(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Purchase lines with the columns of their invoice header."""
    h = headers.withColumnRenamed("purchase_invoice_id", "_hid")
    return lines.join(h, lines["purchase_invoice_id"] == h["_hid"], how).drop("_hid")


def purchase_lines_joined(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with their invoice header, and the orphan lines whose invoice is missing."""
    joined = join_headers(lines, headers).select(
        "purchase_invoice_detail_id", "purchase_invoice_id", "purchase_invoice_no",
        "purchase_invoice_date", "outlet_id", "vendor_name", "product_code", "unit_code",
        "qty", "price", "discount_per_unit",
    )
    ids = headers.select(F.col("purchase_invoice_id").alias("_hid"))
    orphans = lines.join(ids, lines["purchase_invoice_id"] == ids["_hid"], "left_anti")
    return joined, orphans


def net_cost_columns(price: Column, discount: Column, qty: Column, unit: Column,
                     purchase_unit: Column, factor: Column) -> dict[str, Column]:
    """List price, per-unit discount, net unit cost and converted cost of a line.

    ``discount`` holds the line's total discount, so it is divided by the
    quantity. The net cost is rounded before conversion and again after.
    The factor is 1 when the line is already in the purchase unit; with a
    NULL unit on either side it is reported but not applied.
    """
    per_unit = F.when(qty != 0, discount / qty)
    hna = F.round(price, 2).cast(MONEY)
    hpp = F.round(price - per_unit, 2).cast(MONEY)
    unit_conversion = F.when(unit == purchase_unit, F.lit(1).cast(MONEY)).otherwise(factor).cast(MONEY)
    differ = unit.isNotNull() & purchase_unit.isNotNull() & (unit != purchase_unit)
    conversion_hpp = F.when(differ, F.round(hpp * factor, 2)).otherwise(hpp).cast(WIDE_MONEY)
    discount_pct = F.when(hna != 0, F.round((hna - hpp) * F.lit(100).cast("decimal(3,0)") / hna, 2)).cast("double")
    return {
        "hna": hna,
        "discount_amount": F.round(per_unit, 2).cast(MONEY),
        "hpp": hpp,
        "unit_conversion": unit_conversion,
        "conversion_hpp": conversion_hpp,
        "discount": discount_pct,
    }


def _catalog_cols(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("product_code").alias("_pc"), "product_name", "manufacturer",
        F.col("purchase_unit_code").alias("conversion_unit"),
        F.col("unit_conversion").alias("_factor"),
    )


def with_net_cost(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join the catalog and add the net cost columns."""
    cat = _catalog_cols(catalog)
    joined = lines.join(cat, lines["product_code"] == cat["_pc"], "left").drop("_pc")
    cols = net_cost_columns(F.col("price"), F.col("discount_per_unit"), F.col("qty"),
                            F.col("unit_code"), F.col("conversion_unit"), F.col("_factor"))
    return joined.withColumns(cols).drop("_factor")


def purchase_lines_net_cost(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Net cost columns of every positive-quantity line."""
    return with_net_cost(lines.where(F.col("qty") > 0), catalog).select(
        "purchase_invoice_detail_id", "product_code", "unit_code", "conversion_unit", "hna",
        "discount_amount", "hpp", "unit_conversion", "conversion_hpp", "discount",
    )


def purchase_candidates(headers: DataFrame, lines: DataFrame, return_lines: DataFrame, code_map: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """Lines that may count as an outlet's purchase of a product.

    Positive quantity, invoice dated since 1 January of last year, not named
    by an approved return, outlet listed in the crosswalk (re-coded one hop).
    """
    recent = remap(
        purchases_since_last_year(headers, as_of).select(
            "purchase_invoice_id", "purchase_invoice_no", "purchase_invoice_date", "outlet_id",
            "outlet_name", "vendor_name"),
        code_map, "outlet_id", unmapped="drop")
    kept = purchase_lines_unreturned(lines.where(F.col("qty") > 0), return_lines)
    return join_headers(kept, recent).select(
        "outlet_id", "product_code", "purchase_invoice_date", "purchase_invoice_id",
        "purchase_invoice_detail_id", "purchase_invoice_no", "outlet_name", "vendor_name",
        "unit_code", "qty", "price", "discount_per_unit",
    )


_LATEST_ORDER = ["purchase_invoice_date", "purchase_invoice_id", "purchase_invoice_detail_id"]


def latest_purchase_per_outlet_product(headers: DataFrame, lines: DataFrame, return_lines: DataFrame,
                                       code_map: DataFrame, as_of: dt.date) -> DataFrame:
    """Each re-coded outlet's latest candidate line of each product.

    Ties on the date go to the greater invoice id, then the greater line id.
    """
    candidates = purchase_candidates(headers, lines, return_lines, code_map, as_of)
    latest = latest_per_key(candidates, ["outlet_id", "product_code"], _LATEST_ORDER)
    return latest.select(
        "outlet_id", "product_code", "purchase_invoice_id", "purchase_invoice_no",
        "purchase_invoice_detail_id", F.to_date("purchase_invoice_date").alias("purchase_date"),
        "outlet_name", "vendor_name", "unit_code", "qty", "price", "discount_per_unit",
    )


def vendor_price_drift(headers: DataFrame, lines: DataFrame, return_lines: DataFrame, code_map: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Change of net unit cost between each outlet's latest and previous purchase of a product.

    Both purchases follow the latest-purchase rules; repeated copies of a
    line count as one purchase. The two newest lines per outlet and product
    are a ``dense_rank() <= 2`` filter, which Spark plans as a group limit
    applied before the shuffle, so a busy outlet-product sends at most two
    lines per task; one conditional aggregate then puts them side by side.
    ``change_pct`` is the change as a percentage of the previous cost, 0
    when that cost is 0.
    """
    keys = ["outlet_id", "product_code"]
    candidates = purchase_candidates(headers, lines, return_lines, code_map, as_of).where(
        F.col("product_code").isNotNull())
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in _LATEST_ORDER])
    top2 = candidates.withColumn("_n", F.dense_rank().over(newest)).where(F.col("_n") <= 2)
    hpp = F.round(F.col("price") - F.when(F.col("qty") != 0, F.col("discount_per_unit") / F.col("qty")), 2)
    purchase = F.struct(F.col("vendor_name").alias("vendor"), F.to_date("purchase_invoice_date").alias("day"),
                        hpp.cast(MONEY).alias("hpp"))
    pair = top2.groupBy(*keys).agg(
        F.max(F.when(F.col("_n") == 1, purchase)).alias("_a"),
        F.max(F.when(F.col("_n") == 2, purchase)).alias("_b"),
    ).where(F.col("_b").isNotNull())
    change = (F.col("_a.hpp") - F.col("_b.hpp")).cast("decimal(19,2)")
    return pair.select(
        *keys,
        F.col("_a.vendor").alias("latest_vendor"), F.col("_a.day").alias("latest_date"),
        F.col("_a.hpp").alias("latest_hpp"),
        F.col("_b.vendor").alias("previous_vendor"), F.col("_b.day").alias("previous_date"),
        F.col("_b.hpp").alias("previous_hpp"),
        change.alias("change"), safe_percent(change, F.col("_b.hpp")).cast(WIDE_MONEY).alias("change_pct"),
    )


def vendor_area(branch_name: Column) -> Column:
    """The vendor area label of a branch name; NULL for branches without one."""
    expr = None
    for name, area in VENDOR_AREAS.items():
        expr = (F.when(branch_name == name, F.lit(area)) if expr is None
                else expr.when(branch_name == name, F.lit(area)))
    return expr


def branch_outlet_map(directory: DataFrame, code_map: DataFrame) -> DataFrame:
    """Distinct re-coded outlet, branch code and branch name, with the vendor area.

    Directory outlets absent from the crosswalk get a NULL code.
    """
    rows = remap(directory.select("outlet_code", "branch_code", "branch_name"), code_map,
                 "outlet_code", unmapped="null")
    return rows.select("outlet_code", "branch_code", "branch_name").distinct().withColumn(
        "vendor_area", vendor_area(F.col("branch_name")))


def ranked_purchases(headers: DataFrame, lines: DataFrame, return_lines: DataFrame, code_map: DataFrame,
                     catalog: DataFrame, directory: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest purchases with net cost, tax status, branch and the dense rank of their cost."""
    latest = latest_purchase_per_outlet_product(headers, lines, return_lines, code_map, as_of)
    priced = with_net_cost(latest, catalog).where(F.col("hna") > 0)
    taxed = directory.where(F.col("tax_status").isNotNull()).select(
        F.col("outlet_code").alias("_tax_code"), F.col("tax_status").alias("outlet_tax_status"))
    branches = branch_outlet_map(directory, code_map).select(
        F.col("outlet_code").alias("_branch_code_key"), "branch_code", "branch_name", "vendor_area")
    out = (
        priced.join(taxed, priced["outlet_id"] == taxed["_tax_code"], "inner")
        .join(branches, F.col("outlet_id") == branches["_branch_code_key"], "inner")
        .drop("_tax_code", "_branch_code_key")
    )
    # After the latest-purchase step a (branch, product) group holds at most
    # one row per outlet of the branch (per branch-map row), so this window's
    # partitions are bounded by branch size, not by purchase volume.
    w = Window.partitionBy("branch_name", "product_code").orderBy(F.col("conversion_hpp").asc_nulls_last())
    return out.withColumn("rank", F.dense_rank().over(w))


def vendor_rank_positions(*args, **kwargs) -> DataFrame:
    """Each ranked latest purchase with its cost, tax status, branch and rank."""
    return ranked_purchases(*args, **kwargs).select(
        "outlet_id", "product_code", "vendor_name", "outlet_tax_status", "branch_code", "branch_name",
        "hna", "hpp", "conversion_hpp", "rank",
    )


def vendor_ranking(headers: DataFrame, lines: DataFrame, return_lines: DataFrame, code_map: DataFrame,
                   catalog: DataFrame, directory: DataFrame, as_of: dt.date) -> DataFrame:
    """The 23-column vendor ranking report for the reporting date ``as_of``."""
    r = ranked_purchases(headers, lines, return_lines, code_map, catalog, directory, as_of)
    return r.select(
        "outlet_id", "outlet_name", "outlet_tax_status", "purchase_date", "purchase_invoice_no",
        "product_code", "product_name", F.col("unit_code").alias("purchase_unit"), "conversion_unit",
        "manufacturer", F.col("qty").alias("total_qty"), "vendor_name", "hna", "discount",
        "discount_amount", "hpp", "unit_conversion", "conversion_hpp", "branch_code", "vendor_area",
        "rank", F.lit(as_of.month).alias("report_month"), F.lit(as_of.year).alias("report_year"),
    )


def vendor_cheapest_per_branch(*args, **kwargs) -> DataFrame:
    """Outlets and vendors at the lowest latest converted cost per branch and product."""
    return ranked_purchases(*args, **kwargs).where(F.col("rank") == 1).select(
        "branch_name", "product_code", "outlet_id", "vendor_name", "conversion_hpp")


def vendor_wins_per_branch(*args, **kwargs) -> DataFrame:
    """Per branch and vendor: ranked positions held and how many are the cheapest.

    A position is an outlet's latest purchase of a product in the ranking;
    a win is a position at rank 1. ``win_share`` is wins as a percentage of
    positions. It shows which vendors most often offer the best net price.
    """
    ranked = ranked_purchases(*args, **kwargs)
    agg = ranked.groupBy("branch_name", "vendor_name").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("rank") == 1, F.lit(1))).alias("wins"),
    )
    return agg.withColumn("win_share", safe_percent(F.col("wins").cast("decimal(20,0)"),
                                                    F.col("positions").cast("decimal(20,0)")).cast(WIDE_MONEY))


def returned_purchase_summary(headers: DataFrame, lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Lines removed by approved returns and their gross value, per stored outlet."""
    returned = approved_returns(return_lines)
    hit = lines.join(returned, lines["purchase_invoice_detail_id"] == returned["_returned_id"], "left_semi")
    joined = join_headers(hit, headers)
    return joined.groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("returned_lines"),
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,4)").alias("returned_value"),
    )


def outlet_distinct_products_approx(headers: DataFrame, lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct products purchased per stored outlet and year."""
    joined = join_headers(lines, headers).where(
        F.col("outlet_id").isNotNull() & F.col("product_code").isNotNull()
        & F.col("purchase_invoice_date").isNotNull())
    return joined.groupBy("outlet_id", F.year("purchase_invoice_date").alias("year")).agg(
        F.approx_count_distinct("product_code", rsd).alias("approx_products"),
        F.count(F.lit(1)).alias("lines"),
    )


def vendor_net_cost_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of unrounded net unit cost per product.

    ``accuracy`` 1000 bounds the rank error by 0.1% of a product's lines, ten
    times inside the 1% a price check needs, while each product's quantile
    summary stays around a thousand entries however many lines it has.
    """
    rows = lines.where((F.col("qty") > 0) & F.col("price").isNotNull() & F.col("discount_per_unit").isNotNull()
                       & F.col("product_code").isNotNull())
    net = (F.col("price") - F.col("discount_per_unit") / F.col("qty")).cast("double")
    q = F.percentile_approx(net, [0.5, 0.9], accuracy)
    return rows.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "product_code", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def vendor_monthly_spend(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Net purchase spend (quantity x price - discount) and line count per vendor and month."""
    joined = join_headers(lines, headers).where(F.col("purchase_invoice_date").isNotNull())
    spend = F.col("qty") * F.col("price") - F.col("discount_per_unit")
    return joined.groupBy(
        "vendor_name", F.trunc(F.to_date("purchase_invoice_date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(spend).cast("decimal(38,4)").alias("net_spend"))


# -- jobs over a table root ---------------------------------------------------

def purchase_proposal(ledger: DataFrame, headers: DataFrame, lines: DataFrame, return_lines: DataFrame, catalog: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """What to order for the next four weeks: products issued more in the last 28 days than is on hand.

    ``vendor_name`` and ``unit_cost`` are those of the cheapest purchase since last
    year that was not returned, the latest among equals; NULL if there is none.
    """
    now = ts_lit(midnight(as_of))
    moved = ledger.where(F.col("product_code").isNotNull() & (F.col("transaction_date") < now))
    recent = F.col("transaction_date") >= ts_lit(midnight(as_of) - dt.timedelta(days=28))
    zero = F.lit(0).cast("decimal(28,2)")
    stock = moved.groupBy("product_code").agg(
        F.coalesce(F.sum("qty_changes").cast("decimal(28,2)"), zero).alias("on_hand"),
        F.coalesce(F.sum(F.when(recent & (F.col("qty_changes") < 0), -F.col("qty_changes"))).cast("decimal(28,2)"), zero).alias("needed"))
    short = stock.where((F.col("needed") > 0) & (F.col("needed") > F.col("on_hand")))
    invoices = purchases_since_last_year(headers, as_of).where(F.col("purchase_invoice_date") < now)
    offers = join_headers(with_net_cost(purchase_lines_unreturned(lines.where(F.col("qty") > 0), return_lines), catalog), invoices)
    cheapest = offers.where("vendor_name is not null and conversion_hpp > 0").groupBy(F.col("product_code").alias("_pc")).agg(F.max(F.struct(
        (-F.col("conversion_hpp")).alias("less"), "purchase_invoice_date", "purchase_invoice_detail_id", "vendor_name")).alias("_best"))
    return short.join(cheapest, F.col("product_code") == F.col("_pc"), "left").select(
        "product_code", "on_hand", "needed", (F.col("needed") - F.col("on_hand")).cast("decimal(29,2)").alias("order_qty"),
        F.col("_best.vendor_name").alias("vendor_name"), (-F.col("_best.less")).cast(WIDE_MONEY).alias("unit_cost"))


_RANK_INPUTS = ("purchase_headers", "purchase_details", "purchase_return_lines", "outlet_recode",
                "product_catalog", "outlet_directory")


def _rank_args(spark: SparkSession, root: str):
    return load_many(spark, root, *_RANK_INPUTS)


def vendor_ranking_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return vendor_ranking(*_rank_args(spark, root), as_of=as_date(as_of))


def vendor_rank_positions_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return vendor_rank_positions(*_rank_args(spark, root), as_of=as_date(as_of))


def vendor_wins_per_branch_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return vendor_wins_per_branch(*_rank_args(spark, root), as_of=as_date(as_of))


def vendor_cheapest_per_branch_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return vendor_cheapest_per_branch(*_rank_args(spark, root), as_of=as_date(as_of))


def latest_purchase_per_outlet_product_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest_purchase_per_outlet_product(
        *load_many(spark, root, "purchase_headers", "purchase_details", "purchase_return_lines", "outlet_recode"),
        as_date(as_of))


def vendor_price_drift_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return vendor_price_drift(
        *load_many(spark, root, "purchase_headers", "purchase_details", "purchase_return_lines", "outlet_recode"),
        as_date(as_of))


def purchase_lines_net_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_lines_net_cost(*load_many(spark, root, "purchase_details", "product_catalog"))


def purchase_lines_unreturned_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_lines_unreturned(*load_many(spark, root, "purchase_details", "purchase_return_lines"))


def purchase_outlet_remap_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_outlet_remap(*load_many(spark, root, "purchase_headers", "outlet_recode"))


def branch_outlet_map_job(spark: SparkSession, root: str) -> DataFrame:
    return branch_outlet_map(*load_many(spark, root, "outlet_directory", "outlet_recode"))


def purchases_since_last_year_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return purchases_since_last_year(load(spark, root, "purchase_headers"), as_date(as_of))


def purchase_lines_joined_job(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines with headers; orphan lines are written to a quarantine table first."""
    joined, orphans = purchase_lines_joined(*load_many(spark, root, "purchase_details", "purchase_headers"))
    write_quarantine(orphans, "purchase_lines_orphans", quarantine_path)
    return joined


def returned_purchase_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return returned_purchase_summary(
        *load_many(spark, root, "purchase_headers", "purchase_details", "purchase_return_lines"))


def outlet_distinct_products_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return outlet_distinct_products_approx(*load_many(spark, root, "purchase_headers", "purchase_details"))


def vendor_net_cost_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_net_cost_quantiles(load(spark, root, "purchase_details"))


def vendor_monthly_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_monthly_spend(*load_many(spark, root, "purchase_headers", "purchase_details"))


def purchase_proposal_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return purchase_proposal(*load_many(spark, root, "stock_ledger", "purchase_headers", "purchase_details", "purchase_return_lines",
                                        "product_catalog"), as_of=as_date(as_of))


# -- reference SQL (DuckDB) over the same tables, for the reporting date 2026-06-15 --

_PER_UNIT = "discount_per_unit"
_HPP = round_ratio("price * qty - discount_per_unit", "qty", 2, num_scale=4, den_scale=2)
_DISC_AMT = round_ratio("discount_per_unit", "qty", 2)

NET_COST_LINES_SQL = f"""
WITH l AS (
  SELECT d.purchase_invoice_detail_id, d.product_code, d.unit_code, c.purchase_unit_code AS conversion_unit,
         CAST(d.price AS DECIMAL(18,2)) AS hna,
         CAST({_DISC_AMT} AS DECIMAL(18,2)) AS discount_amount,
         CAST({_HPP} AS DECIMAL(18,2)) AS hpp,
         CAST(CASE WHEN d.unit_code = c.purchase_unit_code THEN 1 ELSE c.unit_conversion END AS DECIMAL(18,2))
           AS unit_conversion,
         c.unit_conversion AS factor
  FROM purchase_details d LEFT JOIN product_catalog c ON d.product_code = c.product_code
  WHERE d.qty > 0)
SELECT purchase_invoice_detail_id, product_code, unit_code, conversion_unit, hna, discount_amount, hpp,
       unit_conversion,
       CAST(CASE WHEN unit_code <> conversion_unit THEN round(hpp * factor, 2) ELSE hpp END AS DECIMAL(38,2))
         AS conversion_hpp,
       CAST(CASE WHEN hna <> 0 THEN {round_ratio("(hna - hpp) * 100", "hna", 2)} END AS DOUBLE) AS discount
FROM l
"""

UNRETURNED_LINES_SQL = """
SELECT * FROM purchase_details d
WHERE NOT EXISTS (SELECT 1 FROM purchase_return_lines r
                  WHERE r.status = 2 AND r.transaction_detail_id = d.purchase_invoice_detail_id)
"""

OUTLET_REMAP_SQL = """
SELECT h.purchase_invoice_id, h.outlet_id AS original_outlet_id,
       coalesce(c.new_outlet_code, c.old_outlet_code) AS outlet_id
FROM purchase_headers h JOIN outlet_recode c ON h.outlet_id = c.old_outlet_code
"""

SINCE_LAST_YEAR_SQL = """
SELECT * FROM purchase_headers WHERE purchase_invoice_date >= TIMESTAMP '2025-01-01 00:00:00'
"""

LINES_JOINED_SQL = """
SELECT d.purchase_invoice_detail_id, d.purchase_invoice_id, h.purchase_invoice_no, h.purchase_invoice_date,
       h.outlet_id, h.vendor_name, d.product_code, d.unit_code, d.qty, d.price, d.discount_per_unit
FROM purchase_details d JOIN purchase_headers h ON d.purchase_invoice_id = h.purchase_invoice_id
"""

LATEST_PURCHASE_SQL = """
WITH c AS (
  SELECT coalesce(m.new_outlet_code, m.old_outlet_code) AS outlet_id, d.product_code, h.purchase_invoice_id,
         h.purchase_invoice_no, d.purchase_invoice_detail_id, h.purchase_invoice_date, h.outlet_name,
         h.vendor_name, d.unit_code, d.qty, d.price, d.discount_per_unit
  FROM purchase_headers h
  JOIN purchase_details d ON h.purchase_invoice_id = d.purchase_invoice_id
  JOIN outlet_recode m ON h.outlet_id = m.old_outlet_code
  WHERE d.qty > 0 AND h.purchase_invoice_date >= TIMESTAMP '2025-01-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM purchase_return_lines r
                    WHERE r.status = 2 AND r.transaction_detail_id = d.purchase_invoice_detail_id)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY outlet_id, product_code
      ORDER BY purchase_invoice_date DESC, purchase_invoice_id DESC, purchase_invoice_detail_id DESC) AS rn
  FROM c)
SELECT outlet_id, product_code, purchase_invoice_id, purchase_invoice_no, purchase_invoice_detail_id,
       CAST(purchase_invoice_date AS DATE) AS purchase_date, outlet_name, vendor_name, unit_code, qty, price,
       discount_per_unit
FROM r WHERE rn = 1
"""

BRANCH_OUTLET_MAP_SQL = """
SELECT DISTINCT coalesce(c.new_outlet_code, c.old_outlet_code) AS outlet_code, o.branch_code, o.branch_name,
  CASE o.branch_name WHEN 'Branch City A' THEN 'City A' WHEN 'Branch City B' THEN 'City B'
    WHEN 'Branch City C' THEN 'City C' WHEN 'Branch City D' THEN 'City D'
    WHEN 'Branch City E' THEN 'City E' WHEN 'Branch City F' THEN 'City F' END AS vendor_area
FROM outlet_directory o LEFT JOIN outlet_recode c ON o.outlet_code = c.old_outlet_code
"""

_RANKED_SQL = f"""
WITH latest AS ({LATEST_PURCHASE_SQL}),
priced AS (
  SELECT l.*, p.product_name, p.manufacturer, p.purchase_unit_code AS conversion_unit, p.unit_conversion AS factor,
         CAST(l.price AS DECIMAL(18,2)) AS hna,
         CAST({_DISC_AMT} AS DECIMAL(18,2)) AS discount_amount,
         CAST({_HPP} AS DECIMAL(18,2)) AS hpp,
         CAST(CASE WHEN l.unit_code = p.purchase_unit_code THEN 1 ELSE p.unit_conversion END AS DECIMAL(18,2))
           AS unit_conversion
  FROM latest l LEFT JOIN product_catalog p ON l.product_code = p.product_code),
costed AS (
  SELECT *, CAST(CASE WHEN unit_code <> conversion_unit THEN round(hpp * factor, 2) ELSE hpp END AS DECIMAL(38,2))
              AS conversion_hpp,
         CAST(CASE WHEN hna <> 0 THEN {round_ratio("(hna - hpp) * 100", "hna", 2)} END AS DOUBLE) AS discount
  FROM priced WHERE hna > 0),
joined AS (
  SELECT c.*, o.tax_status AS outlet_tax_status, b.branch_code, b.branch_name, b.vendor_area
  FROM costed c
  JOIN outlet_directory o ON o.outlet_code = c.outlet_id AND o.tax_status IS NOT NULL
  JOIN ({BRANCH_OUTLET_MAP_SQL}) b ON b.outlet_code = c.outlet_id)
SELECT *, CAST(dense_rank() OVER (PARTITION BY branch_name, product_code
                                  ORDER BY conversion_hpp ASC NULLS LAST) AS INTEGER) AS rank
FROM joined
"""

VENDOR_RANK_POSITIONS_SQL = f"""
SELECT outlet_id, product_code, vendor_name, outlet_tax_status, branch_code, branch_name, hna, hpp,
       conversion_hpp, rank
FROM ({_RANKED_SQL}) x
"""

VENDOR_RANKING_SQL = f"""
SELECT outlet_id, outlet_name, outlet_tax_status, purchase_date, purchase_invoice_no, product_code, product_name,
       unit_code AS purchase_unit, conversion_unit, manufacturer, qty AS total_qty, vendor_name, hna, discount,
       discount_amount, hpp, unit_conversion, conversion_hpp, branch_code, vendor_area, rank,
       6 AS report_month, 2026 AS report_year
FROM ({_RANKED_SQL}) x
"""

VENDOR_CHEAPEST_SQL = f"""
SELECT branch_name, product_code, outlet_id, vendor_name, conversion_hpp
FROM ({_RANKED_SQL}) x WHERE rank = 1
"""

RETURNED_SUMMARY_SQL = """
SELECT h.outlet_id, count(*) AS returned_lines, CAST(sum(d.qty * d.price) AS DECIMAL(38,4)) AS returned_value
FROM purchase_details d JOIN purchase_headers h ON d.purchase_invoice_id = h.purchase_invoice_id
WHERE EXISTS (SELECT 1 FROM purchase_return_lines r
              WHERE r.status = 2 AND r.transaction_detail_id = d.purchase_invoice_detail_id)
GROUP BY h.outlet_id
"""

VENDOR_MONTHLY_SPEND_SQL = """
SELECT h.vendor_name, CAST(date_trunc('month', h.purchase_invoice_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(d.qty * d.price - d.discount_per_unit) AS DECIMAL(38,4)) AS net_spend
FROM purchase_details d JOIN purchase_headers h ON d.purchase_invoice_id = h.purchase_invoice_id
WHERE h.purchase_invoice_date IS NOT NULL
GROUP BY 1, 2
"""

_CANDIDATES_SQL = """
  SELECT DISTINCT coalesce(m.new_outlet_code, m.old_outlet_code) AS outlet_id, d.product_code,
         h.purchase_invoice_id, d.purchase_invoice_detail_id, h.purchase_invoice_date, h.vendor_name,
         d.qty, d.price, d.discount_per_unit
  FROM purchase_headers h
  JOIN purchase_details d ON h.purchase_invoice_id = d.purchase_invoice_id
  JOIN outlet_recode m ON h.outlet_id = m.old_outlet_code
  WHERE d.qty > 0 AND h.purchase_invoice_date >= TIMESTAMP '2025-01-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM purchase_return_lines r
                    WHERE r.status = 2 AND r.transaction_detail_id = d.purchase_invoice_detail_id)
"""

VENDOR_PRICE_DRIFT_SQL = f"""
WITH r AS (
  SELECT *, CAST({_HPP} AS DECIMAL(18,2)) AS hpp,
         row_number() OVER (PARTITION BY outlet_id, product_code
             ORDER BY purchase_invoice_date DESC, purchase_invoice_id DESC, purchase_invoice_detail_id DESC) AS rn
  FROM ({_CANDIDATES_SQL}) c),
p AS (
  SELECT a.outlet_id, a.product_code, a.vendor_name AS latest_vendor,
         CAST(a.purchase_invoice_date AS DATE) AS latest_date, a.hpp AS latest_hpp,
         b.vendor_name AS previous_vendor, CAST(b.purchase_invoice_date AS DATE) AS previous_date,
         b.hpp AS previous_hpp, CAST(a.hpp - b.hpp AS DECIMAL(19,2)) AS change
  FROM r a JOIN r b ON a.outlet_id = b.outlet_id AND a.product_code = b.product_code
  WHERE a.rn = 1 AND b.rn = 2)
SELECT *, CASE WHEN previous_hpp = 0 THEN CAST(0 AS DECIMAL(38,2))
               ELSE {round_ratio("change * 100", "previous_hpp", 2)} END AS change_pct
FROM p
"""

VENDOR_WINS_SQL = f"""
SELECT branch_name, vendor_name, count(*) AS positions, count(*) FILTER (WHERE rank = 1) AS wins,
       CAST({round_ratio("CAST(count(*) FILTER (WHERE rank = 1) AS DECIMAL(20,0)) * 100",
                         "CAST(count(*) AS DECIMAL(20,0))", 2, num_scale=0, den_scale=0)} AS DECIMAL(38,2)) AS win_share
FROM ({_RANKED_SQL}) x
GROUP BY branch_name, vendor_name
"""

PURCHASE_PROPOSAL_SQL = f"""
WITH s AS (
  SELECT product_code, coalesce(sum(qty_changes), 0) AS on_hand,
         coalesce(sum(-qty_changes) FILTER (WHERE qty_changes < 0 AND transaction_date >= TIMESTAMP '2026-05-18 00:00:00'), 0) AS needed
  FROM stock_ledger WHERE product_code IS NOT NULL AND transaction_date < TIMESTAMP '2026-06-15 00:00:00' GROUP BY 1),
n AS ({NET_COST_LINES_SQL}), u AS ({UNRETURNED_LINES_SQL}),
o AS (
  SELECT n.product_code, h.vendor_name, n.conversion_hpp,
         row_number() OVER (PARTITION BY n.product_code ORDER BY n.conversion_hpp, h.purchase_invoice_date DESC,
                            n.purchase_invoice_detail_id DESC) AS place
  FROM n JOIN (SELECT DISTINCT purchase_invoice_detail_id, purchase_invoice_id FROM u) u USING (purchase_invoice_detail_id)
  JOIN purchase_headers h ON h.purchase_invoice_id = u.purchase_invoice_id
  WHERE n.conversion_hpp > 0 AND h.vendor_name IS NOT NULL AND n.product_code IS NOT NULL
    AND h.purchase_invoice_date >= TIMESTAMP '2025-01-01 00:00:00' AND h.purchase_invoice_date < TIMESTAMP '2026-06-15 00:00:00')
SELECT s.product_code, CAST(on_hand AS DECIMAL(28,2)) AS on_hand, CAST(needed AS DECIMAL(28,2)) AS needed,
       CAST(needed - on_hand AS DECIMAL(29,2)) AS order_qty, o.vendor_name, o.conversion_hpp AS unit_cost
FROM s LEFT JOIN o ON o.product_code = s.product_code AND o.place = 1 WHERE needed > 0 AND needed > on_hand
"""
