"""Properties of the ledger repair and the vendor ranking on the sample tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from kedai.plans import inventory as inv
from kedai.plans import purchasing as pur
from kedai.sources import load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repair_ignores_input_order(spark, root):
    ledger = load(spark, root, "stock_ledger")
    shuffled = ledger.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert _rows(inv.stock_recalculate(ledger)) == _rows(inv.stock_recalculate(shuffled))


def test_last_balance_is_sum_of_dated_movements(spark, root):
    repaired = inv.stock_recalculate(load(spark, root, "stock_ledger"))
    keyed = repaired.where(F.col("product_code").isNotNull() & F.col("inventory_transaction_id").isNotNull()
                           & F.col("transaction_date").isNotNull())
    last = keyed.groupBy("product_code").agg(F.max("transaction_date").alias("t"))
    at_last = keyed.join(last, "product_code").where(F.col("transaction_date") == F.col("t"))
    balances = {(r.product_code, r.qty_balance) for r in at_last.select("product_code", "qty_balance").collect()}
    sums = load(spark, root, "stock_ledger").where(
        F.col("product_code").isNotNull() & F.col("transaction_date").isNotNull()
    ).groupBy("product_code").agg(F.sum("qty_changes").cast("decimal(18,2)").alias("s")).collect()
    expected = {r.product_code: r.s for r in sums}
    assert balances and all(expected[p] == b for p, b in balances)


def test_one_product_repair_equals_full_repair_on_that_product(spark, root):
    ledger = load(spark, root, "stock_ledger")
    product = inv.busiest_product(ledger)
    one = inv.stock_recalculate_product(ledger, product).where(F.col("product_code") == product)
    full = inv.stock_recalculate(ledger).where(F.col("product_code") == product)
    assert _rows(one) == _rows(full)


def test_dense_ranks_have_no_gaps(spark, root):
    ranks = defaultdict(set)
    for r in pur.vendor_rank_positions_job(spark, root).select("branch_name", "product_code", "rank").collect():
        ranks[(r.branch_name, r.product_code)].add(r.rank)
    assert ranks and all(v == set(range(1, max(v) + 1)) for v in ranks.values())
