"""Snapshots, schema exports, verification, site appends and the checked loader."""

import pytest
from pyspark.sql import functions as F

from kedai.plans import operations as ops
from kedai.sources import SchemaMismatch, load
from kedai.sources.tables import SCHEMAS, SITE_TABLES
from tests.helpers import duck


def test_snapshot_round_trips(spark, root, tmp_path):
    tables = ops.site_tables(spark, root)
    manifest = ops.snapshot_export(tables, str(tmp_path), "site-a", "retail", ops.DEFAULT_AS_OF)
    con = duck(root)
    got = {r.table_name: (r.rows, r.columns) for r in manifest.collect()}
    for name in SITE_TABLES:
        assert got[name] == (con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0], len(SCHEMAS[name]))
    snap = ops.snapshot_location(str(tmp_path), "site-a", "retail", ops.DEFAULT_AS_OF)
    verified = {r.table_name: r.status for r in ops.snapshot_verify(tables, snap).collect()}
    assert set(verified.values()) == {"ok"}
    back = spark.read.parquet(f"{snap}/stock_ledger")
    assert back.schema == tables["stock_ledger"].schema


def test_verify_tells_missing_empty_and_altered(spark, root, tmp_path):
    tables = {n: load(spark, root, n) for n in ("outlet_recode", "product_catalog", "outlet_directory", "api_call_log")}
    snap = str(tmp_path / "snap")
    tables["outlet_directory"].write.parquet(f"{snap}/outlet_directory")
    spark.createDataFrame([], SCHEMAS["outlet_recode"]).write.parquet(f"{snap}/outlet_recode")
    first = tables["product_catalog"].orderBy("product_code").limit(1).select("product_code")
    altered = tables["product_catalog"].join(first.withColumn("_hit", F.lit(True)), "product_code", "left").select(
        "product_code", F.when(F.col("_hit"), F.lit("changed")).otherwise(F.col("product_name")).alias("product_name"),
        "manufacturer", "unit_code", "purchase_unit_code", "unit_conversion")
    altered.write.parquet(f"{snap}/product_catalog")
    out = {r.table_name: r.status for r in ops.snapshot_verify(tables, snap).collect()}
    assert out == {"api_call_log": "missing", "outlet_recode": "empty", "product_catalog": "mismatch",
                   "outlet_directory": "ok"}


def test_multiset_comparison_counts_repeats(spark):
    a = spark.createDataFrame([("x", None), ("x", None)], "a string, b string")
    b = spark.createDataFrame([("x", None)], "a string, b string")
    assert ops.multisets_differ(a, b)
    assert not ops.multisets_differ(a, a.union(b).limit(2))


def test_schema_only_export(spark, root, tmp_path):
    tables = {"outlet_recode": load(spark, root, "outlet_recode"), "stock_ledger": load(spark, root, "stock_ledger")}
    out = ops.snapshot_schema_only(tables, str(tmp_path), "site-a").collect()
    ledger = [(r.position, r.column_name, r.data_type) for r in out if r.table_name == "stock_ledger"]
    assert ledger[0] == (1, "inventory_transaction_id", "string")
    assert (8, "value_balance", "decimal(38,4)") in ledger
    empty = spark.read.parquet(str(tmp_path / "site-a" / "stock_ledger"))
    assert empty.count() == 0 and empty.schema == tables["stock_ledger"].schema


def test_append_reports_each_site(spark, root, tmp_path):
    rows = load(spark, root, "outlet_recode")
    n = rows.count()
    sites = {}
    for s in ("site-a", "site-b"):
        path = str(tmp_path / s)
        spark.createDataFrame([], SCHEMAS["outlet_recode"]).write.parquet(path)
        sites[s] = path
    (tmp_path / "blocked").write_text("not a folder")
    sites["site-c"] = str(tmp_path / "blocked")
    out = {r.site: (r.rows_written, r.rows_after) for r in ops.append_to_sites(rows, sites).collect()}
    assert out["site-a"] == (n, n) and out["site-b"] == (n, n)
    assert out["site-c"] == (None, None)
    again = {r.site: r.rows_after for r in ops.append_to_sites(rows, {"site-a": sites["site-a"]}).collect()}
    assert again == {"site-a": 2 * n}


def test_ingest_rejects_missing_and_mistyped_columns(spark, tmp_path):
    bad = spark.createDataFrame([("T1", "P", "x")], "inventory_transaction_id string, product_code string, cost string")
    bad.write.parquet(str(tmp_path / "stock_ledger.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        load(spark, str(tmp_path), "stock_ledger")
    msg = str(err.value)
    assert "missing column transaction_date" in msg and "column cost is string" in msg


def test_tune_for_scale_sizes_shuffle_width(spark):
    from kedai.session import tune_for_scale

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = tune_for_scale(spark, input_bytes=100 * 1024 ** 4)
        assert int(got["spark.sql.shuffle.partitions"]) == 100_000
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ingest_widens_narrow_types_and_drops_extra_columns(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    narrow = spark.createDataFrame(
        [("T1", "P", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), Decimal("1.5"), 7, Decimal("1.5"),
          Decimal("10.5"), "extra")],
        "inventory_transaction_id string, product_code string, transaction_date timestamp_ntz, "
        "entered_at timestamp_ntz, qty_changes decimal(10,2), cost int, qty_balance decimal(10,1), "
        "value_balance decimal(20,2), note string")
    narrow.write.parquet(str(tmp_path / "stock_ledger.parquet"))
    df = load(spark, str(tmp_path), "stock_ledger")
    assert df.schema == SCHEMAS["stock_ledger"]
    row = df.collect()[0]
    assert (row.cost, row.qty_balance, row.value_balance) == (Decimal("7.00"), Decimal("1.50"), Decimal("10.5000"))


def test_schema_only_job_matches_reference_sql(spark, root):
    from tests.helpers import assert_same

    assert assert_same(ops.snapshot_schema_only_job(spark, root), duck(root), ops.SCHEMA_ONLY_SQL) > 0


def test_snapshot_job_manifest_matches_reference_sql(spark, root):
    from tests.helpers import assert_same

    assert assert_same(ops.snapshot_export_job(spark, root), duck(root), ops.SNAPSHOT_MANIFEST_SQL) == 12
