"""Declared schemas of the retail tables and a checked loader.

Every table lives as Parquet under a root folder, one ``<name>.parquet`` per
table. ``load`` reads a table under its declared schema after checking the
file schema from the footers only, so a bad load fails before any row is
read and names every missing or mistyped column.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEC = T.DecimalType(18, 2)
VALUE = T.DecimalType(38, 4)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stock_ledger": _schema(
        ("inventory_transaction_id", S), ("product_code", S), ("transaction_date", TS),
        ("entered_at", TS), ("qty_changes", DEC), ("cost", DEC), ("qty_balance", DEC),
        ("value_balance", VALUE),
    ),
    "product_catalog": _schema(
        ("product_code", S), ("product_name", S), ("manufacturer", S), ("unit_code", S),
        ("purchase_unit_code", S), ("unit_conversion", DEC),
    ),
    "purchase_headers": _schema(
        ("purchase_invoice_id", L), ("purchase_invoice_no", S), ("purchase_invoice_date", TS),
        ("outlet_id", S), ("outlet_name", S), ("vendor_name", S),
    ),
    "purchase_details": _schema(
        ("purchase_invoice_detail_id", S), ("purchase_invoice_id", L), ("product_code", S),
        ("unit_code", S), ("qty", DEC), ("price", DEC), ("discount_per_unit", DEC),
    ),
    "purchase_return_lines": _schema(
        ("purchase_return_id", L), ("status", T.IntegerType()), ("transaction_detail_id", S),
        ("returned_qty", DEC),
    ),
    "outlet_directory": _schema(
        ("outlet_code", S), ("outlet_name", S), ("city_name", S), ("region", S),
        ("outlet_status", S), ("status_operation", S), ("soft_ops_date", T.DateType()),
        ("rom", S), ("am", S), ("branch_code", S), ("branch_name", S), ("tax_status", S),
    ),
    "outlet_recode": _schema(("old_outlet_code", S), ("new_outlet_code", S)),
    "outlet_day_sales": _schema(
        ("outlet_code", S), ("dt", T.IntegerType()), ("average_omset_daily_as_of_date", DEC),
    ),
    "outlet_revenue": _schema(
        ("outlet_code", S), ("monthly_revenue_last_month", DEC), ("daily_revenue_last_month", DEC),
        ("monthly_revenue_this_month", DEC), ("daily_revenue_this_month", DEC),
        ("revenue_today", DEC), ("gross_profit_riil_today", DEC),
        ("revenue_non_internal_today", DEC), ("stock_value_today", DEC),
        ("stock_sku_today", L), ("invoice_today", L), ("acb_today", DEC),
        ("purchase_1", DEC), ("purchase_2", DEC), ("purchase_3", DEC), ("purchase_4", DEC),
        ("bep", DEC), ("repurchase_target", DEC), ("new_member_target", DEC),
    ),
    "programme_results": _schema(
        ("location_id", S),
        *[(c, DEC) for c in (
            "program1_target", "program1_lastmonth", "program1_now",
            "program2_target_trans", "trans_program2_lastmonth", "trans_program2_now",
            "repurchase_lastmonth", "repurchase_now", "program3_lastmonth", "program3_now",
            "program4_target", "program4_lastmonth", "program4_now",
            "nominal_program4_lastmonth", "nominal_program4_now",
            "program5_target", "program5_lastmonth", "program5_now",
            "program6_target", "program6_lastmonth", "program6_now",
        )],
    ),
    "member_history": _schema(
        ("member_id", S), ("name", S), ("phone", S), ("ref", S), ("ref_time", TS),
        ("finish_date", TS), ("item_code", S),
    ),
    "api_call_log": _schema(
        ("call_id", L), ("site", S), ("endpoint", S), ("period_kind", S), ("called_at", TS),
        ("body", S),
    ),
}

# The tables a site holds; snapshots and schema exports cover all of them.
SITE_TABLES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A load whose files lack a required column or hold an unreadable type."""


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly the table's path; a stream source needs a folder or a glob."""
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _widens_to(found: T.DataType, wanted: T.DataType) -> bool:
    """True when every value of ``found`` is exactly representable in ``wanted``."""
    if found == wanted:
        return True
    ints = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if found in ints and wanted in ints:
        return ints.index(found) <= ints.index(wanted)
    if isinstance(found, T.DecimalType) and isinstance(wanted, T.DecimalType):
        return (found.scale <= wanted.scale
                and found.precision - found.scale <= wanted.precision - wanted.scale)
    if found in ints and isinstance(wanted, T.DecimalType):
        digits = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 20}
        return digits[found] <= wanted.precision - wanted.scale
    return False


def check_schema(found: T.StructType, wanted: T.StructType, what: str = "table") -> None:
    """Raise ``SchemaMismatch`` naming each missing or mistyped column."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif not _widens_to(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"cannot be read as {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def load(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` from ``root`` under its declared schema.

    The file schema comes from the Parquet footers; when ``check`` is set the
    load fails before reading rows if a declared column is missing or of a
    type that cannot be read losslessly. Extra columns are dropped and safe
    widenings (int to bigint, narrower decimals) are cast.
    """
    path = table_path(root, name)
    raw = spark.read.parquet(path)
    wanted = SCHEMAS[name]
    if not check:
        return raw
    check_schema(raw.schema, wanted, what=path)
    found = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select([
        F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in wanted.fields
    ])


def check_files(spark: SparkSession, path: str, wanted: T.StructType) -> None:
    """Raise ``SchemaMismatch`` if any single file of a table lacks a column or has an incompatible type.

    Spark takes a table's schema from one of its files. Here tasks read every
    file's footer. What only Spark's own readers can open is read by Spark, a few
    files at a time.
    """
    def footers(frames: Iterator) -> Iterator:
        import pyarrow.parquet as pq
        from pyarrow import fs
        from pyspark.sql.pandas.types import from_arrow_schema

        for frame in frames:
            found = []
            for file in frame["file"]:
                try:
                    store, place = fs.FileSystem.from_uri(file)
                    check_schema(from_arrow_schema(pq.read_schema(place, filesystem=store), True), wanted, what=file)
                    found.append("")
                except SchemaMismatch as exc:
                    found.append(str(exc))
                except Exception:
                    found.append(None)
            yield frame.assign(problem=found)

    def problem(file: str) -> str | None:
        try:
            check_schema(spark.read.parquet(file).schema, wanted, what=file)
        except SchemaMismatch as exc:
            return str(exc)
        return None

    files = spark.createDataFrame([(f,) for f in spark.read.parquet(path).inputFiles()], "file string")
    spread = files.repartition(spark.sparkContext.defaultParallelism)
    seen = spread.mapInPandas(footers, "file string, problem string").where("problem is null or problem <> ''").collect()
    with ThreadPoolExecutor(max_workers=16) as pool:
        problems = sorted(r.problem for r in seen if r.problem) + [
            p for p in pool.map(problem, sorted(r.file for r in seen if r.problem is None)) if p]
    if problems:
        raise SchemaMismatch("\n".join(problems))


def load_many(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """``load`` several tables at once.

    Each load reads Parquet footers before any row; doing them concurrently
    keeps a job that reads many tables from waiting on them one by one.
    """
    if len(names) < 2:
        return [load(spark, root, n) for n in names]
    with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
        return list(pool.map(lambda n: load(spark, root, n), names))


def load_all(spark: SparkSession, root: str, names=SITE_TABLES) -> dict[str, DataFrame]:
    """``load`` the named tables (all by default), keyed by name."""
    return dict(zip(names, load_many(spark, root, *names)))
