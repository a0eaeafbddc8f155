"""Table operations across sites: snapshots, schema exports, verification, appends.

A site holds the retail tables. A snapshot writes every table of a site,
compressed, under ``<root>/<site>/<database>/<date>/<table>`` with a
manifest beside them. Verification compares each table with its snapshot
as a multiset of rows in one aggregation over both, so a missing, empty or
altered snapshot is caught, not only a missing file.

The loops here run over the handful of tables or sites named by the
caller; each iteration is a distributed Spark job over one whole table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.functions.dates import as_date
from kedai.session import new_location
from kedai.sources import jdbc
from kedai.sources import SITE_TABLES, load, write_version
from kedai.sources.tables import SCHEMAS

LOG = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.date(2026, 6, 15)
DEFAULT_SITE = "site-a"
DEFAULT_DATABASE = "retail"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("database", T.StringType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("columns", T.IntegerType()),
])
SCHEMA_ROWS = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])
VERIFY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("source_rows", T.LongType()),
    T.StructField("snapshot_rows", T.LongType()), T.StructField("status", T.StringType()),
])
APPEND_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


def snapshot_location(root: str, site: str, database: str, as_of: dt.date) -> str:
    """``<root>/<site>/<database>/<YYYY-MM-DD>``: where a dated snapshot lives."""
    return f"{root.rstrip('/')}/{site}/{database}/{as_of.isoformat()}"


def snapshot_export(tables: dict[str, DataFrame], root: str, site: str, database: str, as_of: dt.date,
                    compression: str = "gzip") -> DataFrame:
    """Write every table compressed under the dated snapshot location; return the manifest.

    Row counts come from the written files (Parquet footers), so the
    manifest describes what the snapshot holds, not what was meant to be
    written. The manifest is written beside the tables.
    """
    spark = next(iter(tables.values())).sparkSession
    base = snapshot_location(root, site, database, as_of)
    entries = []
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").option("compression", compression).parquet(path)
        written = spark.read.parquet(path)
        entries.append((site, database, as_of, name, written.count(), len(written.columns)))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{base}/_manifest")


def snapshot_schema_only(tables: dict[str, DataFrame], root: str, site: str) -> DataFrame:
    """Column list of every table, and an empty table with the same schema for each."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        spark.createDataFrame([], df.schema).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{site}/{name}")
        rows += [(site, name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def compare_multisets(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """Rows of ``a``, rows of ``b`` and the number of distinct rows whose counts differ.

    One pass over each side: the tagged union is grouped on every column
    (NULL equals NULL, repeats counted) and the group counts are summed up in
    the same job. Partial aggregation keeps a heavily repeated row cheap.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    groups = tagged.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    totals = groups.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).alias("a_rows"),
        F.coalesce(F.sum("_nb"), F.lit(0)).alias("b_rows"),
        F.count(F.when(F.col("_na") != F.col("_nb"), F.lit(1))).alias("differing"),
    ).first()
    return int(totals["a_rows"]), int(totals["b_rows"]), int(totals["differing"])


def multisets_differ(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` differ as multisets of rows (NULL equals NULL)."""
    return compare_multisets(a, b)[2] > 0


def _read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def snapshot_verify(tables: dict[str, DataFrame], snapshot: str) -> DataFrame:
    """Classify each table's snapshot as ok, empty, missing or mismatch."""
    spark = next(iter(tables.values())).sparkSession
    out = []
    for name, src in tables.items():
        snap = _read_snapshot(spark, f"{snapshot.rstrip('/')}/{name}")
        if snap is None:
            out.append((name, src.count(), None, "missing"))
            continue
        if sorted(snap.columns) != sorted(src.columns):
            out.append((name, src.count(), snap.count(), "mismatch"))
            continue
        source_rows, snap_rows, differing = compare_multisets(src, snap.select(*src.columns))
        if snap_rows == 0 and source_rows > 0:
            status = "empty"
        else:
            status = "mismatch" if differing else "ok"
        out.append((name, source_rows, snap_rows, status))
    return spark.createDataFrame(out, VERIFY_SCHEMA)


def _count_rows(spark: SparkSession, target: str | jdbc.JdbcTable) -> int:
    if isinstance(target, jdbc.JdbcTable):
        return int(jdbc.read(spark, target, f"SELECT COUNT(*) AS n FROM {target.table}").first()["n"])
    return spark.read.parquet(target).count()


def append_to_sites(rows: DataFrame, sites: dict[str, str | jdbc.JdbcTable]) -> DataFrame:
    """Append the same rows to the table of every site; report what each received.

    A site's table is a Parquet folder or a database table (``JdbcTable``).
    The rows are written once to a staging version and appended from there,
    so every site receives the same rows. A failing site does not stop the
    others: without ``rows_written`` nothing was appended, without
    ``rows_after`` only the count failed, and the log tells why. Appending is
    not idempotent.
    """
    spark = rows.sparkSession
    staged = write_version(rows, "append_batch")
    n = staged.count()
    report = []
    for site, target in sites.items():
        written = after = None
        try:
            if isinstance(target, jdbc.JdbcTable):
                jdbc.append(staged, target)
            else:
                staged.write.mode("append").parquet(target)
            written = n
            after = _count_rows(spark, target)
        except Exception as exc:
            LOG.warning("site %s: %s failed: %s", site, "append" if written is None else "count after the append", exc)
        report.append((site, written, after))
    return spark.createDataFrame(report, APPEND_SCHEMA)


# -- jobs over a table root ---------------------------------------------------


def site_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table of a site as it is, with all its columns."""
    return {name: load(spark, root, name, check=False) for name in SITE_TABLES}


def snapshot_export_job(spark: SparkSession, root: str, site: str = DEFAULT_SITE, database: str = DEFAULT_DATABASE,
                        as_of=DEFAULT_AS_OF, snapshot_root: str | None = None) -> DataFrame:
    target = snapshot_root or new_location(spark, "snapshots")
    return snapshot_export(site_tables(spark, root), target, site, database, as_date(as_of))


def snapshot_schema_only_job(spark: SparkSession, root: str, site: str = DEFAULT_SITE,
                             target: str | None = None) -> DataFrame:
    return snapshot_schema_only(site_tables(spark, root), target or new_location(spark, "schemas"), site)


# -- reference SQL (DuckDB): the manifest of a snapshot of site-a/retail on 2026-06-15 --

SNAPSHOT_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT 'site-a' AS site, 'retail' AS database, DATE '2026-06-15' AS snapshot_date, "
    f"'{name}' AS table_name, count(*) AS rows, CAST({len(SCHEMAS[name])} AS INTEGER) AS columns FROM {name}"
    for name in SITE_TABLES
)

# Column list of every site table, with Spark's simple type names.
SCHEMA_ONLY_SQL = f"""
SELECT 'site-a' AS site, table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
       WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
       WHEN data_type = 'DATE' THEN 'date' WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
       ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in SITE_TABLES)})
"""
