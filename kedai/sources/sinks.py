"""Writers: versioned tables, quarantine tables and delimited text.

A job never updates a table in place. It writes a new version to a fresh
location and reads that back, so the lineage of what follows is cut at the
write and a lost executor only re-runs tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.session import new_location


def write_version(df: DataFrame, name: str, path: str | None = None,
                  partition_by: list[str] | None = None,
                  compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a new Parquet table version and return it read back."""
    spark = df.sparkSession
    path = path or new_location(spark, "tables", name)
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def write_quarantine(df: DataFrame, name: str, path: str | None = None) -> str:
    """Write rejected rows unchanged to a quarantine table; return its location."""
    spark = df.sparkSession
    path = path or new_location(spark, "quarantine", name)
    df.write.mode("errorifexists").parquet(path)
    return path


def delimited_lines(df: DataFrame, columns: list[str], sep: str = "|"):
    """One text column joining ``columns`` with ``sep``; NULL becomes an empty field.

    No quoting or escaping is applied, as in a ``psql -tA`` export.
    """
    return df.select(
        F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
        .alias("line")
    )


def export_delimited(df: DataFrame, columns: list[str], path: str, sep: str = "|") -> DataFrame:
    """Write headerless ``sep``-separated text lines to ``path`` and read them back."""
    spark: SparkSession = df.sparkSession
    delimited_lines(df, columns, sep).write.mode("errorifexists").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")
