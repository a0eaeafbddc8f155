"""Relational databases as sources and sinks, through Spark's JDBC data source.

Outlets keep their operational tables in PostgreSQL or MySQL. A plain JDBC
read is one query in one task; ``read_partitioned`` first asks the database
for the range of a numeric or date column and then reads that range in
``num_partitions`` slices in parallel. The driver jar for the database must
be on Spark's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """A table in a database reachable over JDBC."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def read(spark: SparkSession, target: JdbcTable, query: str | None = None) -> DataFrame:
    """The whole table, or the result of ``query`` run by the database."""
    reader = spark.read.format("jdbc").option("url", target.url)
    reader = reader.option("query", query) if query else reader.option("dbtable", target.table)
    for key, value in target.properties.items():
        reader = reader.option(key, value)
    return reader.load()


def read_partitioned(spark: SparkSession, target: JdbcTable, column: str, num_partitions: int) -> DataFrame:
    """Read the table in ``num_partitions`` parallel slices of ``column``'s range.

    Rows outside the bounds (and NULLs) still land in the first or last
    slice, so the read is complete; the bounds only shape the slices.
    """
    bounds = read(spark, target, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {target.table}").first()
    if bounds is None or bounds["lo"] is None:
        return read(spark, target)
    reader = (spark.read.format("jdbc").option("url", target.url).option("dbtable", target.table)
              .option("partitionColumn", column).option("lowerBound", str(bounds["lo"]))
              .option("upperBound", str(bounds["hi"])).option("numPartitions", num_partitions))
    for key, value in target.properties.items():
        reader = reader.option(key, value)
    return reader.load()


def append(df: DataFrame, target: JdbcTable) -> None:
    """Insert the rows of ``df`` into the table; each partition writes in its own transaction."""
    writer = df.write.format("jdbc").mode("append").option("url", target.url).option("dbtable", target.table)
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    writer.save()
