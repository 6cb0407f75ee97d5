"""Relational-database edges through Spark's JDBC source and sink.

Reads are split into ``partitions`` range scans on a numeric or date column, so a large table is
read by many tasks in parallel instead of through one connection; writes append in parallel from
the DataFrame's partitions, with the column types of a table created on first write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the stored price table when a first write creates it.
PRICE_TABLE_TYPES = ("name VARCHAR(100), date DATE, open DECIMAL(12,4), high DECIMAL(12,4), "
                     "low DECIMAL(12,4), close DECIMAL(12,4), volume BIGINT")


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower, upper, partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) t`` subquery) as ``partitions`` parallel range scans on
    ``column`` between ``lower`` and ``upper`` (rows outside the bounds go to the end ranges)."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def read_price_history(spark: SparkSession, url: str, table: str, first_date, last_date, partitions: int,
                       properties: dict | None = None) -> DataFrame:
    """Stored prices read in date ranges, with ``date`` as a date and ``close`` as a double."""
    df = read_jdbc(spark, url, table, "date", str(first_date), str(last_date), partitions, properties)
    return df.withColumn("date", F.to_date("date")).withColumn("close", F.col("close").cast("double"))


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None,
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; a missing table is created with ``column_types``."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
