"""JDBC reads: whole tables (optionally range-partitioned) and the database's table list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table; with ``column`` and bounds, ``num_partitions`` tasks each read a range."""
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_catalog(spark: SparkSession, url: str, properties: dict | None = None,
                      catalog_table: str = "information_schema.tables") -> DataFrame:
    """The database's own table list (``SYS.SYSTABLES`` on Derby)."""
    return spark.read.jdbc(url, catalog_table, properties=dict(properties or {}))
