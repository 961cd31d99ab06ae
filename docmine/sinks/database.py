"""Databases as a sink and a source: the Spark catalog or any JDBC database.

The purchase flow loads extracted lines into a staging table, keeps the three purchase
tables in a database and exports them again. ``CatalogDatabase`` keeps tables in the
session's catalog, with their files in the shared work folder, so that tables of an earlier
session are never in the way; ``JdbcDatabase`` talks to an external database through its driver jar.
Both offer the same calls. A stream loads its batches with ``load_batch``, which can be
repeated after a crash without doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.session import fresh_path
from docmine.sources.jdbc import read_jdbc, read_jdbc_catalog


# The column that tells which batch of a stream loaded a row.
BATCH = "loaded_batch"


class CatalogDatabase:
    """Tables in a database of the Spark catalog."""

    def __init__(self, spark: SparkSession, name: str = "purchases"):
        self.spark, self.name = spark, name
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Write a new folder for each load; appending adds to the folder of the table."""
        writer = df.write.mode(mode).format("parquet")
        if mode == "overwrite" or not self.spark.catalog.tableExists(f"`{self.name}`.`{table}`"):
            writer = writer.option("path", fresh_path(self.spark, "tables", self.name, table))
        writer.saveAsTable(f"`{self.name}`.`{table}`")

    def load_batch(self, df: DataFrame, table: str, batch_id: int, path: str) -> None:
        """Make ``df`` the rows of one batch of ``table``, whose files lie under ``path``.

        Each batch has a folder of its own, which a repeated batch replaces.
        """
        (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))
        self.register(table, path)
        self.spark.catalog.recoverPartitions(f"`{self.name}`.`{table}`")

    def register(self, table: str, path: str) -> None:
        """Make the Parquet files under ``path`` a table, as they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.name}`.`{table}`")
        self.spark.catalog.createTable(f"`{self.name}`.`{table}`", path=path, source="parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"`{self.name}`.`{table}`")

    def tables(self) -> DataFrame:
        return (self.spark.sql(f"SHOW TABLES IN `{self.name}`")
                .where(~F.col("isTemporary"))
                .select(F.col("namespace").alias("database"), F.col("tableName").alias("table_name")))


class JdbcDatabase:
    """Tables of an external database reached through JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 catalog_table: str = "information_schema.tables", schema: str | None = None):
        self.spark, self.url = spark, url
        self.properties = dict(properties or {})
        self.catalog_table, self.schema = catalog_table, schema

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        df.write.jdbc(self.url, table, mode=mode, properties=self.properties)

    def load_batch(self, df: DataFrame, table: str, batch_id: int, path: str | None = None) -> None:
        """Make ``df`` the rows of one batch of ``table``: rows that an earlier attempt left are deleted first."""
        jvm = self.spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            found = connection.getMetaData().getTables(None, None, "%", None)
            names = []
            while found.next():
                names.append(found.getString("TABLE_NAME").lower())
            if table.lower() in names:
                connection.createStatement().executeUpdate(f'DELETE FROM {table} WHERE "{BATCH}" = {int(batch_id)}')
        finally:
            connection.close()
        self.write(df.withColumn(BATCH, F.lit(batch_id)), table, mode="append")

    def read(self, table: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, table, self.properties)

    def tables(self) -> DataFrame:
        t = read_jdbc_catalog(self.spark, self.url, self.properties, self.catalog_table)
        cols = {c.lower(): c for c in t.columns}
        schema_col = cols.get("table_schema", cols.get("tableschemaid"))
        name_col = cols.get("table_name", cols.get("tablename"))
        out = t.select(F.col(schema_col).cast("string").alias("database"),
                       F.col(name_col).alias("table_name"))
        if self.schema is not None:
            out = out.where(F.col("database") == self.schema)
        return out


def database_for(spark: SparkSession):
    """The session's purchase database.

    ``docmine.jdbc.url`` (with optional ``docmine.jdbc.user`` / ``.password`` / ``.driver``)
    selects a JDBC database; otherwise ``docmine.database`` (default ``purchases``) of the
    Spark catalog is used.
    """
    url = spark.conf.get("docmine.jdbc.url", None)
    if url:
        props = {k: spark.conf.get(f"docmine.jdbc.{k}", None) for k in ("user", "password", "driver")}
        return JdbcDatabase(spark, url, {k: v for k, v in props.items() if v})
    return CatalogDatabase(spark, spark.conf.get("docmine.database", "purchases"))
