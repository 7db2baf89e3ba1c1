"""The shop database as Spark reads it.

A :class:`ParquetDatabase` is a folder holding one Parquet dataset per source
table, ``<root>/<table>.parquet``, plus the database catalog as a table of its
own.  :mod:`larder.sources.jdbc` reads the same tables from a live database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ParquetDatabase:
    spark: SparkSession
    root: str
    catalog_table: str = "source_catalog"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """The whole table: every column, every row, no predicate."""
        return self.spark.read.parquet(self.path(table))

    def read_in_parts(self, table: str, rows_per_part: int = 100_000) -> DataFrame:
        """The whole table in partitions of about ``rows_per_part`` rows, parted by its first column.

        Files are split by bytes when they are read, and one may hold far more rows than
        another.  This costs a shuffle, so it is for work that depends on the number of rows.
        Rows with one value of the first column stay together.
        """
        rows = self.read(table)
        parts = -(-rows.count() // rows_per_part)  # from the files' footers
        return rows.repartitionByRange(max(1, parts), rows.columns[0])

    def catalog(self) -> DataFrame:
        """``(table_schema, table_name, table_type)`` rows, as information_schema.tables has them."""
        return self.read(self.catalog_table)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A whole Parquet dataset (silver or warehouse)."""
    return spark.read.parquet(path)
