"""JDBC connectors: the shop database as a source and the warehouse as a target.

A large table is read in parts of similar size by many tasks.  The database itself
says where to cut, by the order of the first column's values, so gaps, clusters and
stray values among them don't matter and no table needs a setting.  Writes replace a
table's rows with ``truncate`` so its declared types and constraints stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table; split on ``partition_column`` when given."""
    props = {**properties, "fetchsize": str(fetch_size)}
    if not partition_column or not num_partitions or num_partitions < 2:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
             f"FROM {table}) bounds", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def part_conditions(column: str, cuts: Sequence[object]) -> list[str]:
    """SQL conditions that part a table at ``cuts`` of a column; every row, NULL or not, meets exactly one."""
    shown = [str(c) if isinstance(c, (int, float, Decimal)) else "'" + str(c).replace("'", "''") + "'" for c in cuts]
    if not shown:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(shown, shown[1:])]
    return [f"{column} < {shown[0]} OR {column} IS NULL", *inner, f"{column} >= {shown[-1]}"]


def read_in_parts(spark: SparkSession, url: str, table: str, properties: Mapping[str, str], rows_per_part: int = 100_000,
                  fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table in parts of about ``rows_per_part`` rows, each over its own connection.

    Rows with one value of the first column stay together.  Each connection sees the table as
    it is then; load from a replica or at a quiet time if rows change meanwhile.  Cuts are only
    made in numbers, dates and timestamps, which every database orders as Spark writes them; a
    table that starts with another type is read over one connection.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    whole = spark.read.jdbc(url, table, properties=props)
    first = whole.schema.fields[0]
    rows = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties=props).first()["n"]
    parts = -(-int(rows) // rows_per_part)
    if parts < 2 or not isinstance(first.dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        return whole
    placed = f"SELECT {first.name} AS k, NTILE({parts}) OVER (ORDER BY {first.name}) AS part FROM {table} WHERE {first.name} IS NOT NULL"
    starts = spark.read.jdbc(url, f"(SELECT MIN(k) AS k FROM ({placed}) placed GROUP BY part) starts", properties=props)
    cuts = sorted({r["k"] for r in starts.collect()})[1:]  # one value for each part
    return spark.read.jdbc(url, table, predicates=part_conditions(first.name, cuts), properties=props)


def read_catalog(spark: SparkSession, url: str, properties: Mapping[str, str]) -> DataFrame:
    """``information_schema.tables`` of the source, for :func:`larder.sources.catalog.list_tables`."""
    return spark.read.jdbc(url, "information_schema.tables", properties=dict(properties)).select(
        F.col("table_schema"), F.col("table_name"), F.col("table_type"))


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               keep_ddl: bool = True, batch_size: int = 10_000,
               num_partitions: int | None = None) -> None:
    """Replace a table's rows.  With ``keep_ddl`` the table is truncated, not dropped."""
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode("overwrite").option("truncate", str(keep_ddl).lower())
        .option("batchsize", batch_size).jdbc(url, table, properties=dict(properties)))


@dataclass(frozen=True)
class JdbcDatabase:
    """The shop database over JDBC, with the same interface as
    :class:`larder.sources.tables.ParquetDatabase`.

    Tables are read in parts of ``rows_per_part`` rows.  ``split_columns`` may name, per
    table, a numeric column whose range is divided evenly into ``num_partitions`` instead,
    which asks nothing of the database but suits evenly spread values only.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str]
    split_columns: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    rows_per_part: int = 100_000

    def read(self, table: str) -> DataFrame:
        if table not in self.split_columns:
            return read_in_parts(self.spark, self.url, table, self.properties, self.rows_per_part)
        return read_jdbc(self.spark, self.url, table, self.properties,
                         partition_column=self.split_columns.get(table),
                         num_partitions=self.num_partitions)

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.url, self.properties)


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse in a database reached over JDBC.

    Tables are expected to exist with their declared DDL; publishing conforms
    the rows, sets rejected rows aside as Parquet under ``quarantine_root``,
    and replaces the table's rows with a truncate and insert, keeping its DDL.
    """

    url: str
    properties: Mapping[str, str]
    quarantine_root: str
    num_partitions: int | None = None

    def publish(self, df: DataFrame, name: str):
        from larder.operators.conform import conform
        from larder.schemas import WAREHOUSE_CONTRACTS
        from larder.sinks.files import write_counted
        from larder.sinks.warehouse import PublishResult
        contract = WAREHOUSE_CONTRACTS.get(name)
        if contract is None:
            rows = write_counted(df, lambda out: write_jdbc(
                out, self.url, name, self.properties, num_partitions=self.num_partitions))
            return PublishResult(name, rows, 0)
        valid, rejected = conform(df, contract)
        set_aside = write_counted(rejected, lambda out: out.write.mode("overwrite").parquet(
            f"{self.quarantine_root.rstrip('/')}/{name}"))
        rows = write_counted(valid, lambda out: write_jdbc(
            out, self.url, name, self.properties, num_partitions=self.num_partitions))
        return PublishResult(name, rows, set_aside)
