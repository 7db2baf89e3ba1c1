"""Declared shapes: the warehouse tables, the expected source tables and the feed.

The warehouse types come from the warehouse DDL: ``INT`` and ``BIGINT`` keys,
``VARCHAR(n)`` text and ``DATE``, every column ``NOT NULL``.  Parquet cannot
store ``NOT NULL`` or a length limit, so the publish step checks both
(:func:`larder.operators.conform.conform`) before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

INT_MIN = -2147483648
INT_MAX = 2147483647


@dataclass(frozen=True)
class Column:
    name: str
    sql_type: str  # "INT", "BIGINT", "DATE" or "VARCHAR(n)"

    @property
    def max_length(self) -> int | None:
        if self.sql_type.startswith("VARCHAR("):
            return int(self.sql_type[len("VARCHAR("):-1])
        return None

    @property
    def spark_type(self) -> str:
        return "STRING" if self.max_length is not None else self.sql_type


@dataclass(frozen=True)
class TableContract:
    """A warehouse table: ordered columns, distribution key, and extra input
    columns that must be present (not NULL) although they are not published.

    ``buckets`` is set for tables that stay small; others take the warehouse's count.
    """

    name: str
    columns: tuple[Column, ...]
    key: str
    also_required: tuple[str, ...] = field(default=())
    buckets: int | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def spark_schema(self) -> T.StructType:
        """The columns as Spark reads them back: text without its length limit."""
        return T.StructType.fromDDL(", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns))

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.name}` {c.sql_type} NOT NULL" for c in self.columns)


def _cols(*pairs: tuple[str, str]) -> tuple[Column, ...]:
    return tuple(Column(n, t) for n, t in pairs)


# The warehouse DDL: table, columns in declared order, distribution key.
WAREHOUSE_CONTRACTS: dict[str, TableContract] = {
    "dim_aisles": TableContract(
        "dim_aisles", _cols(("aisle_id", "INT"), ("aisle", "VARCHAR(51)")), "aisle_id",
        buckets=1),
    "dim_clients": TableContract(
        "dim_clients", _cols(("client_id", "INT"), ("fullname", "VARCHAR(127)")), "client_id"),
    "dim_departments": TableContract(
        "dim_departments", _cols(("department_id", "INT"), ("department", "VARCHAR(51)")),
        "department_id", buckets=1),
    "dim_products": TableContract(
        "dim_products",
        _cols(("product_id", "INT"), ("product_name", "VARCHAR(127)"), ("aisle_id", "INT"),
              ("department_id", "INT")),
        "product_id"),
    "dim_time": TableContract(
        "dim_time",
        _cols(("action_date", "DATE"), ("DayWeek", "INT"), ("DayMonth", "INT"),
              ("DayQuarter", "INT"), ("DayYear", "INT"), ("DayName", "VARCHAR(16)"),
              ("WeekMonth", "INT"), ("WeekQuarter", "INT"), ("WeekYear", "INT"),
              ("MonthQuarter", "INT"), ("MonthYear", "INT"), ("MonthName", "VARCHAR(16)"),
              ("QuarterYear", "INT"), ("QuarterName", "VARCHAR(16)"), ("Year", "INT")),
        "action_date", buckets=1),
    "fact_orders": TableContract(
        "fact_orders",
        _cols(("order_id", "BIGINT"), ("client_id", "INT"), ("product_id", "INT"),
              ("quantity", "INT"), ("order_date", "DATE")),
        "client_id",
        also_required=("store_id",)),
    "fact_oos": TableContract(
        "fact_oos", _cols(("product_id", "INT"), ("oos_date", "DATE")), "product_id"),
}


# Column types each shop source table is expected to have, by name.
# A table missing here (stores) has no expectation and is loaded as it is.
EXPECTED_SOURCE_TYPES: dict[str, dict[str, str]] = {
    "shop_aisles": {"aisle_id": "BIGINT", "aisle": "STRING"},
    "shop_departments": {"department_id": "BIGINT", "department": "STRING"},
    "shop_clients": {"client_id": "BIGINT", "fullname": "STRING", "location_area_id": "BIGINT"},
    "shop_products": {"product_id": "BIGINT", "product_name": "STRING", "aisle_id": "BIGINT",
                      "department_id": "BIGINT"},
    "shop_orders": {"order_id": "BIGINT", "product_id": "BIGINT", "client_id": "BIGINT",
                    "store_id": "BIGINT", "quantity": "INT", "order_date": "DATE"},
}


# One out-of-stock record of the feed, as typed in silver.
FEED_RECORD_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("product_id", T.LongType()),
])

# One HTTP response of the feed, as fetched and as landed in bronze.
FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
