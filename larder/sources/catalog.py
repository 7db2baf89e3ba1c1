"""Table discovery from a database catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")


def list_tables(catalog: DataFrame, table_type: str = "BASE TABLE",
                system_schemas: Sequence[str] = SYSTEM_SCHEMAS) -> DataFrame:
    """Base tables outside the system schemas, one row per (table_schema, table_name).

    Comparisons are exact (case and spaces count).  Names stay whole, commas
    included, and an empty catalog gives no rows.
    """
    keep = (F.col("table_type") == F.lit(table_type)) & ~F.col("table_schema").isin(
        list(system_schemas))
    return catalog.where(keep).select("table_schema", "table_name").dropDuplicates()


def table_names(tables: DataFrame, default_schema: str = "public") -> list[str]:
    """The discovered names on the driver, for one load per table.

    A table outside ``default_schema`` is named with its schema (``archive.shop_orders``),
    so equal names in two schemas are read, and stored, apart.  The catalog lists
    tables, not rows, so this collect is bounded by the number of tables in the database.
    """
    return sorted({r.table_name if r.table_schema == default_schema else f"{r.table_schema}.{r.table_name}"
                   for r in tables.select("table_schema", "table_name").collect()})
