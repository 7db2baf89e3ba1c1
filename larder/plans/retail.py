"""The retail load's configuration: lake layout, per-table rules and routing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.operators.refine import append_rows, drop_columns, drop_nulls, keep_since, remap

# Orders before this date never reach silver; the bound is fixed, not moving with the run date.
ORDER_CUTOFF = dt.date(2021, 2, 1)
# Seed rows added to the aisles and departments on the way to silver.
AISLE_SEEDS = [(1001, "new_aisle1"), (1002, "new_aisle2"), (1003, "new_aisle3")]
DEPARTMENT_SEEDS = [(101, "new_department1"), (102, "new_department2"),
                    (103, "new_department3")]
# Departments 1, 2 and 3 are recoded to the seeded departments 101, 102 and 103.
DEPARTMENT_RECODE = {1: 101, 2: 102, 3: 103}
# Source table names carry this prefix; rules and warehouse names use the rest.
SOURCE_PREFIX = "shop_"


@dataclass(frozen=True)
class Lake:
    """Folder layout of the lake."""

    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/db/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/db/{table}"

    def history(self, table: str) -> str:
        return f"{self.root}/history/{table}"

    def compacted(self, table: str) -> str:
        return f"{self.root}/compacted/{table}"

    def changes(self, name: str, run_date: dt.date) -> str:
        return f"{self.root}/changes/{name}/run_date={run_date.isoformat()}"

    def staging(self, label: str) -> str:
        return f"{self.root}/_staging/{label}"

    @property
    def feed_arrivals(self) -> str:
        return f"{self.root}/bronze/feed/arrivals"

    @property
    def feed_payloads(self) -> str:
        return f"{self.root}/bronze/feed/data"

    @property
    def feed_errors(self) -> str:
        return f"{self.root}/bronze/feed/errors"

    @property
    def feed_silver(self) -> str:
        return f"{self.root}/silver/oos"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def table_key(table: str, prefix: str = SOURCE_PREFIX) -> str:
    """``shop_orders`` -> ``orders``."""
    return table[len(prefix):] if table.startswith(prefix) else table


def target_table(table: str) -> str:
    """Orders publish as ``fact_orders``; every other table as ``dim_<name>``.

    A table of another schema keeps it in its name: ``archive.stores`` -> ``dim_archive_stores``.
    """
    key = table_key(table).replace(".", "_")
    return "fact_orders" if key == "orders" else f"dim_{key}"


def refine_orders(df: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Orders from the cutoff on; with ``keep_nulls=False`` lines with any NULL go."""
    since = keep_since(df, "order_date", ORDER_CUTOFF)
    return since if keep_nulls else drop_nulls(since)


RULES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "aisles": lambda df: append_rows(df, AISLE_SEEDS),
    "clients": lambda df: drop_columns(df, "location_area_id"),
    "departments": lambda df: append_rows(df, DEPARTMENT_SEEDS),
    "orders": refine_orders,
    "products": lambda df: remap(df, "department_id", DEPARTMENT_RECODE),
}


def refine_rule(table: str) -> Callable[[DataFrame], DataFrame]:
    """The silver rule of a table; tables without one pass through unchanged."""
    return RULES.get(table_key(table), lambda df: df)
