"""Warehouse tables as lazily derived DataFrames.

Reports over the warehouse take its tables as DataFrames.  Where a job has
only the sources at hand, these functions derive exactly the rows the load
would publish, from the same rules and the same conformance check, without
writing the intermediate layers.  The bronze hop is lossless, so it is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.operators import feed as ops
from larder.operators.conform import conform
from larder.plans.feed import oos_rename
from larder.plans.retail import refine_rule, target_table
from larder.schemas import WAREHOUSE_CONTRACTS


def silver_table(source, table: str) -> DataFrame:
    """Rows the silver load writes for ``table``."""
    return refine_rule(table)(source.read(table))


def published_table(source, table: str) -> DataFrame:
    """Rows the warehouse load publishes for source ``table``."""
    contract = WAREHOUSE_CONTRACTS.get(target_table(table))
    refined = silver_table(source, table)
    return conform(refined, contract).valid if contract else refined


def silver_oos(responses: DataFrame) -> DataFrame:
    """Silver out-of-stock rows of every run date, from the raw feed responses."""
    return ops.refine_records(ops.parse_records(ops.latest_payloads(responses)))


def published_fact_oos(responses: DataFrame) -> DataFrame:
    """``fact_oos`` as the feed load publishes it from the whole silver history."""
    return conform(oos_rename(silver_oos(responses)), WAREHOUSE_CONTRACTS["fact_oos"]).valid
