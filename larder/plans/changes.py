"""Bring a warehouse table from one snapshot to the next by what changed between them.

Order lines have no key, so a change is a combination of values that occurs a
different number of times before and after.  Changes state both numbers, not
their difference; applying them twice is therefore the same as once.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import as_date
from larder.operators.conform import conform
from larder.operators.refine import repeat_rows
from larder.plans.retail import Lake, refine_rule, target_table
from larder.schemas import WAREHOUSE_CONTRACTS
from larder.sinks.files import write_parquet
from larder.sinks.warehouse import Warehouse
from larder.sources import bronze

#: Copies of one line that are made at a time, so that a very frequent one fits in memory.
COPIES = 100_000


class Changed(NamedTuple):
    changes: DataFrame
    added: int
    removed: int


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that do not occur equally often, with ``rows_before`` and ``rows_after``.

    Rows are dealt out by their first column: lines of one order are alike and take little room together.
    """
    sides = before.withColumn("_after", F.lit(0)).union(after.withColumn("_after", F.lit(1)))
    return (sides.repartition(before.columns[0]).groupBy(*before.columns)
            .agg(F.sum(1 - F.col("_after")).cast("long").alias("rows_before"), F.sum("_after").cast("long").alias("rows_after"))
            .where("rows_before != rows_after"))


def with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` with every changed combination as often as it occurs afterwards.

    No column may hold a NULL, as in every declared warehouse table.
    """
    wanted = repeat_rows(changes.where("rows_after > 0"), "rows_after", COPIES)
    return stored.join(changes, stored.columns, "left_anti").union(wanted.select(stored.columns))


def load_changes(spark: SparkSession, lake: Lake, warehouse: Warehouse, table: str,
                 earlier: str | dt.date, later: str | dt.date) -> Changed:
    """Bring the warehouse table of ``table`` from the snapshot ``earlier`` to ``later``.

    The changes are kept in the lake before they are applied.  Nothing is written to the
    warehouse if there are none.  Returns them with the rows added and removed.
    """
    name = target_table(table)

    def published(day: str | dt.date) -> DataFrame:
        snapshot = bronze.read_snapshot(spark, lake.bronze(table), day)
        return conform(refine_rule(table)(snapshot), WAREHOUSE_CONTRACTS[name]).valid

    path = lake.changes(name, as_date(later))
    write_parquet(row_changes(published(earlier), published(later)), path)
    changes = spark.read.parquet(path)
    more = F.col("rows_after") - F.col("rows_before")
    total = changes.agg(F.sum(F.greatest(more, F.lit(0))).alias("added"), F.sum(F.greatest(-more, F.lit(0))).alias("removed")).first()
    if total.added is not None:
        warehouse.replace(with_changes(warehouse.table(name), changes), name)
    return Changed(changes, total.added or 0, total.removed or 0)
