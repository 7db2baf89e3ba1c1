"""Publish tables together, and hold back those that a broken source would empty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.plans.feed import oos_rename, read_silver
from larder.plans.retail import Lake, target_table
from larder.plans.steps import each
from larder.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Published:
    """``rows_after`` differs from ``rows_new`` where the table was held back."""

    table: str
    rows_before: int
    rows_new: int
    rejected: int
    held: bool

    @property
    def rows_after(self) -> int:
        return self.rows_before if self.held else self.rows_new


def publish_release(warehouse: Warehouse, frames: dict[str, DataFrame], least_share: float = 0.0) -> list[Published]:
    """Publish every frame to the warehouse table of its name, all as one release.

    Nothing changes for readers until the last table is written; then all switch together.
    A table is held back, and keeps its rows, if it would have fewer than ``least_share`` of
    the rows it has now.  Run again after a stop, it gives the same release.
    """
    names = list(frames)
    now = warehouse.release()
    staged = each("warehouse", names, lambda name: warehouse.stage(frames[name], name))
    out = []
    for name, new in zip(names, staged):
        before = now[name].rows if name in now else 0
        out.append(Published(name, before, new.rows, new.rejected, new.rows < least_share * before))
    warehouse.switch([s for s, p in zip(staged, out) if not p.held])
    return out


def silver_tables(spark: SparkSession, lake: Lake, tables: Sequence[str], feed: bool = False) -> dict[str, DataFrame]:
    """The silver rows of source tables, and of the feed, by the warehouse table they go to."""
    frames = {target_table(t): spark.read.parquet(lake.silver(t)) for t in tables}
    return frames | {"fact_oos": oos_rename(read_silver(spark, lake))} if feed else frames
