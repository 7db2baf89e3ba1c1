"""Run a load's steps side by side, and remember those that are finished.

A load that stops can be started again: steps that finished before the stop are
not repeated, and their row counts are taken from the record.  When a load is complete
its record is closed, so that loading the same date once more does all of it anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sinks.ledger import add_entry, read_entries

#: ``attempt`` counts the complete loads before; a NULL ``step`` closes a record.
STEP = T.StructType([
    T.StructField("load", T.StringType()), T.StructField("attempt", T.LongType()), T.StructField("step", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("note", T.StringType())])


class LoadError(RuntimeError):
    """A table failed in one layer of the load."""


def each(stage: str, names: Sequence[str], step: Callable[[str], object], parallel: int = 8) -> list:
    """Run ``step`` for every table of one layer; return results in their order.

    Tables of a layer are independent, so their Spark jobs are submitted from
    several threads and share the cluster; the layer ends when all are done.
    The first failure is raised, naming its table and layer.
    """
    if not names:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        futures = [pool.submit(step, name) for name in names]
        out = []
        for name, future in zip(names, futures):
            try:
                out.append(future.result())
            except Exception as exc:
                raise LoadError(f"{stage} load of table {name!r} failed: {exc}") from exc
    return out


@dataclass(frozen=True)
class Progress:
    """The finished steps of one load, kept under ``root``."""

    spark: SparkSession
    root: str
    load: str

    def _entries(self):
        return read_entries(self.spark, self.root, STEP).where(F.col("load") == self.load)

    def attempt(self) -> int:
        """How many times this load was completed before."""
        return self._entries().where("step is null").count()

    def finished(self, attempt: int) -> dict[tuple[str, str], tuple[int, str | None]]:
        """Rows and note of every finished step of an attempt, by step and name."""
        found = self._entries().where((F.col("attempt") == attempt) & F.col("step").isNotNull())
        return {(r.step, r.name): (r.rows, r.note) for r in found.collect()}

    def finish(self, attempt: int, step: str, results: Sequence[tuple[str, int, str | None]]) -> None:
        add_entry(self.spark, self.root, [(self.load, attempt, step, *r) for r in results], STEP)

    def close(self, attempt: int) -> None:
        add_entry(self.spark, self.root, [(self.load, attempt, None, None, None, None)], STEP)


def progress(spark: SparkSession, lake_root: str, load: str, *dates: dt.date) -> Progress:
    return Progress(spark, f"{lake_root}/_steps", " ".join([load, *(d.isoformat() for d in dates)]))
