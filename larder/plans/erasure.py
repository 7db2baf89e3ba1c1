"""Erase people who ask for it from every stored copy of a table.

Files cannot be changed in place, so a copy is written anew without the rows.
Its other rows are staged first and stay there until the copy is whole again; a
run that stopped halfway is finished from them by the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import as_date
from larder.plans.retail import Lake, target_table
from larder.sinks.files import read_or_empty, write_parquet
from larder.sinks.warehouse import Warehouse
from larder.sources import bronze

REPORT = "layer STRING, run_date DATE, rows_removed BIGINT, rows_left BIGINT"
_READY = T.StructType([T.StructField("id", T.LongType())])


def _count(df: DataFrame) -> int:
    return df.agg(F.count("*")).first()[0]


def rewrite(spark: SparkSession, staging: str, read: Callable[[], DataFrame], write: Callable[[DataFrame], object],
            gone: DataFrame) -> tuple[int, int]:
    """Replace a copy by its rows whose key is not in ``gone``; rows removed and rows left."""
    kept, ready = f"{staging}/kept", f"{staging}/ready"

    def finish() -> None:
        rows = spark.read.parquet(kept)
        write(rows)
        write_parquet(spark.range(0), ready)
        write_parquet(spark.createDataFrame([], rows.schema), kept)

    if not read_or_empty(spark, ready, _READY).isEmpty():
        finish()
    removed = _count(read().join(gone, gone.columns, "left_semi"))
    if removed:
        write_parquet(read().join(gone, gone.columns, "left_anti").select(read().columns), kept)
        write_parquet(spark.range(1), ready)
        finish()
    return removed, _count(read())


def _dates(spark: SparkSession, path: str, column: str) -> list[dt.date]:
    """The dates that a dataset has folders for."""
    found = read_or_empty(spark, path, T.StructType([T.StructField(column, T.DateType())]))
    return sorted(r[0] for r in found.select(column).distinct().collect())


def erase(spark: SparkSession, lake: Lake, warehouse: Warehouse, table: str, gone: DataFrame,
          run_dates: Iterable[str | dt.date] = ()) -> DataFrame:
    """Erase the rows whose key is in ``gone`` (one column, the table's key) from all layers.

    Covers every bronze snapshot there is (``run_dates`` may name further ones that must exist),
    silver, warehouse and quarantine, which hold the last one, and the table's history,
    recorded changes and compacted snapshots if it has any.  Returns, per stored copy, the rows removed and the rows left.
    """
    name = target_table(table)
    root, silver, aside = lake.bronze(table), lake.silver(table), warehouse.quarantine_path(name)
    days = sorted({as_date(d) for d in run_dates} | set(bronze.snapshot_dates(spark, root)))
    report = []
    for day in days:
        report.append(("bronze", day, *rewrite(
            spark, lake.staging(f"{table}-{day.isoformat()}"), lambda: bronze.read_snapshot(spark, root, day),
            lambda rows: bronze.write_snapshot(rows, root, day), gone)))
    copies = [("silver", days[-1], silver), ("quarantine", days[-1], aside)]
    copies += [("history", d, f"{lake.history(table)}/as_of={d.isoformat()}") for d in _dates(spark, lake.history(table), "as_of")]
    copies += [("changes", d, lake.changes(name, d)) for d in _dates(spark, f"{lake.root}/changes/{name}", "run_date")]
    compacted = f"{lake.compacted(table)}/rows"
    copies += [("compacted", d, f"{compacted}/run_date={d.isoformat()}") for d in _dates(spark, compacted, "run_date")]
    for layer, day, path in copies:
        report.append((layer, day, *rewrite(
            spark, lake.staging(f"{table}-{layer}-{day.isoformat()}"), lambda: spark.read.parquet(path),
            lambda rows: write_parquet(rows, path), gone)))
    stored = _count(warehouse.table(name))
    # A table has two folders, and the one not in use holds superseded rows: both are written anew.
    for _ in range(2):
        rows = warehouse.table(name)
        left = warehouse.replace(rows.join(gone, gone.columns, "left_anti").select(rows.columns), name)
    report.append(("warehouse", days[-1], stored - left, left))
    return spark.createDataFrame(report, REPORT)
