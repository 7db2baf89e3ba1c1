"""Row and column transforms used on the way from bronze to silver.

Each is a pure ``DataFrame -> DataFrame`` function built from Catalyst
expressions, so projections collapse, filters reach the scan, and nothing
leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import as_date


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; names the frame does not have are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def keep_since(df: DataFrame, column: str, cutoff: str | dt.date) -> DataFrame:
    """Keep rows with ``column >= cutoff``; the bound is inclusive and NULLs go.

    The cutoff is a typed date literal, so the comparison is pushed into
    Parquet and CSV scans as a data filter.
    """
    return df.where(F.col(column) >= F.lit(as_date(cutoff)))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def remap(df: DataFrame, column: str, mapping: Mapping[object, object]) -> DataFrame:
    """Recode values of one column at once; other values, NULL included, stay.

    The recode is simultaneous: with ``{1: 2, 2: 3}`` a 1 becomes 2 and a 2
    becomes 3, never 1 -> 2 -> 3.  The column keeps its type and position.
    """
    if not mapping:
        return df
    source = F.col(column)
    dtype = df.schema[column].dataType
    expr: Column | None = None
    for old, new in mapping.items():
        branch_value = F.lit(new).cast(dtype)
        expr = (F.when(source == F.lit(old), branch_value) if expr is None
                else expr.when(source == F.lit(old), branch_value))
    return df.withColumn(column, expr.otherwise(source))


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``{target: source}`` in output order."""
    return df.select([F.col(src).alias(dst) for dst, src in columns.items()])


def append_rows(df: DataFrame, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Bag-union fixed rows onto a table, typed with the table's own schema.

    The seeds take the table's column types, so a BIGINT key stays BIGINT and
    the union is by name.  Keys the table already holds are not merged.  The
    seeds are literals over a one-row range, so the planner knows the table
    stays small and can still broadcast it in joins.
    """
    fields = df.schema.fields
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)])
               for r in rows]
    if not structs:
        return df
    seeds = df.sparkSession.range(1).select(F.inline(F.array(*structs)))
    return df.unionByName(seeds)


def dedup(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicates removed; NULLs compare equal (a partial and final hash aggregate)."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def repeat_rows(df: DataFrame, column: str, at_once: int = 100_000) -> DataFrame:
    """Every row as often as ``column`` says (1 or more), without that column.

    Copies are made ``at_once`` at a time, so that a very frequent row fits in memory.
    """
    return (df.withColumn("_done", F.explode(F.expr(f"sequence(0L, {column} - 1, {at_once}L)")))
            .withColumn("_copy", F.explode(F.expr(f"sequence(1L, least({at_once}L, {column} - _done))")))
            .drop(column, "_done", "_copy"))
