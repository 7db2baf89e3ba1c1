"""Schema conformance: split rows into those a warehouse table accepts and the rest.

Rejected rows keep their input columns and gain ``reasons``, an array listing,
in input column order, ``null:<c>`` for a NULL in a required column,
``range:<c>`` for a value outside the INT range, ``length:<c>`` for text
over its ``VARCHAR`` limit (characters, not bytes; nothing is trimmed), and
``type:<c>`` for a value that does not convert to its declared type at all
(text in a DATE column, say), which would otherwise be published as NULL.

Both halves come from the same tests, so valid plus rejected is always the
input, row for row.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import INT_MAX, INT_MIN, TableContract


class Conformed(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def breaches(df: DataFrame, contract: TableContract) -> list[tuple[str, Column]]:
    """Every reason for which a row can break ``contract``, with its test."""
    declared = {c.name: c for c in contract.columns}
    checks: list[tuple[str, Column]] = []
    for name in df.columns:
        value = F.col(name)
        if name in declared or name in contract.also_required:
            checks.append((f"null:{name}", value.isNull()))
        column = declared.get(name)
        if column is None:
            continue
        if column.sql_type == "INT":
            source = df.schema[name].dataType
            number = value if isinstance(source, T.IntegralType) else value.try_cast("bigint")
            checks.append((f"range:{name}", ~number.between(INT_MIN, INT_MAX)))
        if column.max_length is not None:
            checks.append((f"length:{name}", F.char_length(value) > column.max_length))
        if _needs_type_check(df.schema[name].dataType, column.spark_type):
            checks.append((f"type:{name}",
                           value.isNotNull() & value.try_cast(column.spark_type).isNull()))
    return checks


def _needs_type_check(source: T.DataType, target: str) -> bool:
    """Whether a cast from ``source`` to ``target`` can fail on a non-NULL value.

    Integer narrowing is covered by the range check, and any value converts to text.
    """
    if source.simpleString().upper() == target or target == "STRING":
        return False
    return not (target == "INT" and isinstance(source, T.IntegralType))


def conform(df: DataFrame, contract: TableContract) -> Conformed:
    """Rows that fit ``contract`` (cast to its types, in its column order) and
    the rows that do not, with their reasons."""
    missing = [c for c in contract.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"{contract.name}: input lacks columns {missing}")
    checks = breaches(df, contract)
    # Plain tests, so that NULL and range checks reach the scan and skip row groups without rejects.
    broken = reduce(Column.__or__, [test for _, test in checks])
    valid = df.where(~F.coalesce(broken, F.lit(False))).select(
        [F.col(c.name).try_cast(c.spark_type).alias(c.name) for c in contract.columns])
    rejected = df.where(broken).withColumn(
        "reasons", F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in checks])))
    return Conformed(valid, rejected)
