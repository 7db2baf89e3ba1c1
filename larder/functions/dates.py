"""Date expressions: lake folder keys and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lake folders are keyed year / year_month / year_month_day, not zero-padded.
RUN_DATE_PATH_FORMAT = "yyyy/yyyy_M/yyyy_M_d"


def run_date_path(run_date: Column | str) -> Column:
    """``2021-09-01`` -> ``'2021/2021_9/2021_9_1'``."""
    return F.date_format(F.col(run_date) if isinstance(run_date, str) else run_date,
                         RUN_DATE_PATH_FORMAT)


def with_run_date(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    """``df`` with its run date and that date's lake folder key added as columns."""
    d = F.lit(as_date(run_date))
    return df.withColumn("run_date", d).withColumn("run_date_path", run_date_path(d))


def run_date_keys(run_date: Column | str) -> dict[str, Column]:
    """The three folder levels of a run date, as separate partition columns."""
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    return {
        "y": F.date_format(d, "yyyy"),
        "y_m": F.date_format(d, "yyyy_M"),
        "y_m_d": F.date_format(d, "yyyy_M_d"),
    }


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_columns(d: Column) -> list[Column]:
    """The fourteen calendar attributes of the time dimension, in declared order.

    A name reads as "position of the first unit within the second": DayWeek is
    Monday 1 to Sunday 7, DayQuarter counts days from the quarter's start,
    WeekMonth and WeekQuarter count seven-day blocks, WeekYear is the ISO week.
    """
    day_quarter = F.datediff(d, F.trunc(d, "quarter")) + 1
    day_month = F.dayofmonth(d)
    return [
        d.alias("action_date"),
        (F.weekday(d) + 1).cast("int").alias("DayWeek"),
        day_month.cast("int").alias("DayMonth"),
        day_quarter.cast("int").alias("DayQuarter"),
        F.dayofyear(d).cast("int").alias("DayYear"),
        F.date_format(d, "EEEE").alias("DayName"),
        (F.floor((day_month - 1) / 7) + 1).cast("int").alias("WeekMonth"),
        (F.floor((day_quarter - 1) / 7) + 1).cast("int").alias("WeekQuarter"),
        F.weekofyear(d).cast("int").alias("WeekYear"),
        (((F.month(d) - 1) % 3) + 1).cast("int").alias("MonthQuarter"),
        F.month(d).cast("int").alias("MonthYear"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).cast("int").alias("QuarterYear"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("QuarterName"),
        F.year(d).cast("int").alias("Year"),
    ]


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive (the ``dim_time`` table).

    Dates come from ``spark.range``, so a long calendar is generated in
    parallel rather than exploded from one array in one task.
    """
    first, last = as_date(start), as_date(end)
    days = max(0, (last - first).days + 1)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(0, days).select(*calendar_columns(d))
