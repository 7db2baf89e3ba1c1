"""Predict which clients order again within four weeks, so that the shop can win back the others.

What clients did in the latest four known weeks teaches a logistic regression how
past orders relate to coming back; the same features, four weeks later, then give
each client's probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = dt.timedelta(weeks=4)
HISTORY = dt.timedelta(weeks=26)
FEATURES = ["often", "lately", "idle"]


def client_habits(fact_orders: DataFrame, start: dt.date) -> DataFrame:
    """Per client with an order before ``start``: on how many days it ordered, and how long ago.

    Several orders of a day count once, so a large order of many lines weighs no more.
    ``recent`` tells whether the client ordered in the last four weeks.
    """
    days = fact_orders.where(F.col("order_date") < start).select("client_id", "order_date").distinct()
    since = lambda span: F.count(F.when(F.col("order_date") >= start - span, 1))
    return days.groupBy("client_id").agg(
        F.log1p(since(HISTORY)).alias("often"), F.log1p(since(2 * WINDOW)).alias("lately"),
        F.log1p(F.date_diff(F.lit(start), F.max("order_date"))).alias("idle"),
        (since(WINDOW) > 0).cast("double").alias("recent"))


def with_outcome(habits: DataFrame, fact_orders: DataFrame, start: dt.date) -> DataFrame:
    """``habits`` with ``returned``: 1 if the client ordered in the four weeks from ``start`` on, else 0."""
    coming = (F.col("order_date") >= start) & (F.col("order_date") < start + WINDOW)
    came = fact_orders.where(coming).select("client_id").distinct().withColumn("came", F.lit(1.0))
    return habits.join(came, "client_id", "left").withColumn("returned", F.coalesce("came", F.lit(0.0))).drop("came")


def return_probabilities(fact_orders: DataFrame, start: dt.date) -> DataFrame:
    """``client_id, probability, recent``: how likely each client orders in the four weeks from ``start`` on.

    Only orders before ``start`` are read.  Without any that are four weeks older there is
    nothing to learn from, and every client gets one half.
    """
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = fact_orders.where(F.col("order_date") < start)
    past = with_outcome(client_habits(known, start - WINDOW), known, start - WINDOW)
    habits = client_habits(known, start)
    if past.isEmpty():
        return habits.select("client_id", F.lit(0.5).alias("probability"), "recent")
    model = LogisticRegression(labelCol="returned", family="binomial", regParam=1e-3).fit(assemble.transform(past))
    # The model's formula as a column: the fitted model itself can't be sent to tasks once the
    # session has observed a metric, because its training summary holds the session.
    score = sum((F.lit(float(w)) * F.col(f) for w, f in zip(model.coefficients, FEATURES)), F.lit(model.intercept))
    return habits.select("client_id", (1 / (1 + F.exp(-score))).alias("probability"), "recent")


def errors(fact_orders: DataFrame, start: dt.date) -> DataFrame:
    """``prediction_error, share_error, repeat_error``: mean squared errors once the four weeks have passed.

    The plain predictions are the share of clients that ordered in the last four weeks, for
    everyone, and that each client does again what it did in them.
    """
    rows = with_outcome(return_probabilities(fact_orders, start), fact_orders, start)
    mean = lambda guess: F.avg(F.pow(guess - F.col("returned"), F.lit(2)))
    # The mean of (share - returned)^2, without a second pass for the share.
    share, returned = F.avg("recent"), F.avg("returned")
    return rows.agg(mean(F.col("probability")).alias("prediction_error"),
                    (share * share - 2 * share * returned + returned).alias("share_error"),
                    mean(F.col("recent")).alias("repeat_error"))
