"""Returning clients and substitute products, on small tables that the tests make up."""

import collections
import datetime as dt
import os

import pytest

from larder.jobs import analytics as A
from larder.plans import reports, returning, views
from larder.sources.tables import ParquetDatabase

ORDERS = "order_id BIGINT, client_id INT, product_id INT, quantity INT, order_date DATE"
START = dt.date(2021, 11, 1)


def test_substitutes_by_brute_force(spark, data_dir):
    sample = os.path.join(data_dir, "odd")
    source = ParquetDatabase(spark, sample)
    orders = collections.defaultdict(set)
    for r in views.published_table(source, "shop_orders").collect():
        orders[r.client_id, r.order_date, r.order_id].add(r.product_id)
    out = {tuple(r) for r in views.published_fact_oos(source.read("feed_responses")).collect()}
    aisles = collections.defaultdict(set)
    for r in views.published_table(source, "shop_products").collect():
        aisles[r.product_id].add(r.aisle_id)
    missed, replaced, before = collections.Counter(), collections.Counter(), None
    for key in sorted(orders):
        if before and before[0] == key[0]:
            for gone in orders[before] - orders[key]:
                if (gone, key[1]) in out:
                    missed[gone] += 1
                    replaced.update((gone, new) for new in orders[key] - orders[before] if aisles[gone] & aisles[new])
        before = key
    want = {(a, b, n, missed[a]) for (a, b), n in replaced.items()}
    assert want and {tuple(r) for r in A.find_substitute_products(spark, sample).collect()} == want


def test_previous_order_of_the_same_day_and_of_earlier_days(spark):
    days = [START, START + dt.timedelta(days=3)]
    orders = spark.createDataFrame([(1, days[0], 5), (1, days[0], 7), (1, days[1], 2), (2, days[1], 1)],
                                   "client_id INT, order_date DATE, order_id BIGINT")
    got = {(r.order_date, r.order_id): tuple(r.previous) for r in reports.previous_orders(orders).collect()}
    assert got == {(days[0], 7): (days[0], 5), (days[1], 2): (days[0], 7)}


def test_prediction_beats_plain_ones(spark, data_dir):
    for size in ("sf0.001", "odd"):
        row = A.returning_client_errors(spark, os.path.join(data_dir, size)).first()
        assert row.prediction_error < min(row.share_error, row.repeat_error)


def test_later_orders_change_no_probability(spark):
    line = lambda client, days: (client, client, 1, 1, START + dt.timedelta(days=days))
    past = [line(c, -d) for c in range(1, 9) for d in range(1, 10 * c, 9)] + [line(9, -1)]
    frame = lambda rows: spark.createDataFrame(rows, ORDERS)
    # A model can be applied in a session that has observed metrics, too.
    guess = lambda rows: {r.client_id: r.probability for r in returning.return_probabilities(frame(rows), START).collect()}
    assert guess(past) == pytest.approx(guess(past + [line(3, 2), line(77, 0)]))
    assert set(guess(past)) == set(range(1, 10))


@pytest.mark.parametrize("days, want", [([], {}), ([-1], {1: 0.5}), ([-40], {1: 0.0}), ([-40, -3], {1: 1.0})])
def test_clients_with_little_to_learn_from(spark, days, want):
    rows = [(1, 1, 1, 1, START + dt.timedelta(days=d)) for d in days]
    got = returning.return_probabilities(spark.createDataFrame(rows, ORDERS), START).collect()
    assert {r.client_id: r.probability for r in got} == want


def test_only_lines_out_of_stock_are_compared_with_the_next_order(spark):
    # Made-up rows. Uniting all lines with those of the order before would exchange every line once more.
    orders = spark.createDataFrame([], "order_id long, client_id int, product_id int, quantity int, order_date date")
    oos = spark.createDataFrame([], "product_id int, oos_date date")
    products = spark.createDataFrame([], "product_id int, aisle_id int")
    plan = reports.substitute_products(orders, oos, products)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan
