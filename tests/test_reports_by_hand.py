"""Reports on a few rows whose answers are worked out by hand."""

import datetime as dt

import pytest

from larder.plans import forecast, reports

ORDERS = "order_id BIGINT, client_id INT, product_id INT, quantity INT, order_date DATE"
DAY = dt.date(2021, 9, 1)


def orders(spark, *rows):
    """``(order_id, product_id, quantity, days after the first)``."""
    return spark.createDataFrame([(o, 1, p, q, DAY + dt.timedelta(days=d)) for o, p, q, d in rows], ORDERS)


def test_products_bought_together(spark):
    lines = orders(spark, (1, 7, 1, 0), (1, 8, 0, 0), (1, 8, -1, 0), (2, 7, 1, 0), (2, 8, 1, 0), (2, 9, 1, 0), (3, 9, 1, 0), (4, 8, 1, 0))
    assert {tuple(r) for r in reports.products_bought_together(lines).collect()} == {
        (7, 8, 2, 2, 3, 2 * 4 / 6), (7, 9, 1, 2, 2, 1.0), (8, 9, 1, 3, 2, 4 / 6)}


def test_lost_units(spark):
    lines = orders(spark, (1, 7, 6, 0), (2, 7, 2, 1), (2, 7, 2, 1), (3, 7, 99, 9), (4, 8, 5, 0), (5, 9, 5, 0))
    out = spark.createDataFrame([(7, DAY + dt.timedelta(days=1))] * 2 + [(7, DAY + dt.timedelta(days=8))]
                                + [(8, DAY + dt.timedelta(days=d)) for d in range(3)], "product_id INT, oos_date DATE")
    got = {tuple(r) for r in reports.lost_units(lines, out, DAY, DAY + dt.timedelta(days=2)).collect()}
    assert got == {(7, 1, 2, 4, 6, -1.0), (8, 3, 0, 5, 0, None)}


def test_duplicate_clients(spark):
    names = {5: "Ana  Núñez", 3: " ana NUÑEZ\n", 9: "Ana Nunez", 4: "Nunez Ana", 6: "", 7: " \t", 8: "Paweł", 10: "Pawel"}
    clients = spark.createDataFrame(list(names.items()), "client_id INT, fullname STRING")
    assert {tuple(r) for r in reports.duplicate_clients(clients).collect()} == {(i, names[i], 3, 3) for i in (3, 5, 9)}


def test_forecast_uses_no_later_orders(spark):
    start = DAY + dt.timedelta(weeks=20)
    rows = [(k, p, p, 7 * w) for p in range(1, 9) for w in range(20) for k in (w * 10 + p,)]
    early = orders(spark, *rows)
    late = orders(spark, *rows, (999, 1, 500, 141), (1000, 77, 1, 141))
    first, second = ({(r.product_id, r.week_start): r.units for r in forecast.weekly_units(x, start).collect()} for x in (early, late))
    assert first == pytest.approx(second) and len(first) == 8 * 4
    assert min(w for _, w in first) == start and all(abs(units - p) < 0.3 * p for (p, _), units in first.items())
    one = forecast.weekly_units(orders(spark, (1, 1, 26, 0)), start).first()
    assert one.units == pytest.approx(1.0)
    assert forecast.weekly_units(early.where("order_id < 0"), start).isEmpty()
