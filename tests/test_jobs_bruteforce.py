"""Jobs without expected-result SQL, checked against plain Python over the same rows."""

import collections
import datetime as dt
import math
import os

import pytest

from larder.jobs import analytics as A
from larder.jobs import feed as FD
from larder.plans import reports, views
from larder.sources.tables import ParquetDatabase


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "odd")


def _fact_oos(spark, sample):
    return views.published_fact_oos(ParquetDatabase(spark, sample).read("feed_responses")).collect()


def test_oos_episodes_by_brute_force(spark, sample):
    days = collections.defaultdict(set)
    for r in _fact_oos(spark, sample):
        days[r.product_id].add(r.oos_date)
    want = set()
    for product, dates in days.items():
        for d in dates:
            if d - dt.timedelta(days=1) not in dates:
                end = d
                while end + dt.timedelta(days=1) in dates:
                    end += dt.timedelta(days=1)
                want.add((product, d, end, (end - d).days + 1))
    got = {tuple(r) for r in A.oos_episodes(spark, sample).collect()}
    assert got == want


def test_product_oos_days_by_brute_force(spark, sample):
    rows = _fact_oos(spark, sample)
    per = collections.defaultdict(list)
    for r in rows:
        per[r.product_id].append(r.oos_date)
    want = {(p, len(set(d)), len(d), min(d), max(d)) for p, d in per.items()}
    assert {tuple(r) for r in A.product_oos_days(spark, sample).collect()} == want


def test_quantity_percentiles_meet_rank_bound(spark, sample):
    db = ParquetDatabase(spark, sample)
    fact = views.published_table(db, "shop_orders").collect()
    dept = {}
    for r in views.published_table(db, "shop_products").collect():
        dept.setdefault(r.product_id, []).append(r.department_id)
    per = collections.defaultdict(list)
    for r in fact:
        for d in dept.get(r.product_id, []):
            per[d].append(r.quantity)
    got = {r.department_id: r for r in
           A.approx_quantity_percentiles_by_department(spark, sample).collect()}
    assert set(got) == set(per)
    for d, values in per.items():
        values.sort()
        n = len(values)
        assert got[d].lines == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - math.ceil(q * n)) <= 0.01 * n for r in ranks)


def test_approx_distinct_clients_within_five_percent(spark, sample):
    fact = views.published_table(ParquetDatabase(spark, sample), "shop_orders").collect()
    exact = collections.defaultdict(set)
    for r in fact:
        exact[(r.order_date.year, r.order_date.month)].add(r.client_id)
    got = {(r.year, r.month): r.clients for r in
           A.approx_distinct_clients_per_month(spark, sample).collect()}
    assert set(got) == set(exact)
    for key, clients in exact.items():
        assert abs(got[key] - len(clients)) <= 0.05 * len(clients)


def test_late_records_report_adds_up(spark, sample):
    report = FD.late_feed_records_report(spark, sample).collect()
    assert report
    for r in report:
        assert r.early_rows + r.same_day_rows + r.later_rows == r.rows


def test_refetch_diffs_pick_first_and_latest(spark, sample):
    rows = ParquetDatabase(spark, sample).read("feed_responses").collect()
    diffs = {(r.run_date, r.page): r for r in FD.feed_refetch_diffs(spark, sample).collect()}
    by_id = {r.response_id: r for r in rows}
    for key, d in diffs.items():
        first, latest = by_id[d.first_response_id], by_id[d.latest_response_id]
        assert (first.run_date, first.page) == key == (latest.run_date, latest.page)
        assert (first.fetched_at, first.response_id) < (latest.fetched_at, latest.response_id)
        assert d.same_body == (first.body == latest.body)


def test_order_lines_are_not_sorted_to_find_missing_ids(spark):
    # A client with very many lines would be sorted in one task.
    day = dt.date(2021, 9, 1)
    lines = spark.createDataFrame([(1, 42, 5, day, 1)] * 3 + [(2, 9, 6, day, 1)], "order_id BIGINT, client_id INT, product_id INT, order_date DATE, quantity INT")
    products, clients = spark.createDataFrame([(5,)], "product_id INT"), spark.createDataFrame([(9,)], "client_id INT")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = reports.orphan_order_references(lines, products, clients)
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [(1, 42, 5, day, False, True)] * 3 + [(2, 9, 6, day, True, False)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
