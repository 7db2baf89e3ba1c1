import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from larder.operators import feed as ops
from larder.plans import feed as plan
from larder.plans.retail import Lake
from larder.schemas import FEED_RESPONSE_SCHEMA
from larder.sinks.warehouse import Warehouse

R = '{"date": "2021-09-01", "product_id": 1}'
DAY = dt.date(2021, 9, 1)
T0 = dt.datetime(2021, 9, 1, 14, 30)


def responses(spark, rows):
    # Made-up feed responses: (response_id, run_date, page, minutes after T0, status, body).
    return spark.createDataFrame(
        [(i, d, p, T0 + dt.timedelta(minutes=m), s, b) for i, d, p, m, s, b in rows],
        FEED_RESPONSE_SCHEMA)


def test_classify(spark):
    bodies = [(200, "[]", "data"), (200, f"[{R}]", "data"), (200, '{"message": "none"}', "error"),
              (200, '{"message": null}', "error"), (401, '{"error": "denied"}', "error"),
              (502, "<html>bad gateway</html>", "error"), (200, '{"a": 1}', "data"),
              (200, "not json", "error"), (200, f"[{R}] oops", "error"), (200, "1,2", "error"),
              (200, "", "error"), (200, "null", "data")]
    df = responses(spark, [(i, DAY, 0, i, s, b) for i, (s, b, _) in enumerate(bodies)])
    got = [r.outcome for r in ops.classify(df).orderBy("response_id").collect()]
    assert got == [o for _, _, o in bodies]


def test_parse_records(spark):
    body = ('[{"date": "2021-09-01", "product_id": 1}, {"product_id": 2, "date": "2021-09-01",'
            ' "qty_left": 0}, {"date": "2021-09-01"}, {"date": "nope", "product_id": 3},'
            ' {"date": "2021-02-30", "product_id": 4}, {"date": "2021-09-01", "product_id": "5"},'
            ' {"date": "2021-09-01", "product_id": 99999999999999999999},'
            ' {"date": "2021-09-01", "product_id": 3000000000},'
            ' {"date": "2021-9-1", "product_id": 6}, {"date": "2021-09-01", "product_id": null},'
            ' {"date": "2021-09-01", "product_id": 1}]')
    payloads = spark.createDataFrame([(DAY, 0, 1, body), (DAY, 1, 2, "[]"), (DAY, 2, 3, R)],
                                     "run_date DATE, page INT, response_id BIGINT, body STRING")
    got = [(r.date, r.product_id) for r in ops.parse_records(payloads).orderBy("response_id")
           .collect()]
    assert got == [(DAY, 1), (DAY, 2), (DAY, None), (None, 3), (None, 4), (DAY, None), (DAY, None),
                   (DAY, 3000000000), (None, 6), (DAY, None), (DAY, 1), (DAY, 1)]
    rejected = ops.quarantine_records(ops.parse_records(payloads))
    assert rejected.where(F.array_contains("reasons", "range:product_id")).count() == 1


def _workspace(spark, scratch):
    lake = Lake(scratch)
    return lake, Warehouse(spark, lake.warehouse, database="wh_" + scratch.rsplit("-", 1)[-1])


def test_day_load_is_idempotent_and_latest_payload_wins(spark, scratch):
    lake, wh = _workspace(spark, scratch)
    feed = responses(spark, [
        (1, DAY, 0, 0, 200, f"[{R}, {R}]"),
        (2, DAY, 1, 0, 200, '[{"date": "2021-08-31", "product_id": 7}]'),
        (3, DAY, 1, 60, 502, "<html></html>"),
        (4, DAY, 0, 90, 200, '[{"date": "2021-09-01", "product_id": 8}]'),
        (5, DAY, 0, 120, 200, '{"message": null}'),
    ])
    first = plan.daily_load(spark, feed, lake, wh, DAY)
    again = plan.daily_load(spark, feed, lake, wh, DAY)
    assert first.status == again.status == "loaded"
    silver = sorted((r.date, r.product_id) for r in plan.read_silver(spark, lake).collect())
    assert silver == [(dt.date(2021, 8, 31), 7), (DAY, 8)]
    assert sorted(r.response_id for r in plan.read_payloads(spark, lake).collect()) == [2, 4]
    assert sorted(r.response_id for r in plan.read_errors(spark, lake).collect()) == [3, 5]
    assert wh.table("fact_oos").count() == 2


def test_day_without_payload_clears_silver(spark, scratch):
    lake, wh = _workspace(spark, scratch)
    plan.daily_load(spark, responses(spark, [(1, DAY, 0, 0, 200, f"[{R}]")]), lake, wh, DAY)
    lake2 = Lake(scratch + "/other")
    assert plan.read_silver(spark, lake2).count() == 0
    day = plan.refine(spark, lake, [dt.date(2021, 9, 2)])[0]
    assert day.status == "no_data" and day.rows == 0
    assert plan.read_silver(spark, lake).count() == 1


def test_backfill_equals_days_in_any_order(spark, scratch):
    rows = [(i, DAY + dt.timedelta(days=i % 3), i, i, 200,
             f'[{{"date": "2021-09-0{1 + i % 3}", "product_id": {i}}}]') for i in range(6)]
    feed = responses(spark, rows)
    lake_a, wh_a = _workspace(spark, scratch + "-a")
    plan.backfill(spark, feed, lake_a, wh_a, DAY, DAY + dt.timedelta(days=2))
    lake_b, wh_b = _workspace(spark, scratch + "-b")
    for offset in (2, 0, 1, 0):
        plan.daily_load(spark, feed, lake_b, wh_b, DAY + dt.timedelta(days=offset))
    assert sorted(wh_a.table("fact_oos").collect()) == sorted(wh_b.table("fact_oos").collect())
    assert wh_a.table("fact_oos").count() == 6


def test_literal_modes_append_and_keep_incomplete(spark, scratch):
    lake = Lake(scratch)
    feed = responses(spark, [(1, DAY, 0, 0, 200, f'[{R}, {{"date": "2021-09-01"}}]')])
    plan.land(spark, feed, lake)
    plan.refine(spark, lake, [DAY], mode="append", drop_incomplete=False)
    plan.refine(spark, lake, [DAY], mode="append", drop_incomplete=False)
    rows = sorted(plan.read_silver(spark, lake).collect(), key=repr)
    assert len(rows) == 4 and sum(r.product_id is None for r in rows) == 2
    plan.refine(spark, lake, [DAY])
    assert [(r.date, r.product_id) for r in plan.read_silver(spark, lake).collect()] == [(DAY, 1)]


def test_long_bodies_and_exact_times_survive_landing(spark, scratch):
    # A made-up page of 25 million characters, most of them spaces between two records.
    body = f'[{R}, {" " * 25_000_000}{{"date": "2021-09-01", "product_id": 2}}]'
    at = T0.replace(microsecond=123456)
    lake = Lake(scratch)
    plan.land(spark, spark.createDataFrame([(1, DAY, 0, at, 200, body)], FEED_RESPONSE_SCHEMA), lake)
    (row,) = plan.read_payloads(spark, lake).collect()
    assert row.body == body and row.fetched_at == at
    plan.refine(spark, lake, [DAY])
    assert {r.product_id for r in plan.read_silver(spark, lake).collect()} == {1, 2}


def test_counts_survive_a_stop_between_silver_and_counts(spark, scratch, monkeypatch):
    from larder.streaming import feed as stream
    lake = Lake(scratch)
    stream.apply_batch(spark, responses(spark, [(1, DAY, 0, 0, 200, f"[{R}]")]), lake, 0)
    assert [tuple(r) for r in stream.read_counts(spark, lake).collect()] == [(DAY, 1)]
    emptied = responses(spark, [(2, DAY, 0, 5, 200, "[]")])
    with monkeypatch.context() as stop:
        stop.setattr(stream, "counts_path", lambda lake: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream.apply_batch(spark, emptied, lake, 1)
    stream.apply_batch(spark, emptied, lake, 1)
    assert stream.read_counts(spark, lake).isEmpty()


def test_a_stop_while_a_day_is_replaced_loses_no_page(spark, scratch):
    lake = Lake(scratch)
    plan.land(spark, responses(spark, [(1, DAY, 0, 0, 200, f"[{R}]"), (2, DAY, 1, 0, 502, "<html></html>")]), lake)
    # What a stop between removing the old day folder and moving in the new one leaves.
    shutil.rmtree(lake.feed_payloads)
    later = responses(spark, [(3, DAY, 1, 5, 200, "[]")])
    for _ in range(2):
        assert plan.land(spark, later, lake) == (2, 1)
    assert sorted(r.response_id for r in plan.read_payloads(spark, lake).collect()) == [1, 3]
    assert [r.response_id for r in plan.read_errors(spark, lake).collect()] == [2]


def test_a_repeated_key_reaches_silver_in_any_session(spark, scratch):
    # Made-up pages: a key given twice counts with its last value, also beside things that are no records.
    twice = '{"date": "2021-08-01", "date": "2021-09-01", "product_id": 4, "product_id": 5}'
    feed = responses(spark, [(1, DAY, 0, 0, 200, f"[{R}, {twice}]"), (2, DAY, 1, 0, 200, twice.replace("5", "6")),
                             (3, DAY, 2, 0, 200, f'[7, "x", null, {twice.replace("5", "8")}]')])
    lake = Lake(scratch)
    for allowed in ("false", "true"):
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
        assert [r.outcome for r in ops.classify(feed).collect()] == ["data"] * 3
        plan.load_days(spark, feed, lake, [DAY])
        assert sorted(r.product_id for r in plan.read_silver(spark, lake).collect()) == [1, 5, 6, 8]
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")


def test_losing_bodies_are_not_shuffled(spark, scratch):
    feed = responses(spark, [(i, DAY, i % 2, i, 200, f"[{R}]") for i in range(6)])
    feed.write.parquet(f"{scratch}/stored")
    latest = ops.latest_by_key(spark.read.parquet(f"{scratch}/stored"))
    assert sorted(r.response_id for r in latest.collect()) == [4, 5]
    plan_text = latest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    (_, shuffled) = plan_text.split("Exchange hashpartitioning")  # what lies below the only shuffle
    assert "body" not in shuffled


def test_a_fetched_date_is_never_requested_again(spark, scratch, monkeypatch):
    lake, notes = Lake(scratch), f"{scratch}/notes"
    fetch = lambda end, **options: plan.fetch_new_days(
        spark, lake, "2021-09-01", end, transport="tests.feed_stand_in:NotedFeed", notes=notes, **options)
    land = plan.land
    with monkeypatch.context() as stop:
        stop.setattr(plan, "land", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fetch("2021-09-03")
    assert fetch("2021-09-03").count() == 3  # fetched before, landed now
    assert fetch("2021-09-05").count() == 2
    assert fetch("2021-09-05").isEmpty() and plan.land is land
    assert {day: len(os.listdir(f"{notes}/{day}")) for day in os.listdir(notes)} == {f"2021-09-0{i}": 1 for i in range(1, 6)}
    assert sorted(r.run_date.day for r in plan.read_payloads(spark, lake).collect()) == [1, 2, 3, 4, 5]


def test_a_stopped_backfill_goes_on_where_it_was(spark, scratch, monkeypatch):
    lake, wh = _workspace(spark, scratch)
    feed = responses(spark, [(i, DAY + dt.timedelta(days=i), 0, 0, 200, f"[{R}]") for i in range(5)])
    load, asked = plan.load_days, []

    def noted(spark, responses, lake, days):
        asked.append([d.day for d in days])
        return load(spark, responses, lake, days) if len(asked) != 2 else 1 / 0

    monkeypatch.setattr(plan, "load_days", noted)
    run = lambda: plan.backfill(spark, feed, lake, wh, DAY, DAY + dt.timedelta(days=5), days_per_step=2)
    with pytest.raises(ZeroDivisionError):
        run()
    done = run()
    assert asked == [[1, 2], [3, 4], [3, 4], [5, 6]]
    assert [(d.run_date.day, d.status, d.rows) for d in done] == [(i, "loaded", 1) for i in range(1, 6)] + [(6, "no_data", 0)]
    assert wh.table("fact_oos").count() == 5
