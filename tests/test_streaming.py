import datetime as dt

from larder.plans import feed as plan
from larder.plans.retail import Lake
from larder.schemas import FEED_RESPONSE_SCHEMA
from larder.streaming import feed as streaming

D1, D2 = dt.date(2021, 9, 1), dt.date(2021, 9, 2)
T0 = dt.datetime(2021, 9, 1, 14, 30)


def _batch(spark, rows):
    # Made-up feed responses: (response_id, run_date, page, minutes after T0, status, body).
    return spark.createDataFrame(
        [(i, d, p, T0 + dt.timedelta(minutes=m), s, b) for i, d, p, m, s, b in rows],
        FEED_RESPONSE_SCHEMA)


ARRIVALS = [
    [(1, D1, 0, 0, 200, '[{"date": "2021-09-01", "product_id": 1}, '
                        '{"date": "2021-08-31", "product_id": 2}]'),
     (2, D1, 1, 1, 502, "<html></html>")],
    [(3, D2, 0, 1440, 200, '[{"date": "2021-09-01", "product_id": 3}]'),
     (4, D1, 1, 1441, 200, '[{"date": "2021-09-01", "product_id": 1}]')],
    # A later fetch replaces page 0 of the first day; product 2 no longer counts.
    [(5, D1, 0, 2000, 200, '[{"date": "2021-09-01", "product_id": 5}]'),
     (6, D2, 1, 2001, 200, '{"message": "none"}')],
]


def test_stream_restart_matches_batch(spark, scratch):
    arrivals, lake = f"{scratch}/arrivals", Lake(f"{scratch}/lake")
    checkpoint = f"{scratch}/checkpoint"
    for rows in ARRIVALS[:2]:
        _batch(spark, rows).coalesce(1).write.mode("append").parquet(arrivals)
    streaming.start(spark, arrivals, lake, checkpoint).awaitTermination()
    _batch(spark, ARRIVALS[2]).coalesce(1).write.mode("append").parquet(arrivals)
    streaming.start(spark, arrivals, lake, checkpoint).awaitTermination()

    everything = _batch(spark, [r for rows in ARRIVALS for r in rows])
    batch_lake = Lake(f"{scratch}/batch")
    plan.load_days(spark, everything, batch_lake, [D1, D2])
    streamed = sorted(plan.read_silver(spark, lake).collect())
    assert streamed == sorted(plan.read_silver(spark, batch_lake).collect())
    assert sorted((r.date, r.product_id) for r in streamed) == [
        (D1, 1), (D1, 3), (D1, 5)]
    counts = {r.oos_date: r.products for r in streaming.read_counts(spark, lake).collect()}
    assert counts == {D1: 3}
    assert sorted(r.response_id for r in plan.read_errors(spark, lake).collect()) == [2, 6]
