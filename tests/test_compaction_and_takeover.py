"""Compacted snapshots and lakes taken over, on small tables and files that the tests make up."""

import datetime as dt
import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.plans import compaction, feed, takeover
from larder.plans.retail import Lake
from larder.sources import bronze

DAYS = [dt.date(2021, 11, d) for d in (15, 16, 17)]
ROWS = "aisle_id BIGINT, aisle STRING"
SNAPSHOTS = [[(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "Ä ")], [(1, "a"), (2, None), (3, "ä ")], [(1, "a"), (2, None), (None, "")] * 2]


@pytest.fixture()
def lake(spark, scratch):
    for day, rows in zip(DAYS, SNAPSHOTS):
        bronze.write_snapshot(spark.createDataFrame(rows, ROWS), Lake(scratch).bronze("t"), day)
    return Lake(scratch)


def check(spark, lake):
    for day, rows in zip(DAYS, SNAPSHOTS):
        assert Counter(map(tuple, compaction.restore(spark, lake, "t", day).collect())) == Counter(rows)
    assert {tuple(r) for r in compaction.summary(spark, lake, "t").collect()} == {
        (DAYS[0], 5, 5, 0), (DAYS[1], 3, 1, 3), (DAYS[2], 6, 4, 1)}


def test_every_snapshot_is_restored(spark, lake):
    for days in (DAYS[:1], DAYS, DAYS[1:]):
        compaction.compact(spark, lake, "t", days)
    check(spark, lake)
    stored = spark.read.parquet(f"{lake.compacted('t')}/rows")
    assert stored.where("aisle_id = 2").count() == 2  # when it appears and when it doubles


def test_a_stopped_run_is_finished(spark, lake, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(compaction, "add_entry", stop)
        with pytest.raises(RuntimeError):
            compaction.compact(spark, lake, "t", DAYS)
    assert compaction.summary(spark, lake, "t").isEmpty()
    compaction.compact(spark, lake, "t", DAYS)
    check(spark, lake)


def test_what_a_stopped_run_left_is_replaced(spark, lake):
    bronze.write_snapshot(bronze.read_snapshot(spark, lake.bronze("t"), DAYS[0]), lake.bronze("t"), DAYS[1])
    spark.createDataFrame([(9, "left", 1)], f"{ROWS}, copies BIGINT").write.parquet(f"{lake.compacted('t')}/rows/run_date={DAYS[1]}")
    compaction.compact(spark, lake, "t", DAYS[:2])
    assert Counter(map(tuple, compaction.restore(spark, lake, "t", DAYS[1]).collect())) == Counter(SNAPSHOTS[0])


def test_days_are_compared_in_one_exchange(spark):
    days = {day: spark.createDataFrame(rows, ROWS) for day, rows in zip(DAYS, SNAPSHOTS)}
    found = compaction.differences(spark.createDataFrame([], f"{ROWS}, copies BIGINT"), days)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert found.groupBy("run_date").agg({"copies": "sum"}).count() == 3


def test_checksums_tell_rows_apart(spark):
    def of(rows, copies=1):
        found = spark.createDataFrame(rows, "a BIGINT, b BIGINT")
        return tuple(found.agg(*compaction.checksum(found, F.lit(copies))).first())

    assert of([(1, None), (2, 3)]) == of([(2, 3), (1, None)]) != of([(None, 1), (2, 3)])
    assert of([(1, 2)], 2) == of([(1, 2), (1, 2)]) != of([(1, 2)])
    assert of([]) == (0, 0)


def test_dates_and_columns_that_do_not_fit_are_refused(spark, lake):
    compaction.compact(spark, lake, "t", DAYS[1:2])
    with pytest.raises(ValueError, match="earlier"):
        compaction.compact(spark, lake, "t", DAYS[:1])
    bronze.write_snapshot(spark.range(3), lake.bronze("t"), DAYS[2])
    with pytest.raises(ValueError, match="columns"):
        compaction.compact(spark, lake, "t", DAYS[2:])


def test_old_files_are_taken_over(spark, scratch):
    # Made-up files of two run dates; the second has an error file only.
    record = '[{"date": "2021-09-01", "product_id": 7}, {"date": "2021-09-01", "product_id": 7}, {"product_id": 8}]'
    files = {"feed/2021/2021_9/2021_9_1/2021-09-01.json": record,
             "feed/2021/2021_9/2021_9_1/Error_2021-09-01.json": '{"message": "no data"}',
             "feed/2021/2021_9/2021_9_12/Error_2021-09-12.json": '[1]',
             "orders/2021/2021_9/2021_9_1/part-0.csv": "id,name\n1,a\n2,\n",
             "orders/2021/2021_9/2021_9_1/part-1.csv": 'id,name\n3,"b,c"\n'}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/old/{name}"), exist_ok=True)
        with open(f"{scratch}/old/{name}", "w") as f:
            f.write(text)
    lake = Lake(f"{scratch}/lake")
    days = [dt.date(2021, 9, 1), dt.date(2021, 9, 12)]
    for _ in range(2):
        assert takeover.import_snapshots(spark, f"{scratch}/old/orders", lake, "t", "id BIGINT, name STRING") == days[:1]
        loads = takeover.import_feed(spark, f"{scratch}/old/feed", lake)
        assert [(d.run_date, d.status, d.rows) for d in loads] == [(days[0], "loaded", 1), (days[1], "no_data", 0)]
        assert sorted(r.run_date for r in feed.read_errors(spark, lake).collect()) == days
        assert [r.body for r in feed.read_payloads(spark, lake).collect()] == [record]
    rows = bronze.read_snapshot(spark, lake.bronze("t"), days[0]).collect()
    assert sorted(map(tuple, rows)) == [(1, "a"), (2, None), (3, "b,c")]


def test_unchanged_snapshots_are_imported_once(spark, scratch):
    # Made-up rows; the second import finds the same files, the third finds one more.
    lake, folder = Lake(f"{scratch}/lake"), f"{scratch}/old/2021/2021_9/2021_9_1"
    os.makedirs(folder)

    def load(name, text, opened=open):
        if text:
            with opened(f"{folder}/{name}", "wt") as f:
                f.write(text)
        takeover.import_snapshots(spark, f"{scratch}/old", lake, "t", "id BIGINT")
        written = bronze.snapshot_path(lake.bronze("t"), DAYS[0].replace(month=9, day=1))
        return sorted(os.listdir(written)), sorted(r.id for r in bronze.read_snapshot(spark, lake.bronze("t"), "2021-09-01").collect())

    first = load("a.csv", "id\n1\n2\n")
    assert first[1] == [1, 2] and load("", "") == first
    assert load("b.csv.gz", "id\n3\n", gzip.open)[1] == [1, 2, 3]
