"""Connector logic without a server: the feed protocol and the JDBC split."""

import datetime as dt
import io
import json
from types import SimpleNamespace

import duckdb
import pytest
from larder.sources import feed, jdbc
from larder.sources.catalog import list_tables


class _Response(io.BytesIO):
    def __init__(self, status, body):
        super().__init__(body.encode())
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_protocol(monkeypatch):
    calls = []
    # Made-up credentials, token and pages standing in for the feed's answers.
    pages = {0: '[{"date": "2021-09-01", "product_id": 1}]', 1: "[]"}

    def fake_urlopen(request, timeout):
        body = json.loads(request.data.decode())
        calls.append((request.get_method(), request.full_url, body,
                      request.headers.get("Authorization"), timeout))
        if request.full_url.endswith("/auth"):
            return _Response(200, '{"access_token": "tok"}')
        return _Response(200, pages[body["page"]])

    monkeypatch.setattr(feed.urllib.request, "urlopen", fake_urlopen)
    transport = feed.HttpTransport({"auth_url": "http://feed/auth", "data_url": "http://feed/data",
                                    "username": "u", "password": "p", "paged": "true"})
    got = list(transport.fetch(dt.date(2021, 9, 1)))
    assert [(r[2], r[4], r[5]) for r in got] == [(0, 200, pages[0]), (1, 200, "[]")]
    assert calls[0][:3] == ("POST", "http://feed/auth", {"username": "u", "password": "p"})
    assert calls[1][:4] == ("GET", "http://feed/data", {"date": "2021-09-01", "page": 0}, "JWT tok")
    assert all(c[4] == 10.0 for c in calls)


def test_feed_reader_partitions_cover_every_day_once():
    reader = feed.FeedReader({"start": "2021-08-30", "end": "2021-09-09", "partitions": "4"})
    days = [d for p in reader.partitions() for d in p.days]
    assert len(reader.partitions()) == 4
    assert sorted(days) == [dt.date(2021, 8, 30) + dt.timedelta(days=i) for i in range(11)]


class _Row(dict):
    def __getitem__(self, key):
        return dict.__getitem__(self, key)


class _Reader:
    def __init__(self, log):
        self.log = log

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
             numPartitions=None, properties=None):
        self.log.append((table, column, lowerBound, upperBound, numPartitions))
        return _Frame()


class _Frame:
    def first(self):
        return _Row(lo=5, hi=104)


class _Spark:
    def __init__(self):
        self.log = []
        self.read = _Reader(self.log)


def test_read_jdbc_splits_on_the_column_bounds():
    spark = _Spark()
    jdbc.read_jdbc(spark, "jdbc:x", "shop_orders", {"user": "u"}, partition_column="order_id",
                   num_partitions=16)
    bounds_query, split = spark.log
    assert "MIN(order_id)" in bounds_query[0] and bounds_query[1] is None
    assert split == ("shop_orders", "order_id", 5, 105, 16)
    plain = _Spark()
    jdbc.read_jdbc(plain, "jdbc:x", "shop_stores", {"user": "u"})
    assert plain.log == [("shop_stores", None, None, None, None)]


@pytest.mark.parametrize("last", ["[]", '{"message": "no data"}', '{"message": null}'])
def test_paging_reads_to_the_end(monkeypatch, last):
    transport = feed.HttpTransport({"auth_url": "a", "data_url": "d", "paged": "true"})
    answer = lambda url, method, payload, headers: (200, "{}" if url == "a" else "[1]" if payload["page"] < 1500 else last)
    monkeypatch.setattr(transport, "_call", answer)
    assert [r[2] for r in transport.fetch(dt.date(2021, 9, 1))] == list(range(1501))
    transport.max_pages = 10
    with pytest.raises(RuntimeError, match="more than 10"):
        list(transport.fetch(dt.date(2021, 9, 1)))


def test_a_failed_later_page_raises(monkeypatch):
    transport = feed.HttpTransport({"auth_url": "a", "data_url": "d", "paged": "true"})
    monkeypatch.setattr(transport, "_call", lambda url, method, payload, headers: (502 if payload.get("page") == 2 else 200, "{}" if url == "a" else "[1]"))
    with pytest.raises(RuntimeError, match="page 2"):
        list(transport.fetch(dt.date(2021, 9, 1)))


class _Writer:
    """Records how a frame is written."""

    def __init__(self):
        self.said = {}
        self.write = self

    def coalesce(self, n):
        self.said["partitions"] = n
        return self

    def mode(self, mode):
        return self.option("mode", mode)

    def option(self, name, value):
        self.said[name] = value
        return self

    def jdbc(self, url, table, properties):
        self.said |= {"url": url, "table": table, "properties": properties}


@pytest.mark.parametrize("keep_ddl", [True, False])
def test_write_jdbc_replaces_rows_and_keeps_the_table(keep_ddl):
    out = _Writer()
    jdbc.write_jdbc(out, "jdbc:x", "dim_aisles", {"user": "u"}, keep_ddl=keep_ddl, num_partitions=4)
    assert out.said == {"partitions": 4, "mode": "overwrite", "truncate": str(keep_ddl).lower(), "batchsize": 10_000,
                        "url": "jdbc:x", "table": "dim_aisles", "properties": {"user": "u"}}


def test_jdbc_warehouse_publishes_conforming_rows(spark, scratch, monkeypatch):
    written = {}
    monkeypatch.setattr(jdbc, "write_jdbc", lambda df, url, table, properties, num_partitions:
                        written.update({table: (df.schema.simpleString(), [tuple(r) for r in df.collect()])}))
    warehouse = jdbc.JdbcWarehouse("jdbc:x", {}, scratch)
    rows = spark.createDataFrame([(1, "a"), (2, None), (3_000_000_000, "c")], "aisle_id BIGINT, aisle STRING")
    result = warehouse.publish(rows, "dim_aisles")
    assert (result.rows, result.rejected) == (1, 2)
    assert written == {"dim_aisles": ("struct<aisle_id:int,aisle:string>", [(1, "a")])}
    rejected = {r.aisle_id: r.reasons for r in spark.read.parquet(f"{scratch}/dim_aisles").collect()}
    assert rejected == {2: ["null:aisle"], 3_000_000_000: ["range:aisle_id"]}
    assert warehouse.publish(rows, "dim_stores").rows == 3


def test_read_catalog_feeds_table_discovery(spark):
    # A made-up catalog with a column that discovery does not need.
    rows = spark.createDataFrame([("db", "public", "shop_orders", "BASE TABLE"), ("db", "public", "orders_v", "VIEW")],
                                 "table_catalog STRING, table_schema STRING, table_name STRING, table_type STRING")
    asked = []
    source = SimpleNamespace(read=SimpleNamespace(jdbc=lambda url, table, properties: asked.append(table) or rows))
    found = list_tables(jdbc.read_catalog(source, "jdbc:x", {"user": "u"}))
    assert asked == ["information_schema.tables"]
    assert [tuple(r) for r in found.collect()] == [("public", "shop_orders")]


class _Database:
    """Answers ``spark.read.jdbc`` from tables that DuckDB holds in this process."""

    def __init__(self, spark, **tables):
        self.spark, self.read, self.db, self.parts = spark, self, duckdb.connect(), []
        for name, values in tables.items():
            self.db.execute(f"CREATE TABLE {name} AS SELECT unnest(?) AS k, 'x' AS note", [values])

    def jdbc(self, url, table, properties, predicates=("1 = 1",)):
        self.parts = [self.db.sql(f"SELECT * FROM {table} WHERE {p}").fetchall() for p in predicates]
        kinds = {"INTEGER": "bigint", "BIGINT": "bigint", "DATE": "date", "VARCHAR": "string"}
        described = self.db.sql(f"SELECT * FROM {table} LIMIT 0")
        schema = ", ".join(f"{c} {kinds[str(t)]}" for c, t in zip(described.columns, described.types))
        return self.spark.createDataFrame([r for part in self.parts for r in part], schema)


@pytest.mark.parametrize("values", [
    [10 ** 15, -7, None, None, *range(500), *range(10 ** 9, 10 ** 9 + 480)],  # clusters, a gap and stray values
    [5] * 600 + list(range(400)),  # a value with most rows
    [dt.date(2021, 1, 1) + dt.timedelta(days=i // 3) for i in range(900)] + [None]], ids=["gaps", "hot", "dates"])
def test_tables_are_read_in_parts_of_similar_size(spark, values):
    source = _Database(spark, t=values)
    rows = jdbc.read_in_parts(source, "jdbc:x", "t", {}, rows_per_part=100).collect()
    assert sorted(map(str, (r.k for r in rows))) == sorted(map(str, values))
    hottest = max(values.count(v) for v in set(values))
    assert 3 < len(source.parts) <= 10 and max(map(len, source.parts)) <= 100 + hottest


def test_small_tables_and_text_keys_take_one_connection(spark):
    source = _Database(spark, few=[1, 2], names=[f"n{i}" for i in range(300)])
    for table, n in (("few", 2), ("names", 300)):
        assert jdbc.JdbcDatabase(source, "jdbc:x", {}, rows_per_part=100).read(table).count() == n
