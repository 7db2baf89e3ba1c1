"""The out-of-stock feed as a Spark data source.

``spark.read.format("oos_feed")`` fetches every run date from ``start`` to
``end`` on the executors: the dates are split into at most ``partitions``
input partitions, which also caps how many clients call the feed at once.
Each response is kept whole, ``(response_id, run_date, page, fetched_at,
status, body)``, whatever its status; classifying and landing are later steps.

The network calls live in a *transport*, named by the ``transport`` option as
``module:Class``.  :class:`HttpTransport` is the feed's HTTP protocol: a POST
of ``{username, password}`` for an ``access_token``, then per run date a GET
with JSON body ``{"date": ds}`` (and ``"page"`` when paging) and header
``Authorization: JWT <token>``.  Any class with the same ``fetch`` method can
stand in, for example one that replays recorded responses.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import itertools
import json
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

import larder

from larder.schemas import FEED_RESPONSE_SCHEMA
from larder.session import ship_package

DEFAULT_TRANSPORT = "larder.sources.feed:HttpTransport"


def _response_id(run_date: dt.date, page: int, fetched_at: dt.datetime) -> int:
    digest = hashlib.sha256(f"{run_date}|{page}|{fetched_at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


class HttpTransport:
    """The feed's HTTP protocol, with a timeout per call and no retries.

    A first page that fails is passed on like any response; a later one raises, so that
    a run date is never landed in part.
    """

    def __init__(self, options: dict[str, str]):
        self.auth_url = options["auth_url"]
        self.data_url = options["data_url"]
        self.username = options.get("username", "")
        self.password = options.get("password", "")
        self.timeout = float(options.get("timeout", "10"))
        self.paged = options.get("paged", "false").lower() == "true"
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None

    def _call(self, url: str, method: str, payload: dict, headers: dict) -> tuple[int, str]:
        request = urllib.request.Request(url, data=json.dumps(payload).encode(), method=method,
                                         headers={"content-type": "application/json", **headers})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    def fetch(self, run_date: dt.date) -> Iterator[tuple]:
        status, body = self._call(self.auth_url, "POST",
                                  {"username": self.username, "password": self.password}, {})
        token = json.loads(body).get("access_token", "") if status == 200 else ""
        headers = {"Authorization": f"JWT {token}"}
        for page in itertools.count():
            if page == self.max_pages:
                raise RuntimeError(f"the feed has more than {page} pages for {run_date}")
            payload = {"date": run_date.isoformat()}
            if self.paged:
                payload["page"] = page
            status, body = self._call(self.data_url, "GET", payload, headers)
            fetched_at = dt.datetime.now(dt.timezone.utc)
            yield (_response_id(run_date, page, fetched_at), run_date, page, fetched_at,
                   status, body)
            if page and status != 200:
                raise RuntimeError(f"page {page} of {run_date} failed with status {status}")
            if not self.paged or status != 200 or ends_pages(body):
                break


def ends_pages(body: str) -> bool:
    """Whether a page says that there is no more data: nothing, ``[]`` or a ``message``."""
    text = body.strip()
    if text in ("", "[]"):
        return True
    try:
        return text.startswith("{") and "message" in json.loads(text)
    except ValueError:
        return False


def load_transport(spec: str, options: dict[str, str]):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(options)


class DateRange(InputPartition):
    def __init__(self, days: list[dt.date]):
        super().__init__(days)
        self.days = days


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        start = dt.date.fromisoformat(self.options["start"])
        end = dt.date.fromisoformat(self.options["end"])
        self.days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        self.parts = max(1, min(int(self.options.get("partitions", "8")), len(self.days) or 1))

    def partitions(self) -> list[InputPartition]:
        return [DateRange(self.days[i::self.parts]) for i in range(self.parts)
                if self.days[i::self.parts]]

    def read(self, partition: DateRange) -> Iterator[tuple]:
        transport = load_transport(self.options.get("transport", DEFAULT_TRANSPORT), self.options)
        for day in partition.days:
            yield from transport.fetch(day)


class FeedStreamReader(DataSourceStreamReader):
    """The feed as a stream whose offsets are run dates: each date up to ``end`` comes once.

    Every date is a partition of its own, so a task that fails asks for its own date only.
    """

    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def initialOffset(self) -> dict:
        return {"next": self.options["start"]}

    def latestOffset(self) -> dict:
        return {"next": (dt.date.fromisoformat(self.options["end"]) + dt.timedelta(days=1)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first, stop = (dt.date.fromisoformat(x["next"]) for x in (start, end))
        return [DateRange([first + dt.timedelta(days=i)]) for i in range((stop - first).days)]

    def read(self, partition: DateRange) -> Iterator[tuple]:
        transport = load_transport(self.options.get("transport", DEFAULT_TRANSPORT), self.options)
        for day in partition.days:
            yield from transport.fetch(day)


class FeedDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "oos_feed"

    def schema(self):
        return FEED_RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FeedStreamReader(self.options)


def read_feed(spark, start: str | dt.date, end: str | dt.date, partitions: int = 8,
              transport: str = DEFAULT_TRANSPORT, **options: str):
    """Fetch every run date from ``start`` to ``end`` (inclusive) as a DataFrame."""
    ship_package(spark, larder)
    spark.dataSource.register(FeedDataSource)
    reader = (spark.read.format("oos_feed").option("start", str(start)).option("end", str(end))
              .option("partitions", str(partitions)).option("transport", transport))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def follow_feed(spark, start: str | dt.date, end: str | dt.date, transport: str = DEFAULT_TRANSPORT, **options: str):
    """The feed's run dates as a stream, from ``start`` or where its checkpoint stands, up to ``end``."""
    ship_package(spark, larder)
    spark.dataSource.register(FeedDataSource)
    return (spark.readStream.format("oos_feed").options(start=str(start), end=str(end), transport=transport, **options).load())
