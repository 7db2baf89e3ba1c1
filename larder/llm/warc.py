"""Web archives: write pages as WARC, normalise whole-file gzip, read records back.

Crawlers and plain tools often compress a whole archive as one gzip stream.
Such a file can only be read from its start.  The normaliser inflates the
stream once, compresses every record as a gzip member of its own, and lists
each member's offset and length in an index beside it, so that any record can
be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import larder
from larder.session import ship_package

RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload string"
_BREAK = "\r\n"


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: pages whose payload an earlier page holds refer to it.

    Of equal payloads of at least ``least_bytes``, the smallest ``page_id`` is the
    response.  It is found from ids and digests alone, and payloads meet the answer by
    ``page_id``; so a payload that very many pages share is never gathered in one task.
    A NULL payload is empty.  An empty table gives no rows; a repeated row stays repeated.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", F.sha2("html", 256))
    long = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    # The length in the key gives this side an exchange of its own, so that adaptive
    # execution can split a frequent digest in the join.
    first = (long.groupBy("digest", F.length("digest")).agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .where("refers_to < last").select("digest", "refers_to"))
    revisits = long.join(first, "digest").where("page_id != refers_to").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")


def write_archives(pages: DataFrame, path: str, records: int = 2000) -> None:
    """Write pages as WARC 1.1, each file one gzip stream with at most ``records`` records.

    ``pages`` comes from ``with_revisits``.  A revisit has no payload of its own.  Line
    breaks in a URL become ``%0D`` and ``%0A``.
    """
    name = F.format_string("<urn:page:%d>", "page_id")
    body = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise("")
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
             F.concat(F.lit("WARC-Record-ID: "), name), F.concat(F.lit("WARC-Target-URI: "), url),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
             F.when(F.col("refers_to").isNotNull(), F.concat(F.lit("WARC-Refers-To: "), F.format_string("<urn:page:%d>", "refers_to"))),
             F.concat(F.lit("Content-Length: "), F.octet_length(body))]
    (pages.select(F.concat(F.concat_ws(_BREAK, *lines), F.lit(_BREAK * 2), body, F.lit(_BREAK)).alias("value"))
     .write.option("compression", "gzip").option("lineSep", _BREAK).option("maxRecordsPerFile", records).text(path))


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an uncompressed WARC stream, each with its closing line breaks."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while True:
            head = held.find(b"\r\n\r\n")
            if head < 0:
                break
            size = next(int(x.split(b":", 1)[1]) for x in bytes(held[:head]).split(b"\r\n")
                        if x.lower().startswith(b"content-length:"))
            end = head + 4 + size + 4
            if len(held) < end:
                break
            yield bytes(held[:end])
            del held[:end]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflate(file: BinaryIO, step: int = 1 << 20) -> Iterator[bytes]:
    """A gzip file's content in chunks, whether it has one member or many."""
    stream = None
    while data := file.read(step):
        while data:
            stream = stream or zlib.decompressobj(31)
            yield stream.decompress(data)
            data = stream.unused_data
            if stream.eof:
                stream = None
    if stream:
        raise ValueError("the gzip stream is cut short")


def header(record: bytes) -> dict[str, str]:
    lines = record[:record.index(b"\r\n\r\n")].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def opened(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark names it, and the path within."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives under ``source`` with one gzip member per record.

    ``target/archives`` gets a ``.warc.gz`` file for each archive, which any WARC reader
    can use, and ``target/index`` lists where each record lies: archive, offset and length.
    Archives are read and written as streams, a record at a time, so their size doesn't
    matter.  A file takes its name once it is complete, and a repeated task writes the same
    file again.  Both folders must be reachable for every executor.
    """
    ship_package(spark, larder)
    folder = f"{target}/archives"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            files, old = opened(path)
            store, new = opened(f"{folder}/{hashlib.sha256(path.encode()).hexdigest()[:24]}.warc.gz")
            store.create_dir(new.rpartition("/")[0])
            partial, offset, rows = f"{new}.{uuid.uuid4().hex}", 0, []
            with files.open_input_stream(old, compression=None) as read, store.open_output_stream(partial, compression=None) as write:
                for record in split_records(inflate(read)):
                    member = gzip.compress(record, 6, mtime=0)
                    write.write(member)
                    rows.append((f"{folder}/{new.rpartition('/')[2]}", offset, len(member), header(record)["warc-type"]))
                    offset += len(member)
            store.move(partial, new)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["archive", "offset", "length", "record_type"])

    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    paths.mapInArrow(rewrite, "archive string, offset long, length long, record_type string").write.parquet(f"{target}/index")


def read_records(spark: SparkSession, target: str, block_bytes: int = 4 << 20) -> DataFrame:
    """Every record of normalised archives, cut out by the index and inflated alone.

    Tasks get neighbouring records, about ``block_bytes`` at a time, and read nothing else.
    """
    ship_package(spark, larder)
    index = spark.read.parquet(f"{target}/index")
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // block_bytes))
    blocks = (index.groupBy("archive", F.floor(F.col("offset") / block_bytes).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))
              .repartition(tasks, "archive", "block").select("archive", "places"))

    def number(value: str | None) -> int | None:
        return int(value.strip("<>").rpartition(":")[2]) if value else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for archive, places in (x for batch in batches for x in zip(*(batch.column(c).to_pylist() for c in ("archive", "places")))):
            store, path = opened(archive)
            start, rows = places[0]["offset"], []
            with store.open_input_file(path) as file:
                data = memoryview(file.read_at(places[-1]["offset"] + places[-1]["length"] - start, start))
            for place in places:
                at = place["offset"] - start
                record = gzip.decompress(data[at:at + place["length"]])
                head = header(record)
                rows.append((number(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], number(head.get("warc-refers-to")),
                             head["warc-payload-digest"].removeprefix("sha256:"), record[record.index(b"\r\n\r\n") + 4:-4].decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return blocks.mapInArrow(read, RECORD)
