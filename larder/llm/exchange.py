"""Global facts about text keys, looked up from every part of a corpus.

Many text operators ask, for millions of keys (words, shingles, windows), what
the whole corpus knows about each: how often it occurs, or the first document
that holds it.  Rows per occurrence would shuffle several times the corpus and
pile a frequent key's rows onto one task.  Here documents are dealt into shards
of bounded size.  Each shard sends every distinct key once, packed in arrays,
to the bucket that owns the key's range; the bucket combines what all shards
sent and answers each shard in the order it asked.  A key that fills a third of
the corpus is thus one entry per shard, like any other.

Everything is one lazy plan: Spark shuffles the documents once, reuses that
shuffle for every step, and recomputes lost parts from lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import larder
from larder.session import ship_package

SENT = "tag int, bucket int, shard int, keys binary, found binary"
#: ``total`` and ``positive`` (the sum of a bucket's combined values, and how many are
#: above 0) stand in one reply of each bucket; they are 0 in the others.
REPLIES = "tag int, shard int, bucket int, found binary, total long, positive long"
#: What a bucket does with the values that shards sent for one key.
COMBINE = {"sum": np.add, "min": np.minimum}


class Shards:
    """Documents dealt into shards by ``doc_id``; ``table`` has shard, doc_id and text."""

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shard_bytes: int = 4 << 20):
        ship_package(docs.sparkSession, larder)
        row = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()
        self.bytes = row.n or 0
        self.count = max(1, math.ceil(self.bytes / shard_bytes))
        self.table = docs.select(
            F.pmod(F.xxhash64(F.col(key)), F.lit(self.count)).cast("int").alias("shard"),
            F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def bits(self, share: float, bucket_bytes: int = 8 << 20) -> int:
        """How many leading key bits name the bucket if keys take ``share`` of the text's bytes."""
        return max(2, math.ceil(math.log2(max(1, self.bytes * share / bucket_bytes))))

    def send(self, ask: Callable[[pa.Table], tuple], bits: int, tag: int = 0, short: bool = False,
             after: DataFrame | None = None) -> DataFrame:
        """Ask about the keys that ``ask`` finds in each shard.

        ``ask`` takes the shard's documents ordered by ``doc_id`` (and earlier
        replies, if ``after`` holds them) and returns sorted distinct keys and
        one number for each, or a row of numbers.  ``short`` sends 32 bits of a key besides those
        that name its bucket: enough for counts that only steer a search.
        """
        def pack(table: pa.Table, *replies: dict) -> pa.Table:
            keys, values = ask(ordered(table), *replies)
            shard = table.column("shard")[0].as_py() if table.num_rows else 0
            cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            sent = ((keys >> np.uint64(32 - bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32) if short else keys
            return pa.table({
                "tag": pa.array(np.full(len(full), tag, np.int32)), "bucket": pa.array(full.astype(np.int32)),
                "shard": pa.array(np.full(len(full), shard, np.int32)),
                "keys": pa.array([planes(np.diff(sent[cuts[b]:cuts[b + 1]], prepend=sent.dtype.type(0))) for b in full], pa.binary()),
                "found": pa.array([planes(values[cuts[b]:cuts[b + 1]]) for b in full], pa.binary())})

        if after is None:
            return self.table.groupBy("shard").applyInArrow(lambda table: pack(table), SENT)
        return (self.table.groupBy("shard").cogroup(after.groupBy("shard"))
                .applyInArrow(lambda table, told: pack(table, unpack(told)), SENT))

    def read(self, use: Callable[[pa.Table, dict], pa.Table], replies: DataFrame, schema: str) -> DataFrame:
        """Apply ``use`` to each shard's documents, ordered by ``doc_id``, and its replies by tag."""
        return (self.table.groupBy("shard").cogroup(replies.groupBy("shard"))
                .applyInArrow(lambda table, told: use(ordered(table), unpack(told)), schema))


def planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones, and so on: equal leading bytes then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unplaned(blob: bytes, kind: str | type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def answer(sent: DataFrame, *how: str, kind: str = "int64", short: bool = False) -> DataFrame:
    """Combine what all shards sent for each key and answer each shard in its own order.

    Each name in ``how`` stands for one of the numbers that came with a key.
    """
    def combine(table: pa.Table) -> pa.Table:
        code = np.uint32 if short else np.uint64
        blobs = [np.cumsum(unplaned(x.as_py(), code), dtype=code) for x in table.column("keys")]
        keys = np.concatenate(blobs)
        values = np.concatenate([unplaned(x.as_py(), kind) for x in table.column("found")]).reshape(-1, len(how))
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        np.not_equal(keys[order[1:]], keys[order[:-1]], out=new[1:])
        first = np.flatnonzero(new)
        total = np.stack([COMBINE[h].reduceat(values[order, i], first) for i, h in enumerate(how)], axis=1).astype(kind)
        out = np.empty((len(keys), len(how)), kind)
        out[order] = total[np.cumsum(new) - 1]
        ends = np.cumsum([len(x) for x in blobs])
        once = np.arange(len(blobs)) == 0
        return pa.table({
            "tag": table.column("tag"), "shard": table.column("shard"), "bucket": table.column("bucket"),
            "found": pa.array([out[e - len(x):e].tobytes() for x, e in zip(blobs, ends)], pa.binary()),
            "total": pa.array(once * int(total.sum())), "positive": pa.array(once * int((total > 0).sum()))})

    return sent.groupBy("bucket").applyInArrow(combine, REPLIES)


def ordered(table: pa.Table) -> pa.Table:
    """Rows by ``doc_id``, so that every step sees a shard alike."""
    return table.take(pa.array(np.argsort(table.column("doc_id").to_numpy(), kind="stable")))


def unpack(told: pa.Table) -> dict[int, bytes]:
    """Replies by tag; a shard's keys are sorted, so buckets in order restore their order."""
    out: dict[int, list[bytes]] = {}
    rows = zip(*(told.column(c).to_pylist() for c in ("tag", "bucket", "found")))
    for tag, _, found in sorted(rows, key=lambda r: r[:2]):
        out.setdefault(tag, []).append(found)
    return {tag: b"".join(x) for tag, x in out.items()}


def shorten(keys: np.ndarray, bits: int) -> np.ndarray:
    """Keys cut to the bits that a short question sends, so that equal questions meet."""
    drop = np.uint64(32 - bits)
    return keys >> drop << drop
