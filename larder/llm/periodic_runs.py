"""Find stretches of text that repeat themselves word by word, and collapse them.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that is at least three periods and 24 words long and that no
neighbouring word extends.  Comparing every distance in every document would take
quadratic time, so the work is tiled by scale:

1. A document without any repeated 16 words holds no run and goes no further.
2. The others are cut into overlapping tiles, longer ones for longer periods.  Tiles
   are rows of their own, so one very long document is the work of many tasks.
3. Within a tile, periods from ``P`` to ``2P`` are found at boundaries ``P`` words
   apart: for every boundary, the words that follow are matched against their later
   copies, and a match is followed both ways (the values of a Z-function at the
   boundaries).  Words are compared by exact ranks, never by hashes.
4. Matching intervals are shuffled by document and period and stitched where tiles
   overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import larder
from larder.llm import text as tx
from larder.session import new_folder, ship_package

#: The least length of a run in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Every run matches itself, one period on, over at least this many words.
EVIDENCE = 16
TILE = pa.struct([("low", pa.int32()), ("high", pa.int32()), ("start", pa.int64()), ("words", pa.binary())])
_BLANKS = r"[ \t-\r]+"


def tiles(n: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """``low, high, start, stop``: the words to search for periods from ``2 ** low`` up to ``2 ** (high + 1)``.

    A text of at most ``tile_words`` is one tile.  Otherwise neighbouring tiles share four
    times their largest ``2 ** high``, so that no run is lost between them.
    """
    top = (n // LEAST_PERIODS).bit_length() - 1
    if n < LEAST_WORDS:
        return
    if n <= tile_words:
        yield 0, top, 0, n
        return
    low, high = 0, max(0, (tile_words // 16).bit_length() - 1)
    while low <= top:
        high = min(high, top)
        step = max(tile_words, 4 << high)
        for start in range(0, n, step):
            yield low, high, start, min(n, start + step + (4 << high))
        low = high = high + 1


@lru_cache(maxsize=2)
def least_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number below ``n``."""
    out = np.arange(n)
    for p in range(2, int(n ** 0.5) + 1):
        if out[p] == p:
            multiples = out[p * p::p]
            multiples[multiples == np.arange(p * p, n, p)] = p
    return out


def ranked(words: np.ndarray, top: int) -> list[np.ndarray]:
    """For every length ``2 ** k``, numbers that are equal exactly where so many words are equal."""
    n, out = len(words), []
    ids = np.arange(n, 2 * n)
    for k in range(top + 1):
        half = 1 << k >> 1
        some = np.arange(n) if not k else tied[tied < n - half]
        if k:
            some = some[out[-1][some + half] < n]
        pair = words[some] if not k else out[-1][some] * n + out[-1][some + half]
        _, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
        again = count[kind] > 1
        tied = some[again]
        level = ids.copy()  # a number of its own where nothing is equal
        level[tied] = kind[again]
        out.append(level)
    return out


def matches(words: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, stop, period`` of the intervals where ``words[i] == words[i + period]``.

    Covers periods from ``2 ** low`` up to ``2 ** (high + 1)`` and every interval of at least
    two periods; intervals of a multiple of a smaller period are left out.
    """
    pad = 2 << high
    edge = words.max(initial=0) + 1
    words = np.r_[edge + np.arange(pad), words, edge + pad + np.arange(3 * pad)]
    rank = ranked(words, high)
    found = []
    for k in range(low, high + 1):
        size = 1 << k
        blocks = rank[k][:len(words) >> k << k].reshape(-1, size)
        block, shift = np.nonzero(blocks[1:] == blocks[:-1, :1])
        at, period = block * size, shift + size
        primitive, rest = np.ones(len(at), bool), period.copy()
        factors = least_factors(2 * size)
        while (rest > 1).any():
            smaller = period // factors[rest]  # the period itself where nothing is left
            length = period - smaller
            some = np.flatnonzero((rest > 1) & primitive)
            level = np.frexp(length[some])[1] - 1
            for j in np.unique(level):
                i = some[level == j]
                back = at[i] + length[i] - (1 << int(j))
                primitive[i] &= ~((rank[j][at[i]] == rank[j][at[i] + smaller[i]]) & (rank[j][back] == rank[j][back + smaller[i]]))
            rest //= np.maximum(factors[rest], 1)
        start, period = at[primitive], period[primitive]
        stop = start + size
        for j in range(k - 1, -1, -1):
            before = np.maximum(start - (1 << j), 0)
            start = np.where((rank[j][before] == rank[j][before + period]) & (start >= 1 << j), before, start)
            stop += (rank[j][stop] == rank[j][stop + period]) * (1 << j)
        found.append(np.stack([period, start, stop]))
    period, start, stop = np.concatenate(found, axis=1)
    order = np.lexsort((start, period))
    period, start, stop = period[order], start[order], stop[order]
    if not len(start):
        return start, stop, period
    # Blocks next to each other belong together; a start that lies past all stops so far opens a new interval.
    first = np.flatnonzero(np.r_[True, (period[1:] != period[:-1]) | (start[1:] > stop[:-1])])
    return start[first] - pad, np.maximum.reduceat(stop, first) - pad, period[first]


def exact_words(part: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word, equal for equal words only, and each text's first word."""
    data, offsets = tx.utf8(part.column("text"))
    starts, ends, owner = tx.words(data, offsets)
    letters = data[~tx.SPACE[data]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.r_[0, np.cumsum(ends - starts)]), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy(), tx.bounds(owner, part.num_rows)


def repeating(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which texts may hold the same 16 words twice; a text that does is never missed."""
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    grams, at = tx.gram_hashes(tx.mix(words.astype(np.uint64)), owner, EVIDENCE)
    keys = tx.mix(grams + owner[at].astype(np.uint64))
    order = np.sort(keys)
    return np.isin(np.arange(len(edges) - 1), owner[at[np.isin(keys, order[1:][order[1:] == order[:-1]])]])


def periodic_runs(docs: DataFrame, tile_words: int = 1 << 18) -> DataFrame:
    """``doc_id, runs, kept`` for every document.

    ``runs`` has ``start`` (word number), ``length`` and ``period`` of every run, by start, then
    period.  ``kept`` has the text's words joined by one space, without those that any run
    repeats after its first period.  A NULL, empty or blank text has no words and no runs.
    Extra columns are ignored, an empty table gives no rows.  ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    ship_package(spark, larder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch):
                words, edges = exact_words(part)
                found = repeating(words, edges)
                rows = [[{"low": a, "high": b, "start": i, "words": words[edges[d] + i:edges[d] + j].astype(np.int32).tobytes()}
                         for a, b, i, j in tiles(int(edges[d + 1] - edges[d]), tile_words)] if found[d] else None
                        for d in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), pa.array(rows, pa.list_(TILE))],
                                                 ["doc_id", "text", "tiles"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch, "words", 4 << 20):
                yield search_tiles(part)

    tiled = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, text string, tiles array<struct<low: int, high: int, start: long, words: binary>>")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _BLANKS, " "))
    folder = new_folder(spark, "tiled-texts")
    tiled.where("tiles is not null").select("doc_id", words.alias("text"), "tiles").write.parquet(folder)
    texts = spark.read.parquet(folder)
    parts = (texts.select("doc_id", F.inline("tiles")).repartition("doc_id", "low", "start")
             .mapInArrow(solve, "doc_id long, period long, start long, stop long"))
    runs = (stitched(parts).groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))
    calm = tiled.where("tiles is null").select("doc_id", F.expr("cast(array() as array<struct<start: long, length: long, period: long>>)")
                                               .alias("runs"), words.alias("kept"))
    return calm.union(texts.select("doc_id", "text").join(runs, "doc_id", "left")
                      .select("doc_id", F.coalesce("runs", F.expr("array()")).alias("runs"), F.split("text", " ").alias("words"))
                      .select("doc_id", "runs", collapsed(F.col("words"), F.col("runs"))))


def search_tiles(part: pa.RecordBatch) -> pa.RecordBatch:
    """The matching intervals of some tiles, by word numbers of their documents.

    Tiles of one scale are searched end to end, with a word of its own between them.
    """
    low, high, first = (part.column(c).to_numpy() for c in ("low", "high", "start"))
    ids = part.column("doc_id").to_numpy()
    texts = [np.frombuffer(x.as_py(), np.int32) for x in part.column("words")]
    out = [np.zeros((4, 0), np.int64)]
    for scale in np.unique(low):
        some = np.flatnonzero(low == scale)
        edges = np.cumsum([0] + [len(texts[i]) + 1 for i in some])
        most = max(int(texts[i].max(initial=0)) for i in some)
        words = np.concatenate([np.r_[texts[i], most + 1 + n].astype(np.int64) for n, i in enumerate(some)])
        start, stop, period = matches(words, int(scale), int(high[some].max()))
        tile = np.searchsorted(edges, start, side="right") - 1
        # A short interval can only be part of a run if it reaches an end of its tile.
        open_ = (start == edges[tile]) | (stop + period == edges[tile + 1] - 1)
        keep = open_ | (stop - start + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        shift = first[some][tile] - edges[tile]
        out.append(np.stack([ids[some][tile], period, start + shift, stop + shift])[:, keep])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], ["doc_id", "period", "start", "stop"])


def stitched(parts: DataFrame) -> DataFrame:
    """``doc_id, start, length, period`` of the runs that matching intervals form."""
    before = Window.partitionBy("doc_id", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("doc_id", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    whole = (parts.withColumn("reach", F.max("stop").over(before))
             .withColumn("island", F.count_if(F.col("reach").isNull() | (F.col("start") > F.col("reach"))).over(up_to))
             .groupBy("doc_id", "period", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
             .withColumn("length", F.col("stop") - F.col("start") + F.col("period"))
             .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))))
    return whole.groupBy("doc_id", "start", "length").agg(F.min("period").alias("period"))


def collapsed(words: Column, runs: Column) -> Column:
    """``words`` joined by one space, without those that runs repeat after their first period."""
    stretch = "array<struct<a: long, b: long>>"
    gone = F.array_sort(F.transform(runs, lambda r: F.struct((r.start + r.period).alias("a"), (r.start + r.length).alias("b"))))
    # ``at`` is the first word not yet judged; ``keep`` has the stretches that stay.
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(stretch).alias("keep"))
    kept = F.reduce(gone, begin, lambda s, r: F.struct(
        F.greatest(s["at"], r["b"]).alias("at"),
        F.when(r["a"] > s["at"], F.concat(s["keep"], F.array(F.struct(s["at"].alias("a"), r["a"].alias("b")))))
        .otherwise(s["keep"]).alias("keep")),
        lambda s: F.concat(s["keep"], F.array(F.struct(s["at"].alias("a"), F.size(words).cast("long").alias("b")))))
    return F.array_join(F.flatten(F.transform(
        kept, lambda k: F.slice(words, (k["a"] + 1).cast("int"), (k["b"] - k["a"]).cast("int")))), " ")
