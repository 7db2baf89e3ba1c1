"""Find benchmark passages in training documents, with some words replaced.

Spaced seeds: a mask looks at some words of a window and ignores the others,
so a hash of the looked-at words survives replacements in ignored places.  The
window is cut into three more blocks than words may be replaced, and there is a
mask for every three blocks.  Replacements touch at most one block each, so
some mask looks at untouched blocks only: every passage that meets the rule is
hit.  Where a document's seed equals a benchmark item's, the windows are
compared word by word, and around those that are equal enough, the texts are.

Benchmark items are few next to the documents.  They are taken in blocks of
bounded size, each sent to all tasks once, so a benchmark of any size works
and documents are never shuffled.  Words are compared without case or
punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import larder
from larder.llm import text as tx
from larder.session import ship_package

#: Pairs of windows compared at once.
PAIRS = 1 << 18
FOUND = "doc_id long, item_id long, start_word long, end_word long, n_equal long"


def masks(window: int, percent: int) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """The edges of a window's blocks, and the blocks that each mask looks at.

    However the words that may differ are chosen, some mask looks at none of them.
    """
    differ = window * (100 - percent) // 100
    blocks = min(window, differ + 3)
    return np.arange(blocks + 1) * window // blocks, list(combinations(range(blocks), blocks - differ))


def windows(owner: np.ndarray, window: int) -> np.ndarray:
    """Where ``window`` words of one text start."""
    return np.flatnonzero(owner[window - 1:] == owner[:len(owner) - window + 1]) if len(owner) >= window else \
        np.zeros(0, np.int64)


def seeds(words: np.ndarray, at: np.ndarray, window: int, percent: int) -> Iterator[np.ndarray]:
    """For each mask, the hash of the words it looks at in the windows that start at ``at``."""
    edges, chosen = masks(window, percent)
    factors = tx.mix(np.arange(1, window + 1, dtype=np.uint64)) | np.uint64(1)
    parts = []
    for first, last in zip(edges[:-1], edges[1:]):
        total = np.zeros(len(at), np.uint64)
        for i in range(first, last):
            total += words[at + i] * factors[i]
        parts.append(total)
    for mask in chosen:
        yield tx.mix(sum((parts[i] for i in mask), np.zeros(len(at), np.uint64)))


def bare_words(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tx.utf8(column)
    data = tx.lower_ascii(data)
    starts, ends, owner = tx.words(data, offsets, tx.PUNCTUATION)
    return tx.span_hashes(data, starts, ends), owner


class Block:
    """Seeds of some benchmark items, ready to be looked up."""

    def __init__(self, items: pa.Table, window: int, percent: int):
        self.window, self.percent = window, percent
        self.ids = items.column("item_id").to_numpy()
        self.words, self.owner = bare_words(items.column("text"))
        self.edges = tx.bounds(self.owner, len(self.ids))
        self.seeds, at = [], windows(self.owner, window)
        for found in seeds(self.words, at, window, percent):
            order = np.argsort(found, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[found >> np.uint64(44)] = True
            self.seeds.append((found[order], at[order].astype(np.int32), seen))

    def hits(self, words: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Distinct (text, item, offset of the item's words in ``words``) with a window that is equal enough."""
        out, at = [np.zeros((0, 3), np.int64)], windows(owner, self.window)
        for found, (known, where, seen) in zip(seeds(words, at, self.window, self.percent), self.seeds):
            likely = np.flatnonzero(seen[found >> np.uint64(44)])
            first, last = (np.searchsorted(known, found[likely], side=s) for s in ("left", "right"))
            stops = np.cumsum(last - first)
            for low in range(0, int(stops[-1]) if len(stops) else 0, PAIRS):
                pair = np.arange(low, min(low + PAIRS, stops[-1]))
                k = np.searchsorted(stops, pair, side="right")
                mine, theirs = at[likely[k]], where[last[k] - stops[k] + pair].astype(np.int64)
                equal = sum((words[mine + i] == self.words[theirs + i]).astype(np.int64) for i in range(self.window))
                good = 100 * equal >= self.percent * self.window
                mine, theirs = mine[good], theirs[good]
                out.append(np.unique(np.stack([owner[mine], self.owner[theirs], mine - theirs], axis=1), axis=0))
        return np.unique(np.concatenate(out), axis=0)

    def stretch(self, words: np.ndarray, edges: np.ndarray, hit: np.ndarray) -> tuple:
        """The stretch, from the first to the last window with enough equal words, and its equal words."""
        (text, item, shift), window = hit, self.window
        low = max(edges[text], shift + self.edges[item])
        high = min(edges[text + 1], shift + self.edges[item + 1])
        equal = np.r_[0, np.cumsum(words[low:high] == self.words[low - shift:high - shift])]
        good = np.flatnonzero(100 * (equal[window:] - equal[:-window]) >= self.percent * window)
        a, b = good[0], good[-1] + window
        return low + a - edges[text], low + b - edges[text], equal[b] - equal[a]


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 75,
                 block_items: int = 5_000) -> DataFrame:
    """``doc_id, item_id, start_word, end_word, n_equal``: one row per document and item found in it.

    A pair counts if ``window`` words in a row, laid over the item's, are equal
    in at least ``percent`` of places.  Items shorter than ``window`` words, NULL
    texts and NULL item ids are never found; repeated items are reported under
    each id.  Without items or documents there are no rows.
    """
    spark = docs.sparkSession
    ship_package(spark, larder)
    items = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long"), "text").distinct())
    blocks = max(1, -(-items.count() // block_items))
    given = docs.select(F.col("doc_id").cast("long"), "text")
    out = None
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        shared = spark.sparkContext.broadcast(Block(own, window, percent))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                rows: dict[tuple[int, int], tuple] = {}
                for part in tx.pieces(batch):
                    words, owner = bare_words(part.column("text"))
                    edges, ids = tx.bounds(owner, part.num_rows), part.column("doc_id")
                    for hit in block.hits(words, owner):
                        key = (ids[int(hit[0])].as_py(), int(block.ids[hit[1]]))
                        rows[key] = max(rows.get(key, (0, 0, 0)), block.stretch(words, edges, hit), key=lambda x: x[2])
                columns = list(zip(*((*key, *value) for key, value in rows.items()))) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(map(int, c)), pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "start_word", "end_word", "n_equal"])

        found = given.mapInArrow(search, FOUND)
        out = found if out is None else out.union(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark item is found, with their own columns."""
    return docs.join(contaminated(docs, benchmark, **settings).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)
