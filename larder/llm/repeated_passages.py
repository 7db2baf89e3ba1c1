"""Remove passages that occur earlier in the corpus, word by word.

Every run of ``window`` words is looked up by its hash, and a repeated passage is
a stretch of runs that were seen before.  Most runs are ruled out first by their
minimizer: the smallest hash among the ``seed``-word runs inside.  Neighbouring
runs often share it, and equal runs have equal minimizers wherever they stand.
Below, runs are called edges, as in a De Bruijn graph.

1. Shards learn which minimizers occur in several documents; about one word in
   seven starts one.
2. Only edges with such a minimizer are looked up, to find the first document
   that holds each.
3. Each document joins the answers to its own coordinates and merges repeated
   edges into spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm import text as tx
from larder.llm.exchange import Shards, answer, shorten

CLEANED = ("doc_id long, kept string, n_words long, n_removed long, "
           "spans array<struct<start: int, end: int, source: long>>")


def shard_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash and document number of every word of a shard."""
    hashes, owners, base = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for part in tx.pieces(table):
        data, offsets = tx.utf8(part.column("text"))
        starts, ends, owner = tx.words(data, offsets)
        hashes.append(tx.span_hashes(data, starts, ends))
        owners.append(owner + base)
        base += part.num_rows
    return np.concatenate(hashes), np.concatenate(owners)


def minimizers(words: np.ndarray, owner: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every edge and the smallest seed hash inside it."""
    grams, at = tx.gram_hashes(words, owner, seed)
    least = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    least[at] = grams
    width, wanted = 1, window - seed + 1
    while width < wanted:
        step = min(width, wanted - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    edges = np.flatnonzero(owner[window - 1:] == owner[:len(owner) - window + 1]) if len(owner) >= window else at[:0]
    return edges, least[edges]


def remove_repeats(docs: DataFrame, window: int = 20, seed: int = 8) -> DataFrame:
    """``doc_id, kept, n_words, n_removed, spans`` for every document.

    A word goes if a run of ``window`` words that covers it also starts earlier: in a
    document with a smaller ``doc_id``, or before it in the same one.  All runs are
    judged on the input.  ``kept`` has the other words joined by one space; ``spans``
    has the removed stretches, by word number, each with a document that holds the
    start of it earlier.  A NULL or blank text has no words.  Extra columns are
    ignored, an empty table gives no rows.
    """
    shards = Shards(docs)
    bits, wide = shards.bits(0.2), shards.bits(1.0)

    def ask_seeds(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words, owner = shard_words(table)
        edges, least = minimizers(words, owner, window, seed)
        new = np.ones(len(edges), bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[edges[1:]] != owner[edges[:-1]])
        keys, own = shorten(least[new], bits), owner[edges[new]]
        order = np.lexsort((own, keys))
        keys, own = keys[order], own[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])
        keys, counts = np.unique(keys[new], return_counts=True)
        return keys, counts.astype(np.int32)

    def shared_edges(table: pa.Table, told: dict[int, bytes]) -> tuple[np.ndarray, ...]:
        words, owner = shard_words(table)
        edges, least = minimizers(words, owner, window, seed)
        hashes, _ = tx.gram_hashes(words, owner, window)
        keys, where = np.unique(shorten(least, bits), return_inverse=True)
        held = np.frombuffer(told.get(0, b""), np.int32)
        return edges, hashes, (held[where] > 1) if len(keys) else np.zeros(0, bool), owner

    def ask_edges(table: pa.Table, told: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        edges, hashes, shared, owner = shared_edges(table, told)
        keys, first = np.unique(hashes[shared], return_index=True)
        return keys, table.column("doc_id").to_numpy()[owner[edges[shared][first]]]

    def clean(table: pa.Table, told: dict[int, bytes]) -> pa.Table:
        edges, hashes, shared, owner = shared_edges(table, told)
        ids = table.column("doc_id").to_numpy()
        own = ids[owner[edges]]
        source = own.copy()
        if shared.any():
            _, where = np.unique(hashes[shared], return_inverse=True)
            source[shared] = np.frombuffer(told[1], np.int64)[where]
        order = np.lexsort((hashes, owner[edges]))
        again = np.zeros(len(edges), bool)
        again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (own[order[1:]] == own[order[:-1]])
        gone = np.flatnonzero((source < own) | again)
        reach = np.zeros(len(owner) + 1, np.int32)
        np.add.at(reach, edges[gone], 1)
        np.subtract.at(reach, edges[gone] + window, 1)
        removed = np.cumsum(reach[:-1]) > 0
        return cleaned(table, owner, removed, dict(zip(edges[gone].tolist(), source[gone].tolist())))

    seeds = answer(shards.send(ask_seeds, bits, short=True), "sum", kind="int32", short=True)
    firsts = answer(shards.send(ask_edges, wide, tag=1, after=seeds), "min")
    return shards.read(clean, seeds.union(firsts), CLEANED)


def cleaned(table: pa.Table, owner: np.ndarray, removed: np.ndarray, source: dict[int, int]) -> pa.Table:
    """The documents without their removed words."""
    n, base, kept = table.num_rows, 0, []
    edges = tx.bounds(owner, n)
    for part in tx.pieces(table):
        data, offsets = tx.utf8(part.column("text"))
        starts, ends, own = tx.words(data, offsets)
        stay = ~removed[edges[base]:edges[base] + len(starts)]
        starts, ends, own = starts[stay], ends[stay], own[stay]
        last = np.ones(len(own), bool)
        last[:-1] = own[1:] != own[:-1]
        # A kept word takes the white space after it along, unless it is the text's last.
        reach = np.zeros(len(data) + 2, np.int8)
        reach[starts] += 1
        stop = ends + ~last
        reach[stop] -= 1
        chosen = np.cumsum(reach[:-2], dtype=np.int8) > 0
        size = np.bincount(own, stop - starts, part.num_rows).astype(np.int64)
        bytes_ = np.where(tx.SPACE[data], np.uint8(32), data)[chosen]
        kept.append(pa.Array.from_buffers(pa.large_string(), part.num_rows,
                                          [None, pa.py_buffer(np.r_[0, np.cumsum(size)]), pa.py_buffer(bytes_)]))
        base += part.num_rows
    spans: list[list[dict]] = [[] for _ in range(n)]
    turn = np.ones(len(removed), bool)
    turn[1:] = (removed[1:] != removed[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(turn)
    for a, b in zip(first, np.r_[first[1:], len(removed)]):
        if removed[a]:
            spans[owner[a]].append({"start": int(a - edges[owner[a]]), "end": int(b - edges[owner[a]]), "source": source[int(a)]})
    gone = np.bincount(owner[removed], minlength=n)
    return pa.table({
        "doc_id": table.column("doc_id"), "kept": pa.chunked_array(kept, pa.large_string()).cast(pa.string()),
        "n_words": pa.array(np.diff(edges)), "n_removed": pa.array(gone.astype(np.int64)),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64())])))})
