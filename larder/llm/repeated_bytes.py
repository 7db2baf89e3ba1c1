"""Remove byte strings that an earlier document holds, with suffix arrays.

Sorting every suffix of a corpus and comparing all shards' arrays would move
many times the text.  So text is first sorted out by the smallest hash among
the short strings inside each ``length``-byte string (its minimizer; equal
strings have equal ones):

1. Shards learn which minimizers occur more than once.  Elsewhere nothing repeats.
2. A stretch of strings with one minimizer that several documents hold whole
   needs one look: the first of them keeps it.
3. Where copies begin, end or differ, stretches with the same minimizer are not
   equal, and only their strings can tell what repeats.  Each shard sorts the
   suffixes of that text into a suffix array, by Larsson and Sadakane's
   refinement, down to the length that matters.  Neighbours that agree so far
   form a class, which is sent once, with its first document.  Buckets merge the
   sorted classes of all shards, and each shard finds its own by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm import text as tx
from larder.llm.exchange import Shards, answer, shorten

CLEANED = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>"


def suffix_classes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``starts`` by their first ``length`` bytes, and where each class of equal ones begins.

    Positions are first ranked by eight bytes.  Each refinement doubles the ranked
    length by looking up the rank further on, and sorts only groups still tied.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key)
    rank = np.full(n + length, -1, np.int32)
    new = np.r_[True, key[order[1:]] != key[order[:-1]]]
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = 8
    while known < length:
        step = min(known, length - known)
        tied = ~new
        tied[:-1] |= ~new[1:]
        place = np.flatnonzero(tied)
        some = order[place]
        pair = rank[some].astype(np.int64) << 32 | (rank[some + step].astype(np.int64) + 1)
        again = np.argsort(pair)
        some, pair = some[again], pair[again]
        order[place] = some
        new[place] = np.r_[True, pair[1:] != pair[:-1]] if len(pair) else new[place]
        rank[some] = np.maximum.accumulate(np.where(new[place], place, 0))
        known += step
    wanted = np.zeros(n, bool)
    wanted[starts] = True
    array = order[wanted[order]]
    ranks = rank[array]
    return array, np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]][:len(array)])


class Strings:
    """A shard's texts and every string of ``length`` bytes in them."""

    def __init__(self, table: pa.Table, length: int, seed: int):
        self.data, self.offsets = tx.utf8(table.column("text"))
        self.ids, self.length = table.column("doc_id").to_numpy(), length
        sizes = np.diff(self.offsets)
        inside = np.zeros(len(self.data) + 1, np.int8)
        long = np.flatnonzero(sizes >= length)
        inside[self.offsets[long]] += 1
        inside[self.offsets[long + 1] - length + 1] -= 1
        self.starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        least = tx.rolling_hashes(self.data, seed)
        width, wanted = 1, length - seed + 1
        while width < wanted and len(least):
            step = min(width, wanted - width)
            least[:-step] = np.minimum(least[:-step], least[step:])
            width += step
        least = least[self.starts]
        doc = np.searchsorted(self.offsets, self.starts, side="right") - 1
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
        self.first = np.flatnonzero(new)  # of each stretch, in starts
        self.count = np.diff(np.r_[self.first, len(least)])
        self.doc, self.seed = doc[self.first], least[self.first]
        begin = self.starts[self.first]
        self.whole = tx.mix(self.seed ^ tx.span_hashes(self.data, begin, begin + self.count + length - 1))

    def holders(self, keys: np.ndarray, also: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys and how many distinct (document, ``also``) hold each."""
        order = np.lexsort((also, self.doc, keys))
        keys, doc, also = keys[order], self.doc[order], also[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]) | (also[1:] != also[:-1])
        keys, counts = np.unique(keys[new], return_counts=True)
        return keys, counts.astype(np.int32)

    def select(self, stretches: np.ndarray) -> np.ndarray:
        """Where the strings of some stretches start."""
        chosen = np.repeat(stretches, self.count)
        return self.starts[chosen]


def remove_repeated_bytes(docs: DataFrame, length: int = 50, seed: int = 20) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, spans`` for every document, on its UTF-8 bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document
    with a smaller ``doc_id``; strings are judged on the input and never cross documents.
    ``kept`` has the other bytes end to end and may cut a character in two; ``spans`` has
    the removed stretches.  A NULL text is empty.  Extra columns are ignored, an empty
    table gives no rows.
    """
    shards = Shards(docs, shard_bytes=1 << 20)
    bits, wide = shards.bits(0.4), shards.bits(0.8)

    def lookup(keys: np.ndarray, found: bytes, kind: type) -> np.ndarray:
        """What was answered for each key; answers are in the order of the distinct keys."""
        distinct, where = np.unique(keys, return_inverse=True)
        return np.frombuffer(found, kind).reshape(len(distinct), -1)[where] if len(keys) else np.zeros((0, 2), kind)

    def ask_seeds(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        s = Strings(table, length, seed)
        return s.holders(shorten(s.seed, bits), s.whole)

    def shared(s: Strings, told: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        held = lookup(shorten(s.seed, bits), told.get(0, b""), np.int32)[:, 0]
        return held, np.flatnonzero(held > 1)

    def ask_stretches(table: pa.Table, told: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        s = Strings(table, length, seed)
        _, some = shared(s, told)
        order = np.lexsort((s.doc[some], s.whole[some]))
        keys, doc = s.whole[some][order], s.doc[some][order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
        keys, at, counts = np.unique(keys[new], return_index=True, return_counts=True)
        return keys, np.stack([s.ids[doc[new][at]], counts], axis=1)

    def sort_out(s: Strings, told: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Stretches that an earlier document holds whole, and those to be compared string by string."""
        held, some = shared(s, told)
        first, alike = lookup(s.whole[some], told.get(1, b""), np.int64).T
        gone, open_ = np.zeros(len(held), bool), np.zeros(len(held), bool)
        gone[some] = first < s.ids[s.doc[some]]
        open_[some] = ~gone[some] & (held[some] > alike)
        return gone, open_

    def classes(s: Strings, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of distinct open strings, the smallest document of each, and each string's start and key."""
        starts = s.select(open_)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((2, 0), np.uint64)
        cover = np.zeros(len(s.data) + 1, np.int32)
        begin = s.starts[s.first[open_]]
        np.add.at(cover, begin, 1)
        np.subtract.at(cover, begin + s.count[open_] + length - 1, 1)
        used = np.cumsum(cover[:-1]) > 0
        place = np.cumsum(used) - 1
        array, first = suffix_classes(s.data[used], place[starts], length)
        text = np.flatnonzero(used)[array]
        keys = tx.span_hashes(s.data, text[first], text[first] + length)
        least = np.minimum.reduceat(s.ids[np.searchsorted(s.offsets, text, side="right") - 1], first)
        order = np.argsort(keys)
        return keys[order], least[order], np.stack([text.astype(np.uint64), np.repeat(keys, np.diff(np.r_[first, len(text)]))])

    def ask_strings(table: pa.Table, told: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        s = Strings(table, length, seed)
        return classes(s, sort_out(s, told)[1])[:2]

    def clean(table: pa.Table, told: dict[int, bytes]) -> pa.Table:
        s = Strings(table, length, seed)
        gone, open_ = sort_out(s, told)
        keys, _, strings = classes(s, open_)
        text = strings[0].astype(np.int64)
        first = np.frombuffer(told.get(2, b""), np.int64)[np.searchsorted(keys, strings[1])]
        again = text[first < s.ids[np.searchsorted(s.offsets, text, side="right") - 1]]
        reach = np.zeros(len(s.data) + 1, np.int32)
        for at in (s.select(gone), again):
            reach[at] += 1
            reach[at + length] -= 1
        return without(table, s, np.cumsum(reach[:-1]) > 0)

    seeds = answer(shards.send(ask_seeds, bits, short=True), "sum", kind="int32", short=True)
    known = seeds.union(answer(shards.send(ask_stretches, bits, tag=1, after=seeds), "min", "sum"))
    strings = answer(shards.send(ask_strings, wide, tag=2, after=known), "min")
    return shards.read(clean, known.union(strings), CLEANED)


def without(table: pa.Table, s: Strings, removed: np.ndarray) -> pa.Table:
    """The documents without their removed bytes."""
    n = table.num_rows
    total = np.r_[0, np.cumsum(removed)]
    gone = total[s.offsets[1:]] - total[s.offsets[:-1]]
    kept = np.r_[0, np.cumsum(np.diff(s.offsets) - gone)]
    change = np.diff(np.r_[False, removed, False].astype(np.int8))
    inner = s.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(removed))]
    cut = np.unique(inner[removed[inner] & removed[inner - 1]])
    begin = np.sort(np.r_[np.flatnonzero(change == 1), cut])
    end = np.sort(np.r_[np.flatnonzero(change == -1), cut])
    owner = np.searchsorted(s.offsets, begin, side="right") - 1
    edges = tx.bounds(owner, n)
    spans = pa.StructArray.from_arrays([pa.array((begin - s.offsets[owner]).astype(np.int32)),
                                        pa.array((end - s.offsets[owner]).astype(np.int32))], ["start", "end"])
    return pa.table({
        "doc_id": table.column("doc_id"),
        "kept": pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(kept), pa.py_buffer(s.data[~removed])]).cast(pa.binary()),
        "n_bytes": pa.array(np.diff(s.offsets)), "n_removed": pa.array(gone),
        "spans": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), spans)})
