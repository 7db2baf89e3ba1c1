"""Score texts with a small causal self-attention model over subword ids.

Words are split into subwords by a public vocabulary; subwords are never learned
here.  The model predicts the next subword in two steps: attention over the
previous subwords gives the next one's class, and the class together with the
subword before it gives the subword.  The most frequent subwords are classes of their
own, so the costly step has a few hundred outcomes instead of fifty thousand.

Every training document counts: pairs of neighbouring subwords are counted over all
of them.  Attention weights start from a short fit on a few documents; from there, each
task goes on over every block of its share of all training documents, and Spark averages
what the tasks arrive at.

A word's chance is the even mixture of its share of all training words and that of its
spelling: its subwords' chances, given that a word begins, times the chance that it
ends there.  So common words are known by heart, a new word only has the chance of its
spelling, and the chances of all words that may come next add up to 1 at most.

A text is scored in blocks.  A block's subwords attend to themselves and to the
block before, so context windows overlap, every subword has at least a block of
context (or all there is) and is scored exactly once.

For comparison, the word counts over all training documents alone give each text
the score of an add-one unigram model.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import larder
from larder.llm import text as tx
from larder.llm.exchange import Shards, answer
from larder.session import ship_package

BLOCK, WIDTH, CLASSES = 16, 16, 192
#: Subwords share this many groups as the one before; a group's habits weigh as much as ``PRIOR`` sightings of all.
GROUPS, PRIOR = 256, 20.0
#: How texts are split before subwords are looked up; goes with the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCORED = "doc_id long, n_tokens long, n_known long, log_counts double, score double"
_END = np.uint64(0x0E4D0E4D0E4D0E4D)
#: Words whose subwords a process remembers.
REMEMBERED = 1 << 19


class Subwords:
    """Subword ids of words, by a ``tiktoken`` rank file's text; the last id ends a text."""

    def __init__(self, vocabulary: str):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("given", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.sizes = np.zeros(self.end, np.int64)
        #: Which subwords begin a word; an end counts as a word.
        self.begins = np.ones(self.end + 1, bool)
        for token, i in ranks.items():
            self.sizes[i], self.begins[i] = len(token), token.startswith(b" ")
        self.forget()

    def forget(self) -> None:
        """Start over with no word known."""
        #: Sorted hashes of words split before; where the subwords of each start in ``flat``, and how many it has.
        self.known, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of all words end to end, and how many each word has.

        A word is split when it is first met and then remembered, up to about ``REMEMBERED`` words.
        """
        keys, first, where = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, keys)
        new = np.r_[self.known, np.uint64(0)][at] != keys
        new[at == len(self.known)] = True
        if new.any():
            flat, counts = self.split(data, starts[first[new]], ends[first[new]])
            self.known = np.insert(self.known, at[new], keys[new])
            self.starts = np.insert(self.starts, at[new], len(self.flat) + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, at[new], counts)
            self.flat = np.concatenate([self.flat, flat])
            at = np.searchsorted(self.known, keys)
        count = self.counts[at][where]
        return self.flat[np.arange(count.sum()) + np.repeat(self.starts[at][where] - np.cumsum(count) + count, count)], count

    def split(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`ids`, with each word split anew: all in one text with a space before each."""
        length = ends - starts + 1
        stops = np.cumsum(length)
        raw = data[np.minimum(np.arange(stops[-1]) + np.repeat(starts - 1 - stops + length, length), len(data) - 1)]
        raw[stops - length] = 32
        flat = self.encoding.encode_to_numpy(raw.tobytes().decode("utf-8", "replace"), disallowed_special=()).astype(np.int32)
        begin = np.cumsum(self.sizes[flat]) - self.sizes[flat]
        counts = np.bincount(np.searchsorted(stops, begin, side="right"), minlength=len(starts))
        if len(counts) != len(starts) or not counts.all():
            # Unusual spaces at a word's end can draw the next word in; then each word is split alone.
            each = [self.encoding.encode_ordinary(x.tobytes().decode("utf-8", "replace")) for x in np.split(raw, stops[:-1])]
            flat, counts = np.array([i for x in each for i in x], np.int32), np.array([len(x) for x in each])
        return flat, counts


@lru_cache(maxsize=1)
def load_subwords(vocabulary: str) -> Subwords:
    """The vocabulary, built once per process."""
    return Subwords(vocabulary)


def sequences(subwords: Subwords, part: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subwords of each text, with an end; where each text's start; how many each word and end has."""
    data, offsets = tx.utf8(part.column("text"))
    data = tx.lower_ascii(data)
    starts, ends, owner = tx.words(data, offsets)
    ids, count = subwords.ids(data, starts, ends) if len(starts) else (np.zeros(0, np.int32), starts)
    total = np.bincount(owner, count, part.num_rows).astype(np.int64)
    stops = np.cumsum(total)
    sizes = np.insert(count, np.cumsum(np.bincount(owner, minlength=part.num_rows)), 1)
    return np.insert(ids, stops, subwords.end), np.r_[0, stops + np.arange(1, part.num_rows + 1)], sizes


@dataclass
class Model:
    """Attention weights, each subword's class, and its log probability within the class by the group before."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    within: np.ndarray
    #: 1 for classes of subwords that begin a word, else 0.
    begins: np.ndarray


def group(ids: np.ndarray) -> np.ndarray:
    """The group of a subword as the one before another."""
    return ids.astype(np.int64) * 40503 % 65521 % GROUPS


def before(ids: np.ndarray, end: int) -> np.ndarray:
    """The subword before each one; texts end with ``end``, which also stands before the first."""
    return np.r_[np.int32(end), ids[:-1]]


def classify(pairs: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of subwords by their counts: one for each frequent one, the rest by falling frequency.

    No class has both subwords that begin a word and others.

    ``pairs`` has counts by the group before and the subword.  Also gives each subword's log
    chance within its class, by the group before.
    """
    smooth = pairs.sum(axis=0, dtype=np.float64) + 1.0
    rank = np.empty(len(smooth), np.int64)
    rank[np.argsort(-smooth, kind="stable")] = np.arange(len(smooth))
    own = CLASSES - 16
    spread = np.minimum(8 * np.log1p(np.maximum(rank - own, 0)) / np.log1p(len(smooth)), 7).astype(np.int64)
    classes = np.where(rank < own, rank, own + spread + 8 * begins)
    usual = PRIOR * smooth / np.bincount(classes, smooth, CLASSES)[classes]
    within = np.empty(pairs.shape, np.float32)
    for row, seen in zip(within, pairs):
        row[:] = np.log((seen + usual) / (np.bincount(classes, seen, CLASSES) + PRIOR)[classes])
    return classes, within


def blocks(classes: np.ndarray, edges: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (two blocks), targets, and whether the block before exists; -1 pads targets."""
    sizes = np.diff(edges)
    count = -(-sizes // BLOCK)
    first = np.cumsum(count) - count
    place = np.arange(len(classes)) - np.repeat(edges[:-1], sizes) + np.repeat(first * BLOCK, sizes)
    target = np.full(count.sum() * BLOCK, -1, np.int32)
    target[place] = classes
    given = np.full(len(target), end, np.int32)
    given[1:] = np.where(target[:-1] >= 0, target[:-1], end)
    given[first[count > 0] * BLOCK] = end
    given, target = given.reshape(-1, BLOCK), target.reshape(-1, BLOCK)
    before = np.r_[given[:1], given[:-1]]
    there = np.ones(len(given), bool)
    there[first[count > 0]] = False
    return np.concatenate([before, given], axis=1), target, there


_LATER = np.triu(np.full((BLOCK, 2 * BLOCK), -1e9, np.float32), BLOCK + 1)


def attend(w: dict[str, np.ndarray], given: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    """Masked attention of each block's subwords over the block before and their own past.

    Gives what stands at each place and the same by column, the part of it that is the block's own,
    what that asks for, how much it attends to each place, and what it finds there.  Keys and values are never
    computed: their weights are applied to what asks and to what is found, which are fewer.
    """
    x = w["E"].take(given, axis=0)
    x += w["P"]
    own = x[:, BLOCK:].reshape(-1, WIDTH)
    q = (own @ (w["Q"] @ w["K"].T * np.float32(WIDTH ** -0.5))).reshape(-1, BLOCK, WIDTH)
    across = np.ascontiguousarray(x.transpose(0, 2, 1))
    a = np.matmul(q, across)
    a += _LATER
    a[~there, :, :BLOCK] = -1e9
    if a.max() > 60:  # a fitted score is far lower, and float32 holds exp(60) times a row
        np.minimum(a, 60, out=a)
    np.exp(a, out=a)
    a /= (a @ np.ones(2 * BLOCK, np.float32))[..., None]
    return x, across, own, q, a, np.matmul(a, x).reshape(-1, WIDTH)


#: Subwords whose classes are weighed in one matrix product: few enough to stay in the processor's cache.
AT_ONCE = 16 * BLOCK


def weigh(w: dict[str, np.ndarray], own: np.ndarray, found: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What predicts each next class, with a last 1, and every class's chance but for a factor; both ``AT_ONCE`` at a time."""
    h = np.ones((len(own), WIDTH + 1), np.float32)
    np.add(own, found @ (w["V"] @ w["O"]), out=h[:, :WIDTH])
    h = h.reshape(-1, AT_ONCE, WIDTH + 1)
    # Powers of 2 are faster than those of e.
    z = np.matmul(h, np.concatenate([w["U"], w["b"][None]]) * np.float32(np.log2(np.e)), out=room[:len(h)])
    if z.max() > 110:  # float32 holds no larger power, times a row
        z -= z.max(axis=2, keepdims=True)
    return h, np.exp2(z, out=z)


def filled(pick: np.ndarray, given: np.ndarray, target: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The picked blocks, with some repeated without targets to make whole products of ``AT_ONCE`` subwords."""
    n = len(pick)
    pick = np.resize(pick, -(-n * BLOCK // AT_ONCE) * AT_ONCE // BLOCK)
    y = target[pick]
    y[n:] = -1
    return given[pick], y.reshape(-1), there[pick]


def log_chances(model: Model, given: np.ndarray, target: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The natural log probability of each target's class, and that a word begins there; padding left out."""
    sums = np.stack([np.ones(CLASSES, np.float32), model.begins], axis=1)
    room, out = np.empty((4, AT_ONCE, CLASSES), np.float32), [np.zeros((2, 0), np.float32)]
    step = len(room) * AT_ONCE // BLOCK
    for i in range(0, len(given), step):
        ids, y, here = filled(np.arange(i, min(i + step, len(given))), given, target, there)
        _, _, own, _, _, found = attend(model.weights, ids, here)
        chances = weigh(model.weights, own, found, room)[1].reshape(-1, CLASSES)
        total = chances @ sums
        hit = np.stack([chances[np.arange(len(y)), np.maximum(y, 0)], total[:, 1]])[:, y >= 0]
        out.append(np.log(hit + np.float32(1e-30)) - np.log(total[y >= 0, 0]))
    return np.concatenate(out, axis=1)


def slopes(w: dict[str, np.ndarray], given: np.ndarray, y: np.ndarray, there: np.ndarray, room: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean cross-entropy of the targets ``y`` changes with each weight."""
    x, across, own, q, a, found = attend(w, given, there)
    h, z = weigh(w, own, found, room)
    flat = z.reshape(-1, CLASSES)
    total = flat @ np.ones(CLASSES, np.float32)
    flat[np.arange(len(y)), np.maximum(y, 0)] -= total
    share = ((y >= 0) / (total * np.float32(max(1, np.count_nonzero(y >= 0))))).astype(np.float32)[:, None]
    dh = np.matmul(z, np.ascontiguousarray(w["U"].T)).reshape(-1, WIDTH) * share
    h *= share.reshape(-1, AT_ONCE, 1)
    last = np.matmul(h.transpose(0, 2, 1), z).sum(axis=0)
    told = found.T @ dh
    dfound = dh @ (w["V"] @ w["O"]).T
    back = dfound.reshape(-1, BLOCK, WIDTH)
    ds = np.matmul(back, across)
    ds -= np.einsum("ij,ij->i", dfound, found).reshape(-1, BLOCK, 1)
    ds *= a
    dq = np.matmul(ds, x).reshape(-1, WIDTH)
    scale = np.float32(WIDTH ** -0.5)
    asked = own.T @ dq * scale
    dx = np.matmul(ds.transpose(0, 2, 1), q)
    dx += np.matmul(a.transpose(0, 2, 1), back)
    dx[:, BLOCK:] += (dh + dq @ (w["K"] @ w["Q"].T * scale)).reshape(-1, BLOCK, WIDTH)
    # Places are put in order of their classes, so that each class's rows are summed in one stretch.
    place = given.reshape(-1).astype(np.uint16)
    sizes = np.bincount(place, minlength=CLASSES)
    seen = np.flatnonzero(sizes)
    embed = np.zeros((CLASSES, WIDTH), np.float32)
    embed[seen] = np.add.reduceat(dx.reshape(-1, WIDTH).take(np.argsort(place, kind="stable"), axis=0), (np.cumsum(sizes) - sizes)[seen], axis=0)
    return {"E": embed, "P": dx.sum(axis=0), "Q": asked @ w["K"], "K": asked.T @ w["Q"], "V": told @ w["O"].T,
            "O": w["V"].T @ told, "U": last[:WIDTH], "b": last[WIDTH]}


def fit(given: np.ndarray, target: np.ndarray, there: np.ndarray, steps: int = 800, batch: int = 256,
        rate: float = 0.01, start: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Attention weights for blocks of classes, by Adam on the cross-entropy.

    With ``start``, it goes on from there and takes every block once, whatever ``steps`` says.
    """
    rng = np.random.default_rng(0)
    shape = {"E": (CLASSES, WIDTH), "P": (2 * BLOCK, WIDTH), "Q": (WIDTH, WIDTH), "K": (WIDTH, WIDTH),
             "V": (WIDTH, WIDTH), "O": (WIDTH, WIDTH), "U": (WIDTH, CLASSES)}
    w = {n: rng.normal(0, 0.02 if n == "P" else s[0] ** -0.5 if n != "E" else 0.5, s).astype(np.float32) for n, s in shape.items()}
    w["b"] = np.log(np.bincount(target[target >= 0], minlength=CLASSES) + 1.0).astype(np.float32)
    w["b"] -= w["b"].max()
    if start is not None:
        w = {n: x.copy() for n, x in start.items()}
        order, steps = rng.permutation(len(given)), -(-len(given) // batch)
    mean, square = ({n: np.zeros_like(x) for n, x in w.items()} for _ in range(2))
    room = np.empty((-(-batch * BLOCK // AT_ONCE), AT_ONCE, CLASSES), np.float32)  # kept, since memory for each step anew takes longer than the step
    for step in range(1, steps + 1 if len(given) else 0):
        pick = rng.integers(0, len(given), batch) if start is None else order[step - 1::steps]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for n, g in slopes(w, *filled(pick, given, target, there), room).items():
            mean[n] += 0.1 * (g - mean[n])
            square[n] += 0.01 * (g * g - square[n])
            w[n] -= (now * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


def examples(subwords: Subwords, classes: np.ndarray, parts: Iterable[pa.Table | pa.RecordBatch]) -> list[np.ndarray]:
    """The blocks of all texts, as ``blocks`` gives them."""
    found = [(np.zeros((0, 2 * BLOCK), np.int32), np.zeros((0, BLOCK), np.int32), np.zeros(0, bool))]
    for part in parts:
        ids, edges, _ = sequences(subwords, part)
        found.append(blocks(classes[ids], edges, classes[subwords.end]))
    return [np.concatenate(x) for x in zip(*found)]


def train(docs: DataFrame, vocabulary: str, sample: int = 1500, sample_bytes: int = 8 << 20) -> Model:
    """Count subword pairs and fit attention, both over all of ``docs``.

    Attention starts from a fit on at most ``sample`` whole documents, drawn by a hash, that take
    at most ``sample_bytes`` together; then it learns from every document, spread over tasks.
    """
    ship_package(docs.sparkSession, larder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = load_subwords(vocabulary)
        kinds = subwords.end + 1
        total = np.zeros(GROUPS * kinds, np.int32)
        for batch in batches:
            for part in tx.pieces(batch, limit=2 << 20):
                ids = sequences(subwords, part)[0]
                pairs, n = np.unique(group(before(ids, subwords.end)) * kinds + ids, return_counts=True)
                total[pairs] += n.astype(np.int32)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(total[pairs])], ["pair", "n"])

    # At most one row per group and subword of the vocabulary, whatever the size of the corpus.
    found = docs.select("text").mapInArrow(count, "pair int, n int").groupBy("pair").agg(F.sum("n").cast("float").alias("n")).toArrow()
    subwords = load_subwords(vocabulary)
    pairs = np.zeros(GROUPS * (subwords.end + 1), np.float32)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    classes, within = classify(pairs.reshape(GROUPS, -1), subwords.begins)

    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    drawn = docs.select("doc_id", size).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()
    chosen, left = [], sample_bytes
    for r in drawn:
        if r.size <= left:
            chosen.append(r.doc_id)
            left -= r.size
    texts = docs.where(F.col("doc_id").isin(chosen)).select("text").toArrow()
    first = fit(*examples(subwords, classes, tx.pieces(texts)))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = load_subwords(vocabulary)
        total, n = np.zeros(sum(x.size for x in first.values())), 0
        for batch in batches:
            # Texts are taken in pieces, so that memory stays bounded; each piece goes on from the common start.
            for part in tx.pieces(batch):
                own = examples(subwords, classes, [part])
                weights = fit(*own, rate=0.001, start=first)
                total += len(own[0]) * np.concatenate([x.reshape(-1) for x in weights.values()])
                n += len(own[0])
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))], ["i", "total", "n"])

    mean = (docs.where("text is not null").select("text").mapInArrow(go_on, "i long, total double, n long").groupBy("i")
            .agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("i").toArrow().column("mean").to_numpy())
    if len(mean):
        ends = np.cumsum([x.size for x in first.values()])[:-1]
        first = {n: x.reshape(first[n].shape).astype(np.float32) for n, x in zip(first, np.split(mean, ends))}
    begins = np.zeros(CLASSES, np.float32)
    begins[classes[subwords.begins]] = 1
    return Model(first, classes, within, begins)


def score(docs: DataFrame, learn: Column, vocabulary_path: str | None = None, sample: int = 1500) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Documents where ``learn`` holds are learned from.  Tokens are the words, ``A``-``Z``
    lower-cased, and one end; a NULL or blank text is the end alone.  ``base_score`` is
    the log10 probability under add-one smoothed counts, ``score`` the model's.
    ``vocabulary_path`` names a ``tiktoken`` rank file; by default
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.  The driver reads it.
    """
    if not vocabulary_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary: pass vocabulary_path or set TOKENIZER_DIR to the folder of byte_bpe_50k.tiktoken")
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    spark = docs.sparkSession
    model = train(docs.where(learn), vocabulary, sample)
    shared = spark.sparkContext.broadcast((vocabulary, model))
    shards = Shards(docs.select("doc_id", F.concat(F.when(learn, "1").otherwise("0"), F.coalesce("text", F.lit(""))).alias("text")))
    bits = shards.bits(0.3)

    def words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
        """Word hashes with one end per document, their documents, who is learned from, and the texts."""
        import pyarrow.compute as pc

        learned = pc.equal(pc.utf8_slice_codeunits(table.column("text"), 0, 1), "1").to_numpy()
        texts = pa.table({"text": pc.utf8_slice_codeunits(table.column("text"), 1)})
        hashes, owners, base = [_END + np.zeros(len(learned), np.uint64)], [np.arange(len(learned))], 0
        for part in tx.pieces(texts):
            data, offsets = tx.utf8(part.column("text"))
            data = tx.lower_ascii(data)
            starts, ends, owner = tx.words(data, offsets)
            hashes.append(tx.span_hashes(data, starts, ends))
            owners.append(owner + base)
            base += part.num_rows
        return np.concatenate(hashes), np.concatenate(owners), learned, texts

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, owner, learned, _ = words(table)
        keys, where = np.unique(hashes, return_inverse=True)
        return keys, np.bincount(where, learned[owner], len(keys)).astype(np.int64)

    def apply(table: pa.Table, told: dict[int, bytes]) -> pa.Table:
        vocabulary, model = shared.value
        subwords = load_subwords(vocabulary)
        hashes, owner, _, texts = words(table)
        _, where = np.unique(hashes, return_inverse=True)
        count, n = np.frombuffer(told.get(0, b""), np.int64)[where], table.num_rows
        with np.errstate(divide="ignore"):
            share = np.log(count) - np.log(max(tokens, 1))
        scores, word, text = [np.zeros(0)], n, 0
        for part in tx.pieces(texts):
            ids, edges, sizes = sequences(subwords, part)
            given, target, there = blocks(model.classes[ids], edges, model.classes[subwords.end])
            chance, begin = log_chances(model, given, target, there).astype(np.float64)
            chance += model.within[group(before(ids, subwords.end)), ids]
            first = np.cumsum(sizes) - sizes
            last = np.searchsorted(first, edges[1:])  # one past each text's end, which is its last word
            opened = begin[first]
            closed = np.r_[opened[1:], 0]
            closed[last - 1] = 0
            spelled = np.add.reduceat(chance, first) - opened + closed
            known = np.insert(share[word:word + len(sizes) - part.num_rows], last - np.arange(1, part.num_rows + 1),
                              share[text:text + part.num_rows])
            scores.append(np.add.reduceat(np.logaddexp(spelled, known) - np.log(2), np.r_[0, last[:-1]]) / np.log(10))
            word, text = word + len(sizes) - part.num_rows, text + part.num_rows
        return pa.table({
            "doc_id": table.column("doc_id"), "n_tokens": pa.array(np.bincount(owner, minlength=n)),
            "n_known": pa.array(np.bincount(owner, count > 0, n).astype(np.int64)),
            "log_counts": pa.array(np.bincount(owner, np.log10(count + 1.0), n)), "score": pa.array(np.concatenate(scores))})

    counts = answer(shards.send(ask, bits), "sum").checkpoint()
    known = counts.agg(F.sum("total").alias("tokens"), F.sum("positive").alias("kinds")).first()
    tokens, kinds = known.tokens or 0, known.kinds or 0
    return (shards.read(apply, counts, SCORED)
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"), "score"))
