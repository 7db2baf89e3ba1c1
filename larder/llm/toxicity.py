"""Toxicity by multiple-instance learning: document labels teach a sentence model.

A sentence's probability of being toxic comes from its words; a document is
toxic if any sentence is (noisy-or).  Training adjusts word weights so that the
combined probability fits the documents' labels, which singles out the
offending sentences without sentence labels.  The model is fitted on a bounded
sample of labelled documents; every document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import larder
from larder.llm import text as tx
from larder.session import ship_package

BITS = 18
#: Besides the whole word, its first so many bytes count, so that inflected forms share what is learned.
STEMS = (5, 6, 7)
_STOP = np.isin(np.arange(256), list(b".!?\n"))
SCORED = "doc_id long, score double, worst_score double, worst_start long, worst_end long"


@dataclass
class SentenceModel:
    """Weights of hashed words and a bias."""

    weights: np.ndarray
    bias: float


def sentence_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashed words and stems, the sentence of each, each sentence's text, and sentence starts and ends.

    Sentences end at ``.``, ``!``, ``?`` or a line's end; those without a word are left out.
    """
    data = tx.lower_ascii(data)
    starts, ends, owner = tx.words(data, offsets, tx.PUNCTUATION)
    parts = [ends] + [np.minimum(ends, starts + n) for n in STEMS]
    ids = np.concatenate([(tx.span_hashes(data, starts, x) >> np.uint64(64 - BITS)).astype(np.int32) for x in parts])
    part = np.cumsum(_STOP[data])[starts] + owner if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = np.diff(part) > 0
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)] - 1
    if not len(starts):
        return ids, starts, owner, starts, ends
    return ids, np.tile(np.cumsum(new) - 1, len(parts)), owner[first], starts[first], ends[last]


def sentence_scores(model: SentenceModel, ids: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    return model.bias + np.bincount(sentence, model.weights[ids], n)


def noisy_or(z: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The chance that any sentence of each text is toxic; 0 for a text without sentences."""
    return -np.expm1(-np.bincount(owner, np.logaddexp(0, z), n))


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 40, least_deviations: float = 4.0,
        rate: float = 0.3, decay: float = 1e-3) -> SentenceModel:
    """Fit on (word ids, sentence numbers, label) of each document.

    Only words whose share of toxic documents lies ``least_deviations`` standard
    deviations or more from the average get a weight; chance words would let the
    model learn single documents by heart.
    """
    model = SentenceModel(np.zeros(1 << BITS), -5.0)
    held, toxic = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for ids, _, label in samples:
        own = np.unique(ids)
        held[own] += 1
        toxic[own] += label
    share = sum(y for _, _, y in samples) / max(1, len(samples))
    known = (held >= 4) & (np.abs(toxic - share * held) > least_deviations * np.sqrt(held * share * (1 - share)))
    steps, bias_step = np.full(1 << BITS, 1e-8), 1e-8
    rng = np.random.default_rng(0)
    for _ in range(epochs if samples else 0):
        for chosen in np.array_split(rng.permutation(len(samples)), max(1, len(samples) // 256)):
            picked = [samples[i] for i in chosen]
            counts = np.array([s.max(initial=-1) + 1 for _, s, _ in picked])
            base = np.cumsum(counts) - counts
            ids = np.concatenate([x for x, _, _ in picked])
            sentence = np.concatenate([s + b for (_, s, _), b in zip(picked, base)])
            owner = np.repeat(np.arange(len(picked)), counts)
            label = np.array([y for _, _, y in picked])
            z = sentence_scores(model, ids, sentence, counts.sum())
            whole = np.clip(noisy_or(z, owner, len(picked)), 1e-9, 1 - 1e-9)
            slope = np.where(label == 1, -(1 - whole) / whole, 1.0)[owner] * np.exp(-np.logaddexp(0, -z))
            grad = np.bincount(ids, slope[sentence], 1 << BITS) * known + decay * model.weights
            steps += grad ** 2
            model.weights -= rate * grad / np.sqrt(steps)
            bias_step += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(bias_step)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> SentenceModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of ``doc_id``.

    ``labels`` has doc_id and toxic; rows with a NULL are ignored.  Without labelled
    documents the model finds every text harmless.
    """
    ship_package(docs.sparkSession, larder)
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch):
                ids, sentence, owner, _, _ = sentence_words(*tx.utf8(part.column("text")))
                order = np.argsort(sentence, kind="stable")
                ids, sentence = ids[order], sentence[order]
                edges, first = tx.bounds(owner[sentence], part.num_rows), tx.bounds(owner, part.num_rows)
                sentence = sentence.astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                    pa.array([(sentence[a:b] - f).astype(np.int32).tobytes() for a, b, f in zip(edges, edges[1:], first)], pa.binary()),
                    part.column("toxic").cast(pa.int32())], ["ids", "sentence", "toxic"])

    table = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
             .mapInArrow(words, "ids binary, sentence binary, toxic int").toArrow())
    return fit([(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32), y) for a, b, y in
                zip(*(table.column(c).to_pylist() for c in ("ids", "sentence", "toxic")))])


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, the document's score, and the score and byte range of its worst sentence.

    A NULL, empty or wordless text scores 0 and has no worst sentence.
    """
    ship_package(docs.sparkSession, larder)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SentenceModel(*shared.value)
        for batch in batches:
            for part in tx.pieces(batch):
                data, offsets = tx.utf8(part.column("text"))
                ids, sentence, owner, start, end = sentence_words(data, offsets)
                z, n = sentence_scores(own, ids, sentence, len(owner)), part.num_rows
                worst = np.lexsort((-z, owner))[tx.bounds(owner, n)[:-1].clip(max=max(0, len(owner) - 1))] if len(owner) else np.zeros(n, int)
                none = np.bincount(owner, minlength=n) == 0
                pick = lambda x: pa.array(x[worst] if len(x) else np.zeros(n, x.dtype), mask=none)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(noisy_or(z, owner, n)), pick(np.exp(-np.logaddexp(0, -z))),
                     pick(start - offsets[owner]), pick(end - offsets[owner])],
                    ["doc_id", "score", "worst_score", "worst_start", "worst_end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, SCORED)
