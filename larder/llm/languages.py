"""Tell which languages a text is written in, and how much of it each takes.

A text is a mixture: every word is drawn from one of its languages.  A language
spells words letter by letter, each letter depending on the two before it; these
letter n-grams are counted over all labelled texts.  Expectation-maximisation then
estimates each text's proportions from its words' likelihoods.

With enough languages to choose from, any text fits a little better.  So a language
only stays in a text's set if it explains the text better by more than a penalty that
grows with the text's length, starting from the least used one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import larder
from larder.llm import text as tx
from larder.session import ship_package

#: Every ASCII byte but letters parts words; other bytes are taken for letters.
GAPS = np.arange(256) < 128
GAPS[[*range(65, 91), *range(97, 123)]] = False
#: Letters as 6 bits: 0 is a gap, ``a`` to ``z`` come next, and other bytes share the rest.
LETTER = np.where(GAPS, 0, np.r_[np.arange(128) % 32, 27 + np.arange(128) % 37]).astype(np.int32)
GRAMS = 1 << 18
UNKNOWN = "und"


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three letters in a row as one number, where each word's first one is, and each word's text.

    A word begins after two gaps and ends with one, so that its first and last letters count as such.
    """
    starts, ends, owner = tx.words(data, offsets, GAPS)
    # The letters of all words, each followed by one gap.
    size = ends - starts + 1
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first - starts, size)
    letters = LETTER[data[np.minimum(place, len(data) - 1)]]
    letters[first + size - 1] = 0
    before = np.r_[np.int32(0), letters[:-1]]
    earlier = np.r_[np.int32(0), before[:-1]]
    earlier[first] = 0
    return earlier << 12 | before << 6 | letters, first, owner


def count_grams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``text, lang`` by name, and log chances: by three letters, then language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in tx.pieces(batch):
                langs = part.column("lang").dictionary_encode()
                grams, first, owner = letter_grams(*tx.utf8(part.column("text")))
                kind = np.repeat(langs.indices.to_numpy()[owner], np.diff(np.r_[first, len(grams)]))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    ids, n = np.unique(grams[kind == i], return_counts=True)
                    total.setdefault(lang, np.zeros(GRAMS, np.int64))[ids] += n
        for lang, n in total.items():
            ids = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids), pa.array(n[ids])], ["lang", "gram", "n"])

    # At most one row for each language and three letters, whatever the number of texts.
    found = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found.column("lang").to_pylist()))
    counts = np.zeros((GRAMS, len(names)), np.float32)
    place = {name: i for i, name in enumerate(names)}
    counts[found.column("gram").to_numpy(), [place[x] for x in found.column("lang").to_pylist()]] = found.column("n").to_numpy()
    after = counts.reshape(GRAMS // 64, 64, len(names))
    # Letters after letters: half a count more for each letter, so that nothing is impossible.
    return names, np.log((after + 0.5) / (after.sum(axis=1, keepdims=True) + 32)).reshape(counts.shape)


def mixtures(words: np.ndarray, edges: np.ndarray, allowed: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Each text's proportions of the ``allowed`` languages, and the log likelihood they reach.

    ``words`` has every word's log likelihood by language; every text has at least one word.
    """
    sizes = np.diff(edges)
    top = words.max(axis=1, keepdims=True)
    chance = np.exp(words - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = chance * np.repeat(share, sizes, axis=0)
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
        share = np.add.reduceat(joint, edges[:-1], axis=0) / sizes[:, None]
    total = np.maximum((chance * np.repeat(share, sizes, axis=0)).sum(axis=1), 1e-30)
    return share, np.add.reduceat(np.log(total) + top[:, 0], edges[:-1])


def choose(words: np.ndarray, edges: np.ndarray, penalty: float) -> np.ndarray:
    """Each text's proportions over the set of languages with the best penalised likelihood."""
    sizes, kinds = np.diff(edges), words.shape[1]
    cost = penalty * np.log(sizes + 1.0)
    alone = np.add.reduceat(words, edges[:-1], axis=0)
    best = alone.argmax(axis=1)
    share, reached = mixtures(words, edges, np.ones((len(sizes), kinds)))
    out = np.eye(kinds)[best]
    # No set fits better than all languages together: where that gains too little, one language is best.
    open_ = np.flatnonzero(reached - alone[np.arange(len(sizes)), best] > cost)
    share, reached, allowed = share[open_], reached[open_], np.ones((len(open_), kinds))
    while len(open_):
        out[open_] = share
        again = np.where(allowed > 0, share, np.inf).argmin(axis=1)
        allowed[np.arange(len(open_)), again] = 0
        pick = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in open_])
        fewer, fit = mixtures(words[pick], np.r_[0, np.cumsum(sizes[open_])], allowed)
        better = (reached - fit <= cost[open_])
        out[open_[better]] = fewer[better]
        better &= allowed.sum(axis=1) > 1
        open_, share, reached, allowed = open_[better], fewer[better], fit[better], allowed[better]
    return out


def identify(docs: DataFrame, labelled: DataFrame, penalty: float = 3.0) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for every document of ``docs``.

    ``labelled`` has ``text`` and ``lang``; rows with a NULL in either are not learned from.
    ``languages`` has the proportion of each language in the text's set, largest first;
    ``lang_pred`` is the first of them and ``score`` its proportion.  Of equal proportions,
    the first language by name leads.  A NULL text, a text without any letter, and every text
    if nothing was learned is ``und``, with score 0 and no languages.  ``penalty`` is the cost
    of another language, in units of the log number of words.  Extra columns are ignored,
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark, larder)
    names, table = count_grams(labelled.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null"))
    shared = spark.sparkContext.broadcast(table)
    share = pa.struct([("lang", pa.string()), ("share", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch):
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                grams, first, owner = letter_grams(*tx.utf8(part.column("text")))
                if len(first) and names:
                    spelled = np.add.reduceat(shared.value[grams], first, axis=0).astype(np.float64)
                    texts, begin = np.unique(owner, return_index=True)
                    mix = choose(spelled, np.r_[begin, len(owner)], penalty)
                    for text, row in zip(texts, mix):
                        order = np.argsort(-row, kind="stable")
                        found[text] = [{"lang": names[i], "share": min(1.0, float(row[i]))} for i in order if row[i] > 0]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(share))], ["doc_id", "languages"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    best = F.get("languages", F.lit(0))
    return (docs.select(F.col("doc_id").cast("long"), lettered.alias("text"))
            .mapInArrow(predict, "doc_id long, languages array<struct<lang: string, share: double>>")
            .select("doc_id", F.coalesce(best.lang, F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(best.share, F.lit(0.0)).alias("score"), "languages"))
