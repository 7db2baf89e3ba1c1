"""Quality rules whose cutoffs come with a guarantee.

Each rule scores a document (share of symbols, of repeated lines, ...) and
rejects it at a cutoff.  Cutoffs are learned per stratum (language) from
labelled documents: they are admissible only if an exact binomial test shows
that at most ``risk`` of the stratum's good documents fail any of them.

All rules are tested together, against the whole risk.  The bad documents alone
decide in which order the cutoffs are lowered; the good ones then test each step
and stop at the first failure, so the steps cost no error.  With four strata, 223
good documents suffice if none fails.  Large strata can also afford to test
each rule alone, with its part of the risk, and take what pays better.  Strata and
both ways share the error level (Bonferroni), so all guarantees hold together.
Rules that never pay reject nothing.  Strata with too few good documents for any
cutoff are judged by the base rules alone, and a warning names them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import larder
from larder.llm import text as tx
from larder.session import ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: Rule scores from 0 to 1, higher is worse.
SCORES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
LEVELS = 100
#: The part of the error level for testing all rules together; the rest is for each rule alone.
TOGETHER = 0.9
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def text_counts(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """The numbers in ``COUNTS`` for every text; a NULL text counts as empty."""
    out: dict[str, list[np.ndarray]] = {c: [] for c in COUNTS}
    for part in tx.pieces(table):
        data, offsets = tx.utf8(part.column("text"))
        n = part.num_rows
        starts, ends, owner = tx.words(data, offsets)
        edges = tx.bounds(owner, n)

        def per_text(flags: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(flags)]
            return sums[offsets[1:]] - sums[offsets[:-1]]

        grams, at = tx.gram_hashes(tx.span_hashes(data, starts, ends), owner, 3)
        again = repeated(grams, owner[at], first_too=True)
        cover = np.zeros(len(starts) + 1, np.int64)
        cover[at[again]] += 1
        cover[at[again] + 3] -= 1
        repeats = np.r_[0, np.cumsum(np.cumsum(cover[:-1]) > 0)]
        breaks = np.flatnonzero(data == 10)
        begin = np.unique(np.r_[offsets[:-1], breaks + 1])
        begin = begin[begin < len(data)]
        line = np.unique(np.searchsorted(begin, starts, side="right") - 1)
        stop = np.minimum(np.r_[begin[1:], len(data)], len(data))
        stop = stop - ((stop > begin) & (data[np.maximum(stop, 1) - 1] == 10)) if len(data) else stop
        own = np.searchsorted(offsets, begin[line], side="right") - 1
        dup = repeated(tx.span_hashes(data, begin[line], stop[line]), own, first_too=False)
        for name, value in zip(COUNTS, [
                np.diff(edges), per_text(_CHARACTER[data] & ~tx.SPACE[data]), per_text(_SYMBOL[data]),
                np.bincount(own[dup], minlength=n), repeats[edges[1:]] - repeats[edges[:-1]],
                np.bincount(own, minlength=n), per_text(_CAPITAL[data])]):
            out[name].append(value.astype(np.int64))
    return {c: np.concatenate(x) if x else np.zeros(0, np.int64) for c, x in out.items()}


def repeated(hashes: np.ndarray, owner: np.ndarray, first_too: bool) -> np.ndarray:
    """Which entries equal an earlier one of the same owner, or any other one if ``first_too``."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = same
    if first_too:
        out[order[:-1]] |= same
    return out


def with_counts(docs: DataFrame, *passed: str) -> DataFrame:
    """Columns ``passed`` of ``docs`` and the text's counts."""
    ship_package(docs.sparkSession, larder)
    given = docs.select("text", *(F.col(c) for c in passed))
    schema = T.StructType([given.schema[c] for c in passed] + [T.StructField(c, T.LongType()) for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in passed] + [pa.array(counts[c]) for c in COUNTS], [*passed, *COUNTS])

    return given.mapInArrow(count, schema)


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials, or 1 where it exceeds about a half."""
    if k >= n * p:
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total = term
    while k > 0 and term > total * 1e-16:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return total


def best_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float, price: float) -> int:
    """The lowest-loss admissible cutoff for counts of good and bad documents by score level.

    ``price`` is how many bad documents must go for each good one that goes.
    Returns ``LEVELS + 1`` (reject nothing) if no cutoff is admissible or pays.
    """
    n, best, choice = int(good.sum()), 0.0, LEVELS + 1
    for level in range(LEVELS, 0, -1):
        lost, caught = int(good[level:].sum()), int(bad[level:].sum())
        if binomial_tail(lost, n, risk) > error:
            break
        if caught - price * lost > best:
            best, choice = caught - price * lost, level
    return choice


def joint_cutoffs(levels: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float, error: float,
                  price: float) -> np.ndarray:
    """The lowest-loss cutoffs, one for each rule, that are admissible together.

    ``good`` and ``bad`` count the documents with the scores in each row of ``levels``.
    The rule by which most remaining bad documents stand out is lowered first, to where
    it rejects those.  Good documents have no say in this order, or the test would not hold.
    """
    cutoffs = np.full(levels.shape[1], LEVELS + 1)
    best, choice, top = 0.0, cutoffs.copy(), levels.argmax(axis=1)
    left = (bad > 0) & (levels.max(axis=1) > 0)
    while left.any():
        rule = np.bincount(top[left], bad[left]).argmax()
        for level in np.unique(levels[left & (top == rule), rule])[::-1]:
            cutoffs[rule] = level
            fails = (levels >= cutoffs).any(axis=1)
            lost = int(good[fails].sum())
            if binomial_tail(lost, int(good.sum()), risk) > error:
                return choice
            if bad[fails].sum() - price * lost > best:
                best, choice = bad[fails].sum() - price * lost, cutoffs.copy()
        left &= ~fails
    return choice


def learn_cutoffs(counted: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05,
                  price: float = 20.0) -> DataFrame:
    """One row per stratum with a cutoff for each rule, as a percentage of the score.

    ``enough`` tells whether the stratum has enough good documents for any cutoff.

    ``counted`` has doc_id, stratum and the counts; ``labels`` has doc_id and
    quality (1 good, 0 bad, NULL ignored).  Documents that fail the base rules
    take no part.  Strata without labelled documents get no row.
    """
    rated = (counted.where(f"not ({BASE_FAILED})")
             .join(labels.where("quality is not null").select("doc_id", "quality").distinct(), "doc_id")
             .select("stratum", "quality", *(
                 F.expr(f"least({LEVELS}, cast({LEVELS} * ({score}) as int))").alias(name) for name, score in SCORES.items())))
    table = (rated.groupBy("stratum", *SCORES)
             .agg(F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad"))
             .checkpoint())
    error /= max(1, table.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        levels, good, bad = rows[list(SCORES)].to_numpy(), rows.good.to_numpy(), rows.bad.to_numpy()
        alone = np.array([best_cutoff(*(np.bincount(level, x, LEVELS + 1) for x in (good, bad)), risk / len(SCORES),
                                      (1 - TOGETHER) * error / len(SCORES), price) for level in levels.T])
        together = joint_cutoffs(levels, good, bad, risk, TOGETHER * error, price)

        def gain(cutoffs: np.ndarray) -> float:
            return float((bad - price * good)[(levels >= cutoffs).any(axis=1)].sum())

        best = max(together, alone, key=gain)
        enough = binomial_tail(0, int(good.sum()), risk) <= TOGETHER * error
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "enough": [enough]} | {r: [c] for r, c in zip(SCORES, best)})

    return table.groupBy("stratum").applyInPandas(
        choose, "stratum string, enough boolean, " + ", ".join(f"{r} int" for r in SCORES))


def judge(docs: DataFrame, labels: DataFrame, *passed: str, stratum: str = "lang", **settings) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the columns ``passed`` for every document.

    A NULL or empty text fails the base rules.  Documents of a stratum without
    labels are judged by the base rules alone.  An empty table gives no rows.
    """
    inner = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text",
                        F.struct(*passed, F.lit(0).alias("_")).alias("passed"))
    # One row per stratum that has labels: collected so that its size is known before it is broadcast.
    cutoffs = learn_cutoffs(with_counts(inner, "doc_id", "stratum"), labels, **settings).checkpoint()
    short = (inner.select("stratum").distinct().join(cutoffs.where("enough"), "stratum", "left_anti")
             .orderBy("stratum").limit(20).collect())
    if short:
        logging.getLogger(__name__).warning(
            "Too few labelled good documents for learned cutoffs, only base rules apply (20 strata at most are named): %s",
            ", ".join(repr(r.stratum) for r in short))
    small = F.broadcast(cutoffs) if cutoffs.count() <= 10_000 else cutoffs
    fails = " or ".join(f"coalesce({LEVELS} * ({score}) >= {rule}, false)" for rule, score in SCORES.items())
    return (with_counts(inner, "doc_id", "stratum", "passed").join(small, "stratum", "left")
            .withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", F.expr(f"not base_failed and not ({fails})"))
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", *(F.col("passed")[c].alias(c) for c in passed)))


def keep_good(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that pass, with their own columns."""
    whole = docs.select("doc_id", "text", settings.get("stratum", "lang"), F.struct("*").alias("document"))
    return judge(whole, labels, "document", **settings).where("kept").select("document.*")
