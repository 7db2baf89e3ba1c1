"""Periodic runs against a comparison of every word with every later one."""

import random
import re
from fractions import Fraction

import pytest

from larder.llm.periodic_runs import periodic_runs
from larder.llm.queries import run_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(words):
    """``(start, length, period)`` of every run."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                runs.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((a, n, p) for (a, n), p in runs.items())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, many with planted repeats: one word over and over, overlapping runs, long periods."""
    rng = random.Random(3)
    out = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "x " * 23, 5: "x " * 24, 6: "\nnà  né " * 300}
    for i in range(10, 60):
        words = [rng.choice("abcdefgh" if i % 2 else "ab") for _ in range(rng.randrange(10, 700))]
        for _ in range(i % 5):
            period, start = rng.choice([1, 2, 5, 9, 30, 90]), rng.randrange(len(words))
            for k in range(start + period, min(len(words), start + rng.randrange(3, 6) * period + 24)):
                words[k] = words[k - period]
        out[i] = " ".join(words)
    out[60] = out[13]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)


@pytest.mark.parametrize("tile_words", [1 << 18, 100])
def test_runs_and_kept_words(docs, texts, tile_words):
    got = {r.doc_id: r for r in periodic_runs(docs, tile_words).collect()}
    assert len(got) == len(texts) and sum(len(r.runs) for r in got.values()) > 30
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = expected(words)
        assert [tuple(r) for r in got[i].runs] == runs, i
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone), i


def test_report_names_the_run_with_most_repeats(docs, texts):
    for row in run_report(docs).collect():
        runs = expected(WORD.findall(texts[row.doc_id] or ""))
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_no_documents(docs):
    assert periodic_runs(docs.limit(0)).count() == 0
