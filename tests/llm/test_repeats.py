"""Repeat removal and near-duplicate groups against brute force on small, awkward texts."""

import random
import re

import pytest

from larder.llm.near_duplicates import near_duplicate_groups
from larder.llm.repeated_bytes import remove_repeated_bytes
from larder.llm.repeated_passages import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, edited copies, periodic, blank and non-ASCII ones."""
    rng = random.Random(5)
    make = lambda n: [f"{rng.choice('abcdéü')}{rng.randrange(900)}" for _ in range(n)]
    passage, base = " ".join(make(60)), make(200)
    out = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  TWO", 5: "x " * 90, 6: "x " * 70, 7: "=" * 300, 8: "=" * 120}
    for i in range(10, 40):
        own = make(rng.randrange(5, 120))
        if i % 3 == 0:
            own.insert(len(own) // 2, passage)
        out[i] = " ".join(own)
    for i in range(40, 60):
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = "new"
        out[i] = "\n".join(copy)
    out[60] = out[61] = out[12]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(3)


def test_repeated_passages(docs, texts):
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    seen = set()
    for i in sorted(texts):
        words, gone = WORD.findall(texts[i] or ""), set()
        for a in range(len(words) - 19):
            run = tuple(words[a:a + 20])
            if run in seen:
                gone.update(range(a, a + 20))
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].kept, got[i].n_words, got[i].n_removed) == (kept, len(words), len(gone)), i
        assert {k for s in got[i].spans for k in range(s.start, s.end)} == gone
        assert all(s.source <= i for s in got[i].spans)
    assert len(got) == len(texts)


def test_repeated_bytes(docs, texts):
    got = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    first = {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = {a + k for a in range(len(raw) - 49) if first.setdefault(raw[a:a + 50], i) < i for k in range(50)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(raw) if k not in gone), i
        assert (got[i].n_bytes, got[i].n_removed) == (len(raw), len(gone))
        assert len(got[i].spans) == sum(k - 1 not in gone for k in gone)
    assert len(got) == len(texts)


@pytest.mark.parametrize("block_nodes", [10_000, 4])
def test_near_duplicate_groups(docs, texts, block_nodes):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, block_nodes=block_nodes).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert remove_repeats(none).isEmpty()
    assert remove_repeated_bytes(none).isEmpty()
    assert near_duplicate_groups(none).isEmpty()
