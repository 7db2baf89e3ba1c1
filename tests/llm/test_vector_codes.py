"""Vector codes against plain integer arithmetic."""

import math
import random

import numpy as np
import pytest

from larder.llm.vector_codes import compress, products

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for bits, width in ((8, 16), (26, 16), (27, 300), (31, 2)):
        x, y = (rng.integers(-(1 << bits), 1 << bits, (20, width)) for _ in range(2))
        want = [[sum(int(a) * int(b) for a, b in zip(u, v)) for v in y] for u in x]
        assert products(x, y).tolist() == want


def expected(rows, parts, entries, rounds):
    """Codes, errors and codebooks with Python's own integers."""
    good = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(good[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in good[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, v in good:
                members[nearest(cut(v, p), books[p])[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])]
    found = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in good}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes(spark):
    rng = random.Random(2)
    rows = [(i, [np.float32(rng.gauss(0, 0.3)).item() for _ in range(12)], i % 3, "clash") for i in range(300)]
    rows += [(300 + i, rows[i % 5][1], None, None) for i in range(40)]  # copies
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11]
    rows += [(-i, v, 1, None) for i, v in enumerate(odd, 1)]
    codes, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=20)
    want, want_books = expected(rows, 4, 20, 4)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_few_huge_and_uneven_vectors(spark):
    rows = [(1, [1e30, 0.0, 1.0], 1, None), (2, [-1e30, 0.5, 1.0], 1, None), (3, [0.0, 0.0], 1, None)]
    codes = compress(spark.createDataFrame(rows, SCHEMA)).codes.collect()
    assert sorted((r.vec_id, r.error) for r in codes) == [(1, 0), (2, 0)]  # the third has another length
    nothing = compress(spark.createDataFrame([], SCHEMA))
    assert nothing.codes.count() == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame(rows, SCHEMA), entries=257)
