"""Web archives as an exact round trip, and language-model scores against counts."""

import collections
import gzip
import hashlib
import io
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import language_model, queries, warc
from larder.session import new_folder


def test_archive_round_trip(spark):
    long = "é" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [(5, "u", long), (3, "u\r\nX: 1", long), (9, None, long), (1, "v", "short"), (2, "v", "short"), (4, "w", None), (6, "w", "\n")]
    raw, tidy = new_folder(spark, "raw"), new_folder(spark, "tidy")
    warc.write_archives(warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), raw, records=3)
    warc.normalise(spark, raw, tidy)
    got = {r.page_id: r for r in warc.read_records(spark, tidy).collect()}
    assert set(got) == {p[0] for p in pages}
    for page, _, html in pages:
        first = 3 if html == long else page
        assert got[page].refers_to == (None if first == page else first)
        assert got[page].payload == ("" if first != page else html or "")
    archives = collections.defaultdict(int)
    for r in spark.read.parquet(f"{tidy}/index").orderBy("archive", "offset").collect():
        assert r.offset == archives[r.archive]
        archives[r.archive] += r.length
        with open(r.archive.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            assert gzip.decompress(file.read(r.length)).startswith(b"WARC/1.1\r\n")
    # The index covers every file whole, and nothing else lies beside them.
    folder = next(iter(archives)).removeprefix("file:").rpartition("/")[0]
    sizes = {name: os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)}
    assert sizes == {name.rpartition("/")[2]: size for name, size in archives.items()}
    assert warc.read_records(spark, tidy, block_bytes=100).count() == len(pages)


def test_pages_that_repeat_are_marked_once_each(spark):
    text = "x" * 100
    pages = [(n, None, text) for n in (4, 2, 9, 9, 2)] + [(1, "u", text[1:]), (3, "u", text[1:])]
    got = warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in got) == [(1, 0), (2, 0), (2, 0), (3, 0), (4, 2), (9, 2), (9, 2)]


def test_archived_pages_by_brute_force(spark, data_dir, scratch):
    given = spark.read.parquet(os.path.join(data_dir, "odd", "pages.parquet"))
    (given.union(given.where("page_id % 3 = 0"))).write.parquet(f"{scratch}/pages.parquet")
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{scratch}/pages.parquet").collect()]
    first = {}
    for page, body in pages:
        first[body] = min(page, first.get(body, page))
    want = collections.Counter()
    for page, body in pages:
        refers = first[body] if len(body) >= 100 and first[body] != page else None
        want[page, len(body), hashlib.sha256(body).hexdigest(), "revisit" if refers is not None else "response", refers] += 1
    assert collections.Counter(map(tuple, queries.archived_pages(spark, scratch).collect())) == want


def test_cut_archives_are_refused():
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\n123456789\r\n\r\n")
    assert len(list(warc.split_records(warc.inflate(io.BytesIO(whole + whole))))) == 2
    assert len(list(warc.split_records(warc.inflate(io.BytesIO(whole + whole), step=7)))) == 2
    with pytest.raises(ValueError):
        list(warc.inflate(io.BytesIO(whole[:-12])))
    with pytest.raises(ValueError):
        list(warc.split_records([b"WARC/1.1\r\nContent-Length: 9\r\n\r\n123"]))


def test_scores(spark):
    rng = random.Random(4)
    nouns, verbs = ["cat", "dog", "bird", "fish"], ["runs", "sleeps", "eats"]
    texts = {i: " ".join(f"the {rng.choice(nouns)} {rng.choice(verbs)}" for _ in range(rng.randrange(1, 30))) for i in range(300)}
    texts |= {400: None, 401: " ", 402: "runs the the cat cat zyx", 403: "wide   spaces"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    tokens = {i: [*(t or "").split(" "), None] for i, t in texts.items()}
    tokens = {i: [w for w in t if w != ""] for i, t in tokens.items()}
    counts = Counter(w for i, t in tokens.items() if not held_out(i) for w in t)
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score(docs, learn).collect()}
    for i, t in tokens.items():
        assert abs(got[i].base_score - sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in t)) < 1e-6
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
    unseen = [i for i in range(300) if held_out(i)]
    # Word order is learned: far better than counts alone on texts that were held out.
    assert sum(got[i].score for i in unseen) > 0.85 * sum(got[i].base_score for i in unseen)


def test_chances_of_all_texts_add_up_to_at_most_one(spark):
    rng = random.Random(6)
    known = [(i, " ".join(rng.choices(["cat", "dog", "runs"], k=3))) for i in range(200)]
    # Made-up one-word texts, most of them new words: far more than there are training words.
    words = {"cat", "dog", "runs", "", *("".join(rng.choices("abcdefgh", k=rng.randrange(1, 6))) for _ in range(20_000))}
    docs = spark.createDataFrame(known + [(1000 + i, w) for i, w in enumerate(sorted(words))], "doc_id long, text string")
    scores = [r.score for r in language_model.score(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()]
    assert len(scores) == len(words) and 0 < sum(10 ** s for s in scores) <= 1


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert all(r.score < 0 and r.train_tokens == 0 for r in language_model.score(docs, F.lit(False)).collect())


def test_attention_learns_from_every_document(spark):
    # Made-up texts. Both orders have the same neighbouring words, so only attention tells them apart.
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8").read()
    one, other = "one red one blue one", "one blue one red one"

    def weights(changed):
        rows = [(i, other if i == changed else one) for i in range(6)]
        return language_model.train(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, sample=1).weights["E"]

    usual = weights(None)
    # At most one of these documents is the one that the fit starts from.
    assert all((weights(i) != usual).any() for i in (1, 4))


def test_words_are_split_once_and_remembered(monkeypatch):
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8").read()
    texts = ["one unbelievable thing", None, "a thing unbelievable thing ", "words that are new", "one more thing"]
    parts = [pa.table({"text": pa.array([t], pa.string())}) for t in texts]
    fresh = [language_model.sequences(language_model.Subwords(vocabulary), p) for p in parts]
    subwords, split = language_model.Subwords(vocabulary), []
    usual = subwords.split
    monkeypatch.setattr(subwords, "split", lambda data, starts, ends: split.append(len(starts)) or usual(data, starts, ends))
    for _ in range(2):
        for part, want in zip(parts, fresh):
            assert all(np.array_equal(a, b) for a, b in zip(language_model.sequences(subwords, part), want))
    assert split == [3, 2, 4, 1]
    monkeypatch.setattr(language_model, "REMEMBERED", 5)
    assert all(np.array_equal(a, b) for part, want in zip(parts, fresh) for a, b in zip(language_model.sequences(subwords, part), want))


def test_slopes_by_small_changes():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, language_model.CLASSES, 40).astype(np.int32)
    blocks = language_model.blocks(ids, np.array([0, 35, 40]), 0)
    start = language_model.fit(*blocks, steps=5)
    given, y, there = language_model.filled(np.arange(len(blocks[0])), *blocks)
    room = np.empty((1, language_model.AT_ONCE, language_model.CLASSES), np.float32)
    found = language_model.slopes(start, given, y, there, room)

    def loss(weights):
        model = language_model.Model(weights, ids, ids, np.zeros(language_model.CLASSES, np.float32))
        return -language_model.log_chances(model, *blocks)[0].astype(float).mean()

    for name, slope in found.items():
        way = slope / np.linalg.norm(slope)
        up, down = (loss(start | {name: start[name] + np.float32(step) * way}) for step in (0.01, -0.01))
        assert abs((up - down) / 0.02 / np.linalg.norm(slope) - 1) < 0.05, name
