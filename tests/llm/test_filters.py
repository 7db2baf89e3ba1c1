"""Quality rules, decontamination, toxicity, secrets and mixing on small made-up rows."""

import random
import time
from itertools import combinations

import numpy as np

from larder.llm import toxicity
from larder.llm.decontamination import contaminated, drop_contaminated, masks
from larder.llm.mixing import DIMENSIONS, draw, mix, rake
from larder.llm.quality_rules import best_cutoff, binomial_tail, joint_cutoffs, judge, keep_good
from larder.llm.secret_scan import findings, redact, scan

DOCS = "doc_id long, text string, lang string, source string, quality int"


def prose(rng, n):
    return [f"{rng.choice(['ka', 'lo', 'mi', 'tu'])}{rng.choice(['ren', 'sol', 'dat', 'vig'])}{rng.randrange(60)}" for _ in range(n)]


def test_binomial_tail_is_exact():
    exact = sum(np.prod([(20 - j) / (j + 1) for j in range(i)]) * 0.3 ** i * 0.7 ** (20 - i) for i in range(3))
    assert abs(binomial_tail(2, 20, 0.3) - exact) < 1e-12
    assert binomial_tail(7, 20, 0.3) == 1.0


def test_cutoff_needs_evidence():
    good, bad = np.zeros(101), np.zeros(101)
    good[0], bad[60] = 5000, 50
    assert best_cutoff(good, bad, 0.005, 0.01, 20) == 60
    good[0] = 50  # too few good documents to prove anything
    assert best_cutoff(good, bad, 0.005, 0.01, 20) == 101


def test_quality_rules(spark):
    rng = random.Random(1)
    good = [(i, " ".join(prose(rng, 60)), "en", "a", 0) for i in range(1500)]
    bad = [(2000 + i, "### ".join(prose(rng, 60)), "en", "a", 0) for i in range(60)]
    odd = [(3000, None, None, None, None), (3001, "", "en", "a", 0), (3002, "a b c " * 40, "en", "a", 0), (3003, "one\none\n\n\n two", "xx", "a", 0)]
    docs = spark.createDataFrame(good + bad + odd, DOCS)
    labels = spark.createDataFrame([(r[0], 1) for r in good] + [(r[0], 0) for r in bad] + [(3000, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge(docs, labels).collect()}
    assert all(rows[r[0]].kept for r in good) and not any(rows[r[0]].kept for r in bad)
    assert tuple(rows[3000])[1:] == (0, 0, 0, 0, 0, True, False)
    assert tuple(rows[3002])[1:] == (120, 120, 0, 0, 120, True, False)
    assert tuple(rows[3003])[1:6] == (3, 9, 0, 1, 0)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 1500
    assert judge(docs.where("doc_id < 0"), labels).isEmpty()


def test_small_languages_get_cutoffs(spark, caplog):
    rng = random.Random(5)
    rows = []
    for lang, n in (("en", 1500), ("de", 300), ("fr", 300), ("es", 230), ("it", 100)):
        rows += [(len(rows) + i, " ".join(prose(rng, 60)), lang, "a", 1) for i in range(n)]
        rows += [(len(rows) + i, "### ".join(prose(rng, 60)), lang, "a", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, DOCS)
    four = docs.where("lang != 'it'")
    assert judge(four, docs.select("doc_id", "quality").where("doc_id < 2450")).where("kept").count() == 2330
    assert not caplog.records
    short = docs.where("lang != 'fr'")
    kept = judge(short, docs.select("doc_id", "quality"), "lang").where("kept").groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in kept} == {"en": 1500, "de": 300, "es": 230, "it": 130}
    assert "'it'" in caplog.text and "'es'" not in caplog.text


def test_joint_cutoffs_keep_the_risk():
    levels = np.array([[0, 0], [30, 0], [0, 20], [5, 0]])
    good, bad = np.array([300, 0, 0, 9]), np.array([0, 20, 10, 5])
    assert joint_cutoffs(levels, good, bad, 0.02, 0.01, 1).tolist() == [30, 101]
    assert joint_cutoffs(levels, good, np.array([0, 20, 10, 0]), 0.02, 0.01, 1).tolist() == [30, 20]
    assert joint_cutoffs(levels, good // 2, bad, 0.02, 0.01, 1).tolist() == [101, 101]


def test_decontamination_tolerates_replacements(spark):
    rng = random.Random(2)
    item = prose(rng, 40)
    changed = [w if k % 7 else "other" for k, w in enumerate(item)]
    texts = [" ".join(prose(rng, 80)), " ".join(prose(rng, 30) + item), ", ".join(prose(rng, 30) + changed).upper(), None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, "x"), (7, " ".join(item))], "item_id long, text string")
    for blocks in (20_000, 1):
        found = {(r.doc_id, r.item_id): r for r in contaminated(docs, items, block_items=blocks).collect()}
        assert set(found) == {(1, 7), (2, 7)}
        assert (found[1, 7].start_word, found[1, 7].end_word, found[1, 7].n_equal) == (30, 70, 40)
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [0, 3, 4]
    assert contaminated(docs, items.where("item_id < 0")).isEmpty()


def test_some_mask_avoids_every_pattern_of_replacements():
    for window, percent in ((13, 75), (13, 100), (13, 60), (8, 50), (5, 20)):
        edges, chosen = masks(window, percent)
        looks = [{i for b in mask for i in range(edges[b], edges[b + 1])} for mask in chosen]
        differ = max(n for n in range(window + 1) if 100 * (window - n) >= percent * window)
        assert all(any(look.isdisjoint(gone) for look in looks) for gone in combinations(range(window), differ))


def test_decontamination_finds_evenly_replaced_words(spark):
    rng = random.Random(4)
    items = [(n, prose(rng, n)) for n in (15, 25, 60)]
    # Benchmark passages with every fourth or fifth word replaced, made up for the test.
    texts = {(n, step): prose(rng, 20) + [w if k % step else "other" for k, w in enumerate(item, 1)] + prose(rng, 20)
             for n, item in items for step in (4, 5)}
    docs = spark.createDataFrame([(100 * n + step, " ".join(t), "en", "a", 0) for (n, step), t in texts.items()], DOCS)
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(100 * n + step, n) for n, step in texts}


def test_toxicity_finds_the_sentence(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        sentences = [" ".join(prose(rng, 8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[i % 6] += " grumblefool"  # an invented insult
        rows.append((i, ". ".join(sentences) + ".", "en", "a", 0))
    docs = spark.createDataFrame(rows + [(900, None, "en", "a", 0), (901, "...", None, None, 0)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    held_out = range(400, 600)
    assert sum((scored[i].score >= 0.5) == (i % 4 == 0) for i in held_out) >= 198
    worst = scored[404]
    assert "grumblefool" in rows[404][1].encode()[worst.worst_start:worst.worst_end].decode()
    assert scored[900].score == scored[901].score == 0 and scored[900].worst_start is None
    assert all(r.score < 0.5 for r in toxicity.score(docs, toxicity.train(docs, labels.where("doc_id < 0"))).collect())


def test_secrets(spark):
    key, number = "q9Zt27LmX0pV4rB8sK1d", "4444333322221111"  # made up for the test
    text = f'é token = "{key}" and order {number}, again token={key}'
    docs = spark.createDataFrame([(1, text, "en", "a", 0), (2, None, "en", "a", 0), (3, "plain words", None, None, 0)], DOCS)
    found = findings(docs).collect()
    assert sorted((r.start, r.value) for r in found) == sorted((text.index(v, at), v) for v, at in ((key, 0), (number, 0), (key, 40)))
    verdicts = {(r.value, r.is_secret) for r in scan(docs).collect()}
    assert verdicts == {(key, True), (number, False)}
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean == {1: text.replace(key, "[SECRET]"), 2: None, 3: "plain words"}
    assert scan(docs.where("doc_id > 2")).isEmpty()


def test_secrets_of_any_form(spark):
    # All credentials are made up for the test.
    cases = [("password=", "hunter", " now"), ("password: ", "tr0ub4dor&3!x", ", then"), ('"password": "', "my pass phrase!", '"}'),
             ("db_passwd = '", "a#b$c", "'"), ("see https://host.example/x?token=", "Zk81mQ0vTr55LpWx9d", "&page=2"),
             ("at https://host.example/x?page=2&api_key=", "abc", " now"), ("postgres://joe:", "s3cr!t", "@db.example/main"),
             ("Authorization: Bearer ", "abc.def", ""), ("pwd=", "123456", "")]
    harmless = ["author: Jane Doe", "max_tokens=500", "token_count: 12", "http://host.example:8080/a@b", "the secret of the token is old",
                "https://host.example/item/20240101123456789012"]
    texts = ["".join(c) for c in cases] + harmless
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS)
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean == dict(enumerate([f"{a}[SECRET]{c}" for a, _, c in cases] + harmless))


def test_mixing_meets_targets(spark):
    cells = spark.createDataFrame([(s, l, t, float(n)) for s, a in (("a", 9), ("b", 1)) for l, b in (("en", 5), ("de", 2))
                                   for t, c in (("x", 3), ("y", 4)) for n in [a * b * c]], "source string, lang string, topic string, tokens double")
    wanted = {("source", "a"): .5, ("source", "b"): .5, ("lang", "en"): .6, ("lang", "de"): .4, ("topic", "x"): .2, ("topic", "y"): .8}
    targets = spark.createDataFrame([(*k, v) for k, v in wanted.items()], "dimension string, value string, share double")
    got = rake(cells, targets).toPandas()
    for d in DIMENSIONS:
        for value, weight in got.groupby(d).weight.sum().items():
            assert abs(weight - wanted[d, value]) < 0.005
    docs = spark.createDataFrame([(i, "w " * 50, "en", "a" if i % 10 else "b", 0) for i in range(4000)] + [(9000, None, None, None, 0)], DOCS)
    even = spark.createDataFrame([("source", "a", 1.0), ("source", "b", 1.0), ("lang", "en", 1.0), ("topic", "note", 1.0)], targets.schema)
    drawn = draw(docs, even).groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in drawn}
    assert counts["b"] == 400 and 320 < counts["a"] < 480
    assert mix(docs).columns == docs.columns and mix(docs.where("doc_id < 0")).isEmpty()


def test_long_runs_of_marks_take_little_time(spark):
    # Made-up texts: each made the search try every end of a value from every place in it.
    n = 1_000_000
    texts = ["password=" + "." * n, "password=x" + "," * n, 'password="' + "a" * n, "token=" + "a." * (n // 2), "://u:" + "p" * n, "=" * n]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, _spans string")
    began = time.monotonic()
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert time.monotonic() - began < 60
    assert clean[1] == "password=[SECRET]" + "," * n and clean[3] == "token=[SECRET]." and clean[5] == texts[5]
