"""Languages of held-out texts, and their proportions in mixed ones."""

import random

import pytest

from larder.llm.languages import identify

#: Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "eit"], "cc": ["é", "eau", "que", "oux"]}


def write(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(i, write(rng, lang, 80), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    return spark.createDataFrame(rows + [(900, None, "aa"), (901, "zzz", None)], "doc_id long, text string, lang string")


def test_held_out_and_mixed_texts(spark, labelled):
    rng = random.Random(2)
    texts = {i: (lang, write(rng, lang, rng.randrange(3, 200))) for i, lang in enumerate(list(SYLLABLES) * 10)}
    texts |= {100: ("aa", write(rng, "aa", 75) + "\n" + write(rng, "cc", 25)), 101: ("bb", texts[1][1])}
    texts |= {200: ("und", None), 201: ("und", ""), 202: ("und", "12 -- 34\n"), 203: ("und", "€ “5”")}
    docs = spark.createDataFrame([(i, t, "clash", 0.5) for i, (_, t) in texts.items()], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify(docs.repartition(3), labelled).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: lang for i, (lang, _) in texts.items()}
    assert all(0 <= r.score <= 1 for r in got.values()) and all(got[i].score == 0 for i in range(200, 204))
    assert [x.lang for x in got[100].languages] == ["aa", "cc"] and abs(got[100].score - 0.75) < 0.05
    assert all(len(got[i].languages) == 1 for i in range(30))


def test_nothing_learned_and_no_documents(spark, labelled):
    assert [r.lang_pred for r in identify(labelled.limit(2), labelled.limit(0)).collect()] == ["und", "und"]
    assert identify(labelled.limit(0), labelled).count() == 0
