"""Language and quality classifiers: held-out accuracy and odd rows.

All texts here are made up from word lists for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from keyedstreams.llm import language_id, quality
from keyedstreams.llm.samples import labelled_sample

WORDS = {"en": "the of and with thing water house there which under morning",
         "de": "der und nicht schnell wasser haus durch zwischen morgen über straße",
         "fr": "le et avec chose eau maison entre beaucoup où déjà journée"}
ODD = [None, "", "  \n", "12 + 3 = 15", "a", "\0x\0", "İstanbul ẞ 𝒳", "über " * 30_000]


def made_text(lang: str, rng: random.Random, words: int = 40) -> str:
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(words))


@pytest.fixture(scope="module")
def languages():
    rng = random.Random(1)
    return language_id.train([(made_text(lang, rng), lang) for lang in WORDS for _ in range(40)])


def test_languages_of_unseen_texts(languages):
    rng = random.Random(2)
    truth = [lang for lang in WORDS for _ in range(30)]
    names, scores, _ = language_id.label_texts(languages, [made_text(x, rng) for x in truth])
    assert np.mean([a == b for a, b in zip(names, truth)]) > 0.95
    assert all(0 <= s <= 1 for s in scores)


def test_switches_inside_a_text(languages):
    rng = random.Random(3)
    german, french = made_text("de", rng), made_text("fr", rng)
    _, _, spans = language_id.label_texts(languages, [f"{german} {french}"])
    longest = sorted(spans[0], key=lambda s: s[0] - s[1])[:2]
    assert [s[2] for s in sorted(longest)] == ["de", "fr"]
    assert abs(sorted(longest)[1][0] - len(german)) < 30


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    potentials, moves = rng.random((4, 3)) + 0.1, rng.normal(size=(3, 3))
    found = language_id.marginals(*language_id.forward_backward(
        potentials, moves, np.array([0]), np.array([4])))
    total = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.prod([potentials[t, k] for t, k in enumerate(path)])
        weight *= np.exp(sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            total[t, k] += weight
    assert np.allclose(found, total / total.sum(axis=1, keepdims=True))


def test_odd_rows_and_clashing_columns(spark, languages):
    rows = [(i, t, "kept", 1) for i, t in enumerate([*ODD, ODD[-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, extra int")
    result = {r["doc_id"]: r for r in language_id.label_languages(docs, languages).collect()}
    assert [result[i]["lang_pred"] for i in range(4)] == ["und"] * 4
    assert result[7]["lang_pred"] == "de" and result[7]["score"] == result[8]["score"]
    assert language_id.keep_languages(docs, languages, 0.5).columns == docs.columns
    assert language_id.label_languages(docs.limit(0), languages).count() == 0
    untrained = language_id.train([])
    assert {r["lang_pred"] for r in language_id.label_languages(docs, untrained).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(5)

    def junk():
        word = made_text("en", rng, 1)
        return rng.choice([f"{word} " * 30, made_text("de", rng).replace(" ", "!! ")])

    sample = [(made_text(x, rng), 1) for x in WORDS for _ in range(40)]
    sample += [(junk(), 0) for _ in range(80)]
    model = quality.train(sample)
    good, bad = [made_text("fr", rng) for _ in range(30)], [junk() for _ in range(30)]
    assert np.mean(model.scores(good) > 0.5) > 0.95 and np.mean(model.scores(bad) < 0.5) > 0.95
    docs = spark.createDataFrame([(i, t, 2) for i, t in enumerate([*ODD, ODD[-1]])],
                                 "doc_id long, text string, score int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[7] == scores[8]
    assert quality.keep_quality(docs, model, 0.0).count() == docs.count()
    assert quality.train([]).scores(["x"]).tolist() == [0.5]


def test_samples_are_bounded_and_repeatable(spark):
    rows = [(i, f"t{i}", "ab"[i % 3 == 0] if i % 7 else None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = labelled_sample(docs, docs, "doc_id", "text", "lang", 5)
    assert drawn == labelled_sample(docs.repartition(7), docs, "doc_id", "text", "lang", 5)
    assert sorted(label for _, label in drawn) == ["a"] * 5 + ["b"] * 5
