"""Text statistics and outliers against plain Python and numpy versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import ceil

import numpy as np
import pytest

from keyedstreams.llm import quality_rules as Q

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def plain_distances(counts: np.ndarray) -> np.ndarray:
    """The concentrated estimate of one group and all its rows' distances."""
    words, chars, symbols, lines, repeats = counts.T.astype(float)
    x = np.stack([np.log(words + 1), np.log((chars + 1) / (words + 1)),
                  np.log(1 + 100 * symbols / (chars + 1)), np.log(lines + 1),
                  np.sqrt(repeats / (words + 1))], axis=1)
    least = np.diag([0.5, 0.05, 0.2, 0.4, 0.15]) ** 2

    def at(values, share):
        return np.sort(values, axis=0)[ceil(share * len(values)) - 1]

    def apart(centre, spread):
        return np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread + least), x - centre)

    d = apart(at(x, 0.5), np.diag(((at(x, 0.75) - at(x, 0.25)) / 1.349) ** 2))
    for _ in range(Q.STEPS):
        near = x[d <= at(d, Q.CONCENTRATED)]
        d = apart(near.mean(axis=0), np.cov(near.T, bias=True))
    return d / max(1.0, at(d, 0.5) / Q.CHI_MEDIAN)


def invented(draw: random.Random, words: int, mark: str = "") -> str:
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 9))) + mark
                    + draw.choice(["", "", "", "\n"]) for _ in range(words))


def test_statistics(spark):
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a", "a b", "a b c", "a b c a b c a b c", "x y z q x y z",
             "one\n\none\n one\none", "$a|b <é> x y #", "same " * 30_000,
             "ab c\x0bab\x0cc\x1cd ab c", "l\r\nl\r\n"]
    texts += [" ".join(draw.choices("ab\n", k=draw.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = Q.with_statistics(docs).orderBy("id").select(COUNTS).collect()
    assert [tuple(r) for r in rows] == [plain_counts(t) for t in texts]


def test_outliers_equal_plain_estimate(spark):
    # Invented words; the texts full of symbols stand for leftovers of tables and code.
    draw = random.Random(4)
    rows = []
    for source in ("a", None):
        for i in range(180):
            bad = i % 9 == 0
            rows.append((len(rows), invented(draw, draw.randint(55, 200), "|%" if bad else ""),
                         "en", source, "clash"))
    few = [(1000 + i, invented(draw, 60), "fr", f"s{i}", None) for i in range(5)]
    odd = [(2000, None, "en", "a", None), (2001, "too short", "en", "a", None),
           (2002, "again and " * 60, None, None, None), (None, invented(draw, 60), None, "b", None)]
    docs = spark.createDataFrame(rows + few + odd, SCHEMA)
    got = {r["doc_id"]: r for r in Q.judge_texts(docs).collect()}
    assert len(got) == len(rows) + len(few) + len(odd)
    for source in ("a", None):
        own = [r for r in rows if r[3] == source]
        want = plain_distances(np.array([plain_counts(r[1]) for r in own]))
        assert [got[r[0]]["distance"] for r in own] == pytest.approx(want.tolist(), rel=1e-6)
    assert [i for i, r in got.items() if i is not None and i < 1000 and not r["kept"]] == [
        r[0] for r in rows if "|%" in r[1]]
    assert all(got[r[0]]["kept"] and got[r[0]]["distance"] is None for r in few)
    assert got[None]["kept"] and not any(got[i]["kept"] for i in (2000, 2001, 2002))
    assert Q.judge_texts(docs.limit(0)).count() == 0
