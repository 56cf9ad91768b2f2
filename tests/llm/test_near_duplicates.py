"""Near-duplicate groups, components and mixing against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyedstreams.llm import embedding_dedup, mixing, simhash_dedup
from keyedstreams.llm.components import connected_components
from keyedstreams.llm.embedding_dedup import MOST_PIVOTS


def smallest_reachable(nodes, links) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    links += [(200, 200), (301, 300), (300, 301), (139, 90)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n != 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def made_texts() -> list:
    rng = random.Random(6)
    words = ["alpha", "beta", "Gamma", "delta", "é", "epsilon"]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(25)]
    copies = [t.replace("alpha", "beta", rng.choice([0, 1, 1])) for t in texts for _ in range(3)]
    return [*texts, *copies, None, "", " \t", "one", "ONE", "a b c", "word " * 30_000]


@pytest.mark.parametrize("block", [4096, 8])
def test_documents_equal_brute_force(spark, monkeypatch, block):
    """Also with so small a block that index lists are dealt out over several."""
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    texts = made_texts()
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(p, 42) for p in parts]
        prints.append(sum(1 << b for b in range(64)
                          if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, id string")
    rows = simhash_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {
        i: (prints[i], expected[i]) for i in range(len(texts))}
    kept = simhash_dedup.keep_one(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_embeddings_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 32))
    near = np.repeat(base[:20], 4, axis=0) + 0.2 * rng.normal(size=(80, 32))
    hot = base[0] + 0.1 * rng.normal(size=(60, 32))
    vectors = np.concatenate([base, near, hot])
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31,
           [1.0, 2.0], []]
    rows = [(i, v, 1) for i, v in enumerate([*vectors.tolist(), *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = np.triu(unit @ unit.T >= 0.9, 1)
    assert len(found) == len(rows)
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * 2 * close.sum()
    assert all(r["n_links"] <= (close | close.T)[i].sum()
               for i, r in found.items() if i < len(vectors))
    for i in range(len(vectors), len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0


def test_embeddings_of_every_length_are_compared(spark):
    """A single longer vector hides no other, and each of two usual lengths finds its copies."""
    rng = np.random.default_rng(3)
    short, long = (np.repeat(rng.normal(size=(20, n)), 2, axis=0).tolist() for n in (24, 32))
    for vectors in ([*short, [1.0] * 25], [*short, *long]):
        df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        found = {r["vec_id"]: (r["n_links"], r["component_id"])
                 for r in embedding_dedup.near_duplicates(df).collect()}
        assert found == {i: (1, i - i % 2) if i < len(vectors) // 2 * 2 else (0, i)
                         for i in range(len(vectors))}


def test_copies_of_embeddings_count_as_links(spark):
    """Copies far beyond a list's block, a near duplicate of them, a row without id and a repeat."""
    rng = np.random.default_rng(4)
    base, other, lone = rng.normal(size=(3, 16))
    near = base + 0.01 * rng.normal(size=16)
    rows = [(i, base) for i in range(5, 3005)] + [(4, near), (1, other), (1, other), (2, lone),
                                                  (None, lone)]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in rows],
                               "vec_id long, embedding array<double>, copies string")
    found = sorted(((r["vec_id"] or -1, r["n_links"], r["component_id"]) for r in
                    embedding_dedup.near_duplicates(df).collect()))
    assert found == [(-1, 0, None), (1, 1, 1), (1, 1, 1), (2, 0, 2), (4, 3000, 4),
                     *[(i, 3000, 4) for i in range(5, 3005)]]


@pytest.mark.parametrize("count", [1265, MOST_PIVOTS])
def test_recall_holds_as_pivots_grow(spark, count):
    """As many pivots as for 100,000 vectors and for any large table; pairs just above 0.9."""
    rng = np.random.default_rng(9)
    first, away = rng.normal(size=(2, 600, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away -= (first * away).sum(axis=1, keepdims=True) * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    pairs = np.concatenate([first, 0.901 * first + np.sqrt(1 - 0.901 ** 2) * away])
    df = spark.createDataFrame(list(enumerate(pairs.tolist())),
                               "vec_id long, embedding array<double>")
    linked = embedding_dedup.near_duplicates(df, pivots=count).where("n_links > 0").count()
    assert linked >= 0.97 * len(pairs)


def test_mix_reaches_targets(spark):
    sources = ["b", "a", "a", "a", "a", None, "ä"]
    rows = [(i, "w " * (1 + i % 5), sources[i % 7], "x") for i in range(7000)]
    rows += [(7000, None, "empty", "x"), (7001, "", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    copies = mixing.assign_copies(docs).cache()
    total = sum(len((r[1] or "").split()) for r in rows)
    by = {r["source"]: r for r in copies.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).collect()}
    weights = {"a": 1, "b": 2, "empty": 3, "ä": 1, None: 2}
    assert abs(sum(r["target"] for r in by.values()) - total) < 1e-6 * total
    level = max(r["target"] / weights[s] for s, r in by.items())
    for source, row in by.items():
        assert row["size"] == row["source_size"] and row["most"] <= 3
        assert row["target"] == pytest.approx(min(3 * row["size"], level * weights[source]))
        assert row["taken"] == pytest.approx(row["target"], rel=0.1)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == copies.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0
