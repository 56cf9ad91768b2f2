"""Token ids against the tokenizers library, and phrase fingerprints against a plain parse."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyedstreams.llm import bpe, lz_fingerprint

TEXTS = ["Hello  World's ΣΑΣ İ é é 123 ... <|endoftext|>x<|ENDOFTEXT|>", "aaaa aaaaa aaaaaaaaaaa",
         "hahahaha abababab", "", None, " \n\t ", "a\0b\x1fc\x85d", "日本語 ﬁ 12½ 'S it'S ''s x_y!?»",
         "<|startoftext|><|endoftext|>", "loremipsum" * 3000, "aaaa aaaaa aaaaaaaaaaa"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_decoding_equal_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens int")
    path = bpe.vocabulary_path()
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_documents_equal_the_library(spark, library, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for row in bpe.encode_texts(docs, bpe.vocabulary_path()).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids


def test_every_code_point_is_split_like_the_library(library):
    """After a letter and between digits; surrogates can't stand in a text."""
    model = bpe.WordBpe.load(bpe.vocabulary_path())
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    for start in range(0, len(points), 50_000):
        texts = [f"a{chr(c)}b1{chr(c)}2" for c in points[start:start + 50_000]]
        expected = library.encode_batch_fast(texts, add_special_tokens=False)
        found = model.encode(texts)
        assert [t for t, ids, e in zip(texts, found, expected)
                if np.frombuffer(ids, "<u4").tolist() != e.ids] == []


def plain_phrases(text: str) -> set[str]:
    phrases, phrase = set(), ""
    for letter in text:
        phrase += letter
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def test_edited_texts_and_their_fingerprints(spark):
    texts = {3: "the cat sat on the mat and the cat ran", 1: None, 7: "x", 9: "", 12: "abc" * 9000,
             15: "the cat sat on the mat and the cat ran", 20: "über " * 50, 21: "🙂🙃" * 9}
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts.items()],
                                 "doc_id long, text string, fingerprint string")
    rows = {r["doc_id"]: r for r in lz_fingerprint.edited_fingerprints(docs).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for here, after in zip(order, order[1:] + order[:1]):
        text, following = texts[here] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        row = rows[here]
        assert (row["text"], row["edited"]) == (text, edited)
        assert set(lz_fingerprint.parse(edited)[0]) == plain_phrases(edited)
        assert row["fingerprint"] == lz_fingerprint.fingerprint(text)
        assert row["edited_fingerprint"] == lz_fingerprint.fingerprint(edited)
        assert row["near_next"] == lz_fingerprint.likeness(
            row["fingerprint"], lz_fingerprint.fingerprint(following))
    assert rows[3]["fingerprint"] == rows[15]["fingerprint"]
    assert lz_fingerprint.edited_fingerprints(docs.limit(0)).count() == 0
    alone = lz_fingerprint.edited_fingerprints(docs.where("doc_id = 3")).first()
    assert alone["near_next"] == 1.0


def test_likeness_estimates_the_overlap_of_phrases():
    a, b = "one two three four " * 20, "one two three five " * 20
    x, y = plain_phrases(a), plain_phrases(b)
    found = lz_fingerprint.likeness(lz_fingerprint.fingerprint(a), lz_fingerprint.fingerprint(b))
    assert abs(found - len(x & y) / len(x | y)) < 0.2
