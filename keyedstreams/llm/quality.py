"""Document quality from supervised subword embeddings.

Hashed word and character n-grams have learned vectors.  A document is the mean of
its vectors, and a softmax layer turns that mean into a probability per class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from keyedstreams.llm.batches import (append_columns, code_points, keep_rows, mixed, pieces,
                                      span_hashes)

BITS = 16


def find_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashed features, the text each belongs to, and the number of buckets.

    Features are character n-grams of 1 and 3, words, and pairs of neighbouring
    words.  A pair is the difference of its words' hashes, so every word that is
    written twice running falls into the same bucket, known or not.
    """
    points, starts = code_points(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    at = np.flatnonzero(points)
    following = np.append(points[1:], 0)
    third = np.where(following, np.append(points[2:], [0, 0])[:len(points)], 0)
    edges = np.flatnonzero(np.diff(points > 32, prepend=False, append=False))
    words = span_hashes(points, edges[::2], edges[1::2])
    of = text[edges[::2]]
    same = np.flatnonzero(of[1:] == of[:-1])
    features = [mixed(points[at], bits=BITS, salt=1),
                mixed(points[at], following[at], third[at], bits=BITS, salt=3),
                mixed(words, bits=BITS, salt=4),
                mixed(words[same + 1] - words[same], bits=BITS, salt=5)]
    return (np.concatenate(features), np.concatenate([text[at], text[at], of, of[same]]),
            1 << BITS)


@dataclass(frozen=True)
class QualityModel:
    """Vectors of the n-gram buckets, and the softmax layer over their mean."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """The probability of class 1 for each text.

        The output layer is linear in the mean, so it is applied to the buckets
        once and the results are averaged.
        """
        margin = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        scores = np.empty(len(texts))
        for piece in pieces(list(texts)):
            features, of, _ = find_features([texts[i] for i in piece])
            count = np.maximum(np.bincount(of, minlength=len(piece)), 1)
            mean = np.bincount(of, weights=margin[features], minlength=len(piece)) / count
            scores[piece] = 1 / (1 + np.exp(-np.clip(mean + self.bias[1] - self.bias[0], -60, 60)))
        return scores


def train(sample: Sequence[tuple[str, int]], width: int = 12, rounds: int = 12,
          rate: float = 0.4, seed: int = 11) -> QualityModel:
    """Fit vectors and output layer to (text, 0 or 1) pairs by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (1 << BITS, width))
    output, bias = np.zeros((width, 2)), np.zeros(2)
    examples = []
    for text, label in sample:
        ids, times = np.unique(find_features([text])[0], return_counts=True)
        if len(ids):
            examples.append((ids, times / times.sum(), int(label)))
    share = np.bincount([e[2] for e in examples], minlength=2) / max(1, len(examples))
    weight = 0.5 / np.maximum(share, 1e-9)
    total = rounds * len(examples)
    for step in range(total):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        ids, part, label = examples[order[step % len(examples)]]
        mean = part @ vectors[ids]
        logits = mean @ output + bias
        odds = np.exp(logits - logits.max())
        error = (np.eye(2)[label] - odds / odds.sum()) * min(weight[label], 10.0)
        pace = rate * (1 - step / total)
        back = output @ error
        output += pace * np.outer(mean, error)
        bias += 0.1 * pace * error
        # Scaled by the features' norm instead of their count: long texts learn as fast.
        vectors[ids] += pace * np.outer(part / np.sqrt((part ** 2).sum()), back)
    return QualityModel(vectors, output, bias)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that a whole text is of good quality.

    A null text counts as empty; empty texts get the score of the bias alone.
    Equal texts get equal scores; an input column named ``score`` is replaced.
    """
    outputs = StructType([StructField("score", DoubleType())])
    return append_columns(docs, text_col, outputs,
                          lambda texts: [model.scores([t or "" for t in texts])], keep)


def keep_quality(docs: DataFrame, model: QualityModel, least: float,
                 text_col: str = "text") -> DataFrame:
    """Rows whose text scores at least ``least``, unchanged; null texts count as empty."""
    return keep_rows(docs, text_col, lambda texts: model.scores([t or "" for t in texts]) >= least)
