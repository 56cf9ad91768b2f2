"""Language identification word by word with a linear-chain conditional random field.

Every word of a text gets a probability for each language from affix, n-gram and
lexicon features and from learned transitions between neighbouring words, so that
a text which switches languages is labelled part by part.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from keyedstreams.llm.batches import (append_columns, code_points, keep_rows, mixed, pieces,
                                      span_hashes)

BITS = 16
UNKNOWN = "und"
#: Words of one training sequence, and the mean length of a run in one language.
SEQUENCE, RUN = 48, 12

_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; made once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool))
    return _LETTERS[0]


@dataclass(frozen=True)
class Words:
    """The words (runs of letters) of some texts and their hashed features."""

    text: np.ndarray      # each word's text
    start: np.ndarray     # where it starts in that text, in code points
    end: np.ndarray
    hashes: np.ndarray    # of the whole word, for the lexicon
    grams: np.ndarray     # n-gram and affix features ...
    of: np.ndarray        # ... and the word each belongs to


def find_words(texts: Sequence[str]) -> Words:
    """Words with their features.

    Letters beside a word's edge are 0, so that the n-grams there are affixes.
    """
    lowered = [t.lower() for t in texts]
    lowered = [low if len(low) == len(t) else "".join(c if len(c.lower()) > 1 else c.lower()
                                                      for c in t)
               for low, t in zip(lowered, texts)]
    points, starts = code_points(lowered)
    letter = _is_letter()[points]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    text = np.searchsorted(starts, begin, side="right") - 1
    c = np.where(letter, points, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    of = np.repeat(np.arange(len(begin)), end - begin)
    before, here, after = c[at - 1], c[at], c[at + 1]
    first, last = before == 0, after == 0
    second = np.where(last, 0, c[np.minimum(at + 2, len(c) - 1)])
    third = np.where(first, 0, c[at - 2])
    grams = [mixed(here, after, bits=BITS, salt=2), mixed(before, here, after, bits=BITS, salt=3),
             mixed(here[first], after[first], second[first], bits=BITS, salt=4),
             mixed(here[last], before[last], third[last], bits=BITS, salt=5)]
    return Words(text, begin - starts[text], end - starts[text], span_hashes(points, begin, end),
                 np.concatenate(grams), np.concatenate([of, of, of[first], of[last]]))


@dataclass(frozen=True)
class LanguageModel:
    """Learned weights: n-gram buckets, then one row per lexicon word, then zeros."""

    labels: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.lexicon, words.hashes)
        place[place == len(self.lexicon)] = 0
        known = self.lexicon[place] == words.hashes if len(self.lexicon) else place > 0
        return (np.concatenate([words.grams, (1 << BITS) + place[known]]),
                np.concatenate([words.of, np.flatnonzero(known)]))

    def potentials(self, features: np.ndarray, of: np.ndarray, n_words: int) -> np.ndarray:
        """Each word's factor for each label, at most 1."""
        total = np.stack([np.bincount(of, weights=column[features], minlength=n_words)
                          for column in self.weights.T], axis=1)
        return np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -60))


def forward_backward(potentials: np.ndarray, transitions: np.ndarray, first: np.ndarray,
                     count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many sequences at once, longest first.

    ``first`` and ``count`` give each sequence's words in ``potentials``.  Their
    product, scaled to sum to 1, is each word's marginal.
    """
    factor = np.exp(transitions)
    forward, backward = potentials.copy(), np.ones_like(potentials)
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(steps), side="left")
    forward[first[:active[0]] if steps else []] /= potentials.shape[1]
    for t in range(1, steps):
        at = first[:active[t]] + t
        ahead = forward[at - 1] @ factor * potentials[at]
        forward[at] = ahead / ahead.sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        at = first[:active[t]] + t
        behind = (backward[at] * potentials[at]) @ factor.T
        backward[at - 1] = behind / behind.sum(axis=1, keepdims=True)
    return forward, backward


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Each word's probability for each label."""
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def train(sample: Sequence[tuple[str, str]], lexicon_size: int = 2000, rounds: int = 20,
          seed: int = 7) -> LanguageModel:
    """Fit the field to (text, language) pairs.

    Words take their text's language.  Runs of words of different texts are
    spliced into sequences, from which the transitions between languages are
    learned.  The lexicon holds each language's most frequent words.
    """
    labels = sorted({label for _, label in sample})
    words = find_words([text for text, _ in sample])
    of_text = np.array([labels.index(label) for _, label in sample], dtype=np.int64)
    truth = of_text[words.text] if len(sample) else np.zeros(0, dtype=np.int64)
    frequent = []
    for label in range(len(labels)):
        seen, times = np.unique(words.hashes[truth == label], return_counts=True)
        frequent.append(seen[np.argsort(-times, kind="stable")][:lexicon_size])
    lexicon = np.unique(np.concatenate(frequent)) if frequent else np.zeros(0, dtype=np.uint32)
    size = max(1, len(labels))
    model = LanguageModel(labels, lexicon, np.zeros(((1 << BITS) + len(lexicon), size)),
                          np.zeros((size, size)))
    rng = np.random.default_rng(seed)
    cuts = np.flatnonzero((rng.random(len(truth)) < 1 / RUN) | (np.diff(truth, prepend=-1) != 0))
    runs = np.split(np.arange(len(truth)), cuts[1:]) if len(cuts) else []
    order = (np.concatenate([runs[i] for i in rng.permutation(len(runs))]) if runs
             else np.zeros(0, dtype=np.int64))
    order = order[:len(order) // SEQUENCE * SEQUENCE] if len(order) >= SEQUENCE else order
    length = min(SEQUENCE, len(order))
    if not length or len(labels) < 2:
        return model
    place = np.empty(len(truth), dtype=np.int64)
    place[:] = -1
    place[order] = np.arange(len(order))
    features, of = model.features(words)
    used = place[of] >= 0
    features, of, truth = features[used], place[of[used]], truth[order]
    first = np.arange(0, len(order), length)
    count = np.full(len(first), length)
    hot = np.eye(size)[truth]
    inner = np.arange(len(order)) % length > 0
    seen_moves = hot[np.flatnonzero(inner) - 1].T @ hot[inner]
    squares, move_squares = np.full_like(model.weights, 1e-6), np.full((size, size), 1e-6)
    for _ in range(rounds):
        potentials = model.potentials(features, of, len(order))
        forward, backward = forward_backward(potentials, model.transitions, first, count)
        error = hot - marginals(forward, backward)
        step = np.stack([np.bincount(features, weights=error[of, label],
                                     minlength=len(model.weights)) for label in range(size)], 1)
        step = step / len(order) - 1e-7 * model.weights
        squares += step ** 2
        model.weights[:] += 0.3 * step / np.sqrt(squares)
        pairs = (forward[np.flatnonzero(inner) - 1][:, :, None] * np.exp(model.transitions)
                 * (potentials * backward)[inner][:, None, :])
        moves = seen_moves - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        moves = moves / len(order) - 1e-4 * model.transitions
        move_squares += moves ** 2
        model.transitions[:] += 0.3 * moves / np.sqrt(move_squares)
    return model


def label_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list, list, list]:
    """Language, share of the words' probability it holds, and spans of each text."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    spans: list[list] = [[] for _ in texts]
    for piece in pieces(texts):
        words = find_words([texts[i] or "" for i in piece])
        count = np.bincount(words.text, minlength=len(piece))
        if not len(words.text) or not model.labels:
            continue
        first = np.cumsum(count) - count
        longest = np.argsort(-count, kind="stable")
        found = marginals(*forward_backward(
            model.potentials(*model.features(words), len(words.text)),
            model.transitions, first[longest], count[longest]))
        share = np.stack([np.bincount(words.text, weights=p, minlength=len(piece))
                          for p in found.T], axis=1) / np.maximum(count, 1)[:, None]
        best = found.argmax(axis=1)
        change = np.flatnonzero((np.diff(best, prepend=-1) != 0)
                                | (np.diff(words.text, prepend=-1) != 0))
        last = np.append(change[1:], len(best)) - 1
        for text, start, end, label in zip(words.text[change].tolist(),
                                           words.start[change].tolist(),
                                           words.end[last].tolist(), best[change].tolist()):
            spans[piece[text]].append((start, end, model.labels[label]))
        for k, i in enumerate(piece):
            if count[k]:
                names[i] = model.labels[int(share[k].argmax())]
                scores[i] = float(min(1.0, share[k].max()))
    return names, scores, spans


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``spans`` to whole texts.

    ``lang_pred`` is the language with most of the words' probability and
    ``score`` its share; ``spans`` lists the runs of words in one language by
    start and end in code points.  A text that is null or has no letter gets
    ``und``, 0 and no spans.  Repeated rows are labelled alike; input columns
    named like an output are replaced.
    """
    span = StructType([StructField("start", LongType()), StructField("end", LongType()),
                       StructField("lang", StringType())])
    outputs = StructType([StructField("lang_pred", StringType()),
                          StructField("score", DoubleType()),
                          StructField("spans", ArrayType(span))])

    def label(texts):
        names, scores, spans = label_texts(model, texts)
        return names, scores, [[dict(zip(("start", "end", "lang"), s)) for s in row]
                               for row in spans]

    return append_columns(docs, text_col, outputs, label, keep)


def keep_languages(docs: DataFrame, model: LanguageModel, least: float = 0.5,
                   text_col: str = "text") -> DataFrame:
    """Rows whose text one language holds at least ``least`` of; the rest go.

    Texts that are null or have no letter go too.
    """
    def known(texts):
        names, scores, _ = label_texts(model, texts)
        return [n != UNKNOWN and s >= least for n, s in zip(names, scores)]

    return keep_rows(docs, text_col, known)
