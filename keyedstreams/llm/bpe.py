"""Byte-pair encoding and decoding of whole texts by a pair occurrence index.

All distinct words of a batch are laid out as one array of symbols.  An index maps
each mergeable pair to all its positions.  Active ranks are applied in ascending
order, each to all its positions at once, and the lists of the pairs that a merge
makes are updated.  A merge only makes pairs of later ranks, so every word gets the
merges it would get alone.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from keyedstreams.llm.batches import append_columns, pieces

#: Characters whose words are encoded together, which bounds a task's memory.
TOGETHER = 8_000_000

#: Control characters at which str.split() breaks words although they aren't white space.
_NOT_SPACE = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")

#: Small forms of capitals that Unicode gained after version 15.1, which ``str.lower`` doesn't know.
_NEW_SMALL = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7DC: 0x19B,
              **{c: c + 1 for c in (0xA7CC, 0xA7CE, 0xA7D2, 0xA7D4, 0xA7DA)},
              **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
              **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}

#: Letters and numbers that Unicode gained after version 16.  Tokenizers don't know them yet,
#: ``regex`` does.
_NEW_LETTERS = regex.compile(
    "["
    "\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7DD\uA7E2\uA7F1"
    "\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    "\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    "\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    "\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    "\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    "\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    "\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    "\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    "\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    "\U0003D000-\U0003FC3F"
    "]")


def _byte_letters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


@dataclass(frozen=True)
class WordBpe:
    """A byte-level vocabulary with word ends, its merges and how it splits words."""

    tokens: list[str]
    special: dict[str, int]
    inner: np.ndarray     # id of each byte inside a word ...
    final: np.ndarray     # ... and at its end
    pairs: np.ndarray     # left id << 32 | right id, ascending
    ranks: np.ndarray     # rank of each of these pairs
    merges: np.ndarray    # by rank: left, right and merged id
    pattern: regex.Pattern
    around_special: regex.Pattern

    @classmethod
    def load(cls, path: str) -> WordBpe:
        """Read a tokenizer file in JSON."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model, end = data["model"], data["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        tokens = [""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in [*ids.items(), *special.items()]:
            tokens[i] = token
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in
                           (m if isinstance(m, list) else m.split(" ") for m in model["merges"])],
                          dtype=np.int64).reshape(-1, 3)
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        split = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        letters = _byte_letters()
        return cls(tokens, special, np.array([ids[c] for c in letters]),
                   np.array([ids[c + end] for c in letters]), keys[order], order, merges,
                   regex.compile(split),
                   regex.compile("(" + "|".join(map(regex.escape, special)) + ")"))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; -1 if they don't merge."""
        if not len(self.pairs):
            return np.full(len(left), -1)
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[place] == keys, self.ranks[place], -1)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's ids start (and the last ones end)."""
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbol = self.inner[data]
        symbol[ends - 1] = self.final[data[ends - 1]]
        size = len(symbol)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1] = -1
        before[ends[:-1]] = -1
        before[:1] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self.rank(symbol[positions], symbol[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            bounds = [*cuts.tolist(), len(ranks)]
            for rank, start, stop in zip(ranks[cuts].tolist(), bounds, bounds[1:]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(positions[start:stop])

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank].tolist()
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[(symbol[at] == left) & (after[at] >= 0)]
            at = at[symbol[after[at]] == right]
            if left == right:
                at = _without_overlap(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = merged, -1
            beyond = after[gone]
            after[at] = beyond
            inside = beyond >= 0
            before[beyond[inside]] = at[inside]
            ahead = before[at]
            ahead = ahead[ahead >= 0]
            # A merged neighbour's pair is already listed as the pair after it.
            add(np.concatenate([at[inside], ahead[symbol[ahead] != merged]]))
        kept = np.flatnonzero(symbol >= 0)
        return symbol[kept], np.searchsorted(kept, np.concatenate(([0], ends)))

    def word_pieces(self, chunk: str) -> list[bytes | int]:
        """What is encoded alone in a run without white space: words, or special ids."""
        parts: list[bytes | int] = []
        for piece in filter(None, self.around_special.split(chunk)):
            if piece in self.special:
                parts.append(self.special[piece])
            else:
                parts += self.plain_pieces(piece)
        return parts

    def plain_pieces(self, chunk: str) -> list[bytes]:
        """The words of a run that has no special token."""
        if chunk.isascii():
            chunk = chunk.lower()
            if chunk.isalpha():
                return [chunk.encode()]
        else:
            # A capital sigma has the same small form wherever it stands.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            if not chunk.isprintable():
                return self.rare_pieces(chunk.translate(_NEW_SMALL))
        return [w.encode("utf-8", "replace") for w in self.pattern.findall(chunk)]

    def rare_pieces(self, chunk: str) -> list[bytes]:
        """The words of a run that may hold letters of the newest Unicode, which count as symbols."""
        known = _NEW_LETTERS.sub("\0", chunk)
        return [chunk[m.start():m.end()].encode("utf-8", "replace")
                for m in self.pattern.finditer(known)]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        chunks: dict[str, bytes] = dict.fromkeys(c for t in texts for c in _split(t or ""))
        words: dict[bytes, int] = {}
        special = any(token in t for token in self.special for t in texts if t)
        split = self.word_pieces if special else self.plain_pieces
        parts = {c: [words.setdefault(p, len(words)) if isinstance(p, bytes) else -1 - p
                     for p in split(c)] for c in chunks}
        if words:
            ids, starts = self.encode_words(list(words))
            data, starts = ids.astype("<u4").tobytes(), (4 * starts).tolist()
        for chunk, numbers in parts.items():
            chunks[chunk] = b"".join([data[starts[n]:starts[n + 1]] if n >= 0
                                      else (-1 - n).to_bytes(4, "little") for n in numbers])
        return [b"".join([chunks[c] for c in _split(t or "")]) for t in texts]

    def decode(self, ids: bytes | None) -> str:
        """Tokens joined by single spaces, as for a vocabulary without a decoder."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids or b"", dtype="<u4").tolist()])


def _split(text: str) -> list[str]:
    if _NOT_SPACE.search(text):
        return [c for c in _SPACE.split(text) if c]
    return text.split()


def _without_overlap(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions whose pairs overlap in a run, every other one from the left."""
    if not len(at):
        return at
    joined = np.concatenate(([False], after[at[:-1]] == at[1:]))
    place = np.arange(len(at))
    first = np.maximum.accumulate(np.where(joined, 0, place))
    return at[(place - first) % 2 == 0]


def encode_texts(docs: DataFrame, path: str, text_col: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit) to whole texts.

    ``path`` names a tokenizer file, which is read once here and sent to the
    tasks.  A null text counts as empty and has no tokens.  Repeated rows are
    encoded alike; input columns named like an output are replaced.
    """
    model = WordBpe.load(path)
    outputs = StructType([StructField("n_tokens", LongType()),
                          StructField("token_ids", BinaryType())])

    def encode(texts):
        ids = [b""] * len(texts)
        for piece in pieces(texts, TOGETHER):
            for row, encoded in zip(piece, model.encode([texts[i] for i in piece])):
                ids[row] = encoded
        return [len(i) // 4 for i in ids], ids

    return append_columns(docs, text_col, outputs, encode, keep)


def decode_ids(encoded: DataFrame, path: str, ids_col: str = "token_ids",
               keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``decoded``, the text of packed ids; null ids give an empty text."""
    model = WordBpe.load(path)
    outputs = StructType([StructField("decoded", StringType())])
    return append_columns(encoded, ids_col, outputs,
                          lambda ids: [[model.decode(i) for i in ids]], keep)


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
