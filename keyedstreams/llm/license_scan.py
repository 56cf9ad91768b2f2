"""License texts and phrases in documents by an exact set-similarity join.

Every text is cut into overlapping blocks of words.  A block matches a template if it
contains at least a given share of the template's distinct words.  The template words
are ordered by how often they occur in all texts, rarest first, so that most blocks are
passed over without comparing them:

* prefix filter: a block with that share has one of the template's first words;
* length filter: a block with fewer words than needed can't match;
* positional filter: if the first shared word is at place i of the template, the words
  before it are missing, and the rest must still suffice.

All work is done by DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: ASCII other than digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Template(NamedTuple):
    """Lower-case words to look for; a phrase counts only where they stand consecutively.

    ``telling`` is a pattern for what tells a template from similar ones.  A block must
    have it too, its words being written with a space before and after each.
    """

    label: str
    words: tuple[str, ...]
    phrase: bool
    telling: str = ""


def template(label: str, text: str, phrase: bool = False, telling: str = "") -> Template:
    return Template(label, tuple(text.split()), phrase, telling)


PHRASES = (
    template("gpl", "gnu general public license", True),
    template("apache", "apache license", True),
    template("cc-by", "cc by", True),
    template("mit", "mit license", True),
)
STATEMENTS = (
    template("apache-2.0", "licensed under the apache license version 2 0",
             telling=r" apache (\S+ ){0,3}2 | 2 (\S+ ){0,3}apache "),
    template("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy"),
    template("gpl-notice", "this work is licensed under the gnu general public license version 3",
             telling=r" gnu (general|public) |(?<!lesser|library|affero) general public "),
    template("cc-by-nc", "licensed under cc by nc 4 0", telling=" nc "),
    template("mit-notice", "released under the mit license", telling=" mit "),
    template("bsd", "redistribution and use in source and binary forms with or without modification"),
)


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z as they are written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def lower_ascii(word: Column) -> Column:
    return F.translate(word, _UPPER, _LOWER)


def word_counts(docs: DataFrame, text_col: str, words: Sequence[str]) -> dict[str, int]:
    """How often each of the given words occurs in all texts."""
    counts = (docs.select(F.explode(words_of(F.col(text_col))).alias("word"))
              .where(F.lower("word").isin(*words)).groupBy("word").count())
    found = (counts.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("count").alias("n"))
             .where(F.col("word").isin(*words)).collect())
    return {w: 0 for w in words} | {r["word"]: r["n"] for r in found}


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + STATEMENTS,
                  threshold: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every block that contains a template, and one row for each text without any.

    Returns ``id_col``, ``n_words``, ``block`` (its first word, from 0), ``label``,
    ``phrase``, ``containment`` and ``places``: where a phrase starts in the block's
    first half.  Statements need ``threshold`` of their distinct words and what is
    telling about them, phrases all of their words and one place at least.  Blocks
    overlap by half, so each place is in the first half of exactly one.  A null text
    counts as empty.  Rows with the same id are listed one by one.
    """
    half = max(2, *(len(t.words) for t in templates))
    vocabulary = sorted({w for t in templates for w in t.words})
    counts = word_counts(docs, text_col, vocabulary)
    order = sorted(vocabulary, key=lambda w: (counts[w], w))
    prefixes = []
    for t in templates:
        ranked = sorted(set(t.words), key=order.index)
        needed = ceil((1.0 if t.phrase else threshold) * len(ranked) - 1e-9)
        for place, word in enumerate(ranked[:len(ranked) - needed + 1]):
            prefixes.append((word, t.label, t.phrase, list(t.words), ranked, needed, place,
                             t.telling))
    index = docs.sparkSession.createDataFrame(
        prefixes, "first string, label string, phrase boolean, words array<string>, "
                  "ranked array<string>, needed int, place int, telling string")
    starters = sorted({p[0] for p in prefixes})
    rows = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("all_words"))
    at = F.filter(F.sequence(F.lit(0), F.size("all_words") - 1),
                  lambda i: F.lower(F.get("all_words", i)).isin(*starters))
    rows = rows.select("id", "all_words", F.size("all_words").cast("long").alias("n_words"),
                       F.when(F.size("all_words") > 0, at).alias("at"))
    # A word is in the block that starts in its half, and in the one before.
    starts = F.array_distinct(F.flatten(F.transform("at", lambda i: F.filter(
        F.array((F.floor(i / half) - 1) * half, F.floor(i / half) * half), lambda s: s >= 0))))
    blocks = rows.select("id", "n_words", F.explode_outer(F.transform(starts, lambda s: F.struct(
        s.alias("start"),
        F.transform(F.slice("all_words", (s + 1).cast("int"), F.lit(2 * half)),
                    lower_ascii).alias("words")))).alias("block"))
    shared = F.array_intersect("ranked", "block.words")
    firsts = blocks.select("id", "n_words", "block", F.explode_outer(
        F.array_intersect(F.array(*map(F.lit, starters)), "block.words")).alias("first"))
    pairs = (firsts.join(F.broadcast(index), "first", "left")
             .withColumn("shared", F.when(
                 (F.size("block.words") >= F.col("needed"))
                 & (F.size("ranked") - F.col("place") >= F.col("needed")), shared))
             # A pair that shares several prefix words is taken at the first of them.
             .withColumn("fits", (F.size("shared") >= F.col("needed"))
                         & (F.get("shared", F.lit(0)) == F.col("first")))
             .withColumn("fits", F.when(F.col("fits") & (F.col("telling") != ""), F.rlike(
                 F.concat(F.lit(" "), F.array_join("block.words", " "), F.lit(" ")),
                 F.col("telling"))).otherwise(F.col("fits"))))
    places = F.filter(F.sequence(F.lit(0), F.lit(half - 1)), lambda i: F.slice(
        "block.words", i + 1, F.size("words")) == F.col("words"))
    placed = F.when(F.col("phrase"), F.transform(places, lambda i: i + F.col("block.start")))
    matched = (pairs.withColumn("places", F.when(F.col("fits"), placed))
               .withColumn("fits", F.coalesce(F.col("fits") & (~F.col("phrase")
                                                               | (F.size("places") > 0)),
                                              F.lit(False))))
    result = [F.when(F.col("fits"), c).alias(name) for name, c in (
        ("block", F.col("block.start")), ("label", F.col("label")), ("phrase", F.col("phrase")),
        ("containment", F.size("shared") / F.size("ranked")), ("places", F.col("places")))]
    return matched.select(F.col("id").alias(id_col), "n_words", *result)


def summarise(matches: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text: its phrases' places and labels, all labels, and the best containment.

    Rows of ``scan_licenses`` that name no template stand for texts without one.
    """
    starts = F.flatten(F.collect_list(F.when(F.col("phrase"), F.col("places"))))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return (matches.groupBy(id_col)
            .agg(F.max("n_words").alias("n_words"), starts.alias("starts"),
                 joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
                 joined(F.col("label")).alias("labels"),
                 F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"))
            .select(id_col, "n_words", F.size("starts").cast("long").alias("n_base"),
                    F.array_min("starts").cast("long").alias("first_word"),
                    F.array_max("starts").cast("long").alias("last_word"),
                    "base_labels", "labels", "score"))
