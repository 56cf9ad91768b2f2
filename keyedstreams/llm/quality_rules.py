"""Rules on text statistics, and outliers of their joint distribution.

Every text gets counts of words, symbols, repeated lines and repeated passages.  Fixed
rules reject short and repetitive texts.  The others are compared with the texts of
their own language and source: the minimum covariance determinant gives each group's
centre and spread from its most concentrated share, so that bad texts don't widen what
counts as normal, and texts too far from the centre by Mahalanobis distance are rejected.

Everything runs in DataFrame expressions.  Only the counts are kept between the steps of
the estimate, so each text is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedstreams.llm.components import saved

SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition counts.
WINDOW = 3
#: Texts with fewer words, or with a larger share of repeated words, fail the fixed rules.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

#: What texts are compared by, with the least standard deviation assumed of each: most
#: texts have no symbol and no repeated line, which must not make one of them an outlier.
MEASURES = {
    "length": ("ln(n_words + 1)", 0.5),
    "word": ("ln((word_chars + 1) / (n_words + 1))", 0.05),
    "symbols": ("ln(1 + 100 * n_symbols / (word_chars + 1))", 0.2),
    "lines": ("ln(n_dup_lines + 1)", 0.4),
    "repeats": ("sqrt(n_repeat_words / (n_words + 1))", 0.15),
}
#: Share of a group's texts that its centre and spread come from.
CONCENTRATED = 0.75
#: Steps in which these texts are chosen anew.
STEPS = 6
#: Median, and the value that one in a million exceeds, of a chi-squared variable with as
#: many degrees of freedom as there are measures.
CHI_MEDIAN, CHI_REJECT = 4.351, 35.89
#: Texts that a source needs for an estimate of its own.
LEAST_TEXTS = 100
#: Groups of up to this many rows are sent to all executors.
FEW_GROUPS = 50_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words in windows that occur at least twice in the text."""
    def windows(w: Column) -> Column:
        hashed = F.transform(w, lambda x, i: F.struct(
            F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]).alias("h"), i.alias("i")))
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(w) - WINDOW + 1, F.lit(0))))

    def repeated(s: Column) -> Column:
        alike = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True)
                         | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True))
        return F.sort_array(F.transform(alike, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(
            F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, x: total + x)

    return _let(_let(_let(words, windows), repeated), covered)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words end at ASCII white space; a null text has none.  ``word_chars`` counts the
    characters of words, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words in three-word windows that the text has more
    than once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        _repeated_words(words).cast("long").alias("n_repeat_words"))

    counted = _let(F.filter(F.split(text, r"\s+"), lambda w: w != ""), counts)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    repeated = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.withColumns({
        "_counted": counted, "n_dup_lines": repeated.cast("long"),
        "word_chars": F.length(F.regexp_replace(text, r"\s+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
    }).withColumns({"n_words": F.col("_counted.n_words"),
                    "n_repeat_words": F.col("_counted.n_repeat_words")}).drop("_counted")


def judge_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
                language_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The ``keep`` columns, the statistics, ``base_failed``, ``distance`` and ``kept`` of each row.

    ``base_failed`` marks texts with under ``LEAST_WORDS`` words or mostly repeated ones.
    ``distance`` is the squared Mahalanobis distance of the other texts from the centre
    of their language and source, and ``kept`` tells whether a text passes both.
    Sources with under ``LEAST_TEXTS`` texts in a language are taken together; where
    these are still fewer, there is no distance and texts are kept.  Null languages and
    sources are groups like others, repeated rows count as often as they occur, and a
    null text has no words.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    texts = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)],
                        F.col(language_col).alias("language"), F.col(source_col).alias("source"),
                        F.col(text_col).alias("text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = saved(with_statistics(texts).drop("text").withColumn("base_failed", failed))
    grouped = _grouped(rows)
    distances = _joined(grouped, robust_estimates(grouped.where("not base_failed")))
    distance = F.when(~F.col("base_failed"), _distance() / F.greatest(F.col("wide"), F.lit(1.0)))
    return distances.withColumn("distance", distance).select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI_REJECT)).alias("kept"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Rows with their measures and ``group``: language and source, or all small sources."""
    own = F.struct("language", "source")
    sizes = rows.where("not base_failed").groupBy(own.alias("group")).agg(F.count("*").alias("n"))
    large = F.coalesce(F.col("n") >= LEAST_TEXTS, F.lit(False))
    return _joined(rows.withColumn("group", own), saved(sizes)).withColumns(
        {name: F.expr(measure) for name, (measure, _) in MEASURES.items()}).withColumn(
        "group", F.struct("language", F.when(large, F.col("source")).alias("source"),
                          large.alias("large"))).drop("n")


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with the columns of their group, of which ``groups`` has at most one row each."""
    few = groups.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS
    return rows.join(F.broadcast(groups) if few else groups, "group", "left")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and spread of each group's most concentrated texts.

    From the medians and quartiles of each measure, the texts nearest to the centre are
    chosen, and centre and covariance are taken from them; each such step lowers the
    determinant of the covariance or leaves it.  Returns ``group``, the centre, the
    inverse of the covariance's Cholesky factor, and ``wide``, by which distances of
    the whole group exceed those of a normal distribution.
    """
    near = [F.percentile_approx(m, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias(m)
            for m in MEASURES]
    spread = {(m, m): F.pow((F.col(m)[2] - F.col(m)[0]) / 1.349, 2) for m in MEASURES}
    first = rows.groupBy("group").agg(F.count("*").alias("n"), *near).where(
        F.col("n") >= LEAST_TEXTS)
    estimates = saved(_whitened(first, {m: F.col(m)[1] for m in MEASURES}, spread))
    for _ in range(STEPS):
        apart = _joined(rows, estimates).where("wide is not null").select(
            "group", *MEASURES, _distance().alias("apart"))
        cut = apart.groupBy("group").agg(
            F.percentile_approx("apart", F.lit(CONCENTRATED), 1000).alias("cut"))
        chosen = _joined(apart, saved(cut)).where("apart <= cut")
        moments = chosen.groupBy("group").agg(
            *[F.avg(m).alias(m) for m in MEASURES],
            *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in _pairs()])
        estimates = saved(_whitened(moments, {m: F.col(m) for m in MEASURES},
                                    {(a, b): F.col(f"{a}_{b}") for a, b in _pairs()}))
    wide = _joined(rows, estimates).where("wide is not null").groupBy("group").agg(
        (F.percentile_approx(_distance(), F.lit(0.5), 1000) / CHI_MEDIAN).alias("wide"))
    return saved(estimates.drop("wide").join(wide, "group"))


def _pairs() -> list[tuple[str, str]]:
    """Every measure with itself and those before it."""
    names = list(MEASURES)
    return [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]


def _whitened(groups: DataFrame, centre: dict[str, Column],
              covariance: dict[tuple[str, str], Column]) -> DataFrame:
    """``group``, ``wide`` = 1, each centre, and the inverse of the Cholesky factor by entry."""
    names = list(MEASURES)
    out = groups.select("group", F.lit(1.0).alias("wide"),
                        *[c.alias(f"mid_{m}") for m, c in centre.items()],
                        *[(covariance.get((a, b), F.lit(0.0))
                           + (MEASURES[a][1] ** 2 if a == b else 0)).alias(f"cov_{a}_{b}")
                          for a, b in _pairs()])
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"cov_{a}_{b}")
            for c in names[:j]:
                rest = rest - F.col(f"low_{a}_{c}") * F.col(f"low_{b}_{c}")
            out = out.withColumn(f"low_{a}_{b}", F.sqrt(rest) if a == b
                                 else rest / F.col(f"low_{b}_{b}"))
    for i, a in enumerate(names):
        out = out.withColumn(f"inv_{a}_{a}", 1 / F.col(f"low_{a}_{a}"))
        for j, b in enumerate(names[:i]):
            rest = F.lit(0.0)
            for c in names[j:i]:
                rest = rest - F.col(f"low_{a}_{c}") * F.col(f"inv_{c}_{b}")
            out = out.withColumn(f"inv_{a}_{b}", rest * F.col(f"inv_{a}_{a}"))
    return out.select("group", "wide", *[f"mid_{m}" for m in names],
                      *[f"inv_{a}_{b}" for a, b in _pairs()])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the centre of its group."""
    total = F.lit(0.0)
    names = list(MEASURES)
    for i, a in enumerate(names):
        along = F.lit(0.0)
        for b in names[:i + 1]:
            along = along + F.col(f"inv_{a}_{b}") * (F.col(b) - F.col(f"mid_{b}"))
        total = total + along * along
    return total
