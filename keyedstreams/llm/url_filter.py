"""URL rules for hosts and paths, carried over to the aliases of a page.

URLs are equivalent if redirects or canonical links lead from one to the other.  A
decision about one URL of such a class holds for those that no rule names.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedstreams.llm.components import connected_components, saved


class Rule(NamedTuple):
    """A decision for a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only say where a visitor came from.
_TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"


def host_of(url: Column) -> Column:
    """What is between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")),
                       _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def normal_form(url: Column) -> Column:
    """The address that usual redirects lead to, for finding aliases.

    Scheme, ``www.``, fragment, tracking parameters, a final slash and ``.html``
    make no difference.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "&+", "&")
    return F.concat_ws("?", F.concat(F.regexp_replace(host_of(url), r"^www\.", ""),
                                     F.regexp_replace(path_of(url), r"(\.html?|/)$", "")),
                       F.nullif(F.trim(query, F.lit("&")), F.lit("")))


def _attribute(tag: Column, name: str) -> Column:
    """An attribute's value up to the first white space in it; null if there is none."""
    value = F.regexp_extract(tag, rf"(?i)(?<![-\w]){name}\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    return F.replace(F.nullif(value, F.lit("")), F.lit("&amp;"), F.lit("&"))


def _markup(html: Column) -> Column:
    """The page without comments and scripts, whose links aren't the page's."""
    return F.regexp_replace(html, r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)", " ")


def declared_targets(html: Column) -> Column:
    """What a page's canonical link and redirect refer to, as written; null where it has none."""
    link = F.regexp_extract(html, r"(?i)<link\s[^>]*rel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?i)<meta\s[^>]*http-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    return F.array(_attribute(link, "href"), _attribute(refresh, "url"))


def declared_base(html: Column) -> Column:
    """What a page's relative references start from, as written; null if it doesn't say."""
    return _attribute(F.regexp_extract(html, r"(?i)<base\s[^>]*>", 0), "href")


def resolved(url: Column, reference: Column) -> Column:
    """The address that a reference on the page ``url`` leads to; null if it has no host."""
    origin = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0)
    folder = F.regexp_extract(F.concat(F.lit("/"), F.substr(path_of(url), F.lit(2))), r"^(?s:.*)/", 0)
    relative = (F.when(reference.startswith("//"),
                       F.concat(F.regexp_extract(url, r"^((?s:.*?):)//", 1), reference))
                .when(reference.startswith("/"), F.concat(origin, reference))
                .when(reference.startswith("?"), F.concat(origin, path_of(url), reference))
                .when(reference.startswith("#"), url)
                .otherwise(F.concat(origin, folder, reference)))
    full = (F.when(reference.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"),
                   F.when(F.contains(reference, F.lit("://")), reference))
            .when(F.contains(url, F.lit("://")), relative))
    return F.when(path_of(full).rlike(r"/\.\.?(/|$)"), _without_dots(full)).otherwise(full)


def _without_dots(url: Column) -> Column:
    """The address with ``.`` and ``..`` in its path carried out."""
    parts = F.split(F.regexp_replace(path_of(url), r"/\.\.?$", "$0/"), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    return F.concat(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0), F.array_join(kept, "/"),
                    F.regexp_extract(url, r"[?#](?s:.*)$", 0))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as host and path written together; null if none does."""
    fits = None
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        here = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        fits = F.when(here, name) if fits is None else fits.when(here, name)
    return F.lit(None).cast("string") if fits is None else fits


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Decide for every row's URL whether to use the page.

    Returns ``id_col``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``
    (``allow`` or ``block``).  A URL's own rule decides.  Without one, an allow
    rule for any alias lets it pass, else a block rule for any alias blocks it,
    else it passes.  A null URL, or one without ``://``, has an empty host and
    path and no alias, and passes.  Repeated rows are judged alike.
    """
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        _markup(F.col(html_col)).alias("html"))
    rows = rows.select("id", "url", declared_targets(F.col("html")).alias("targets"),
                       declared_base(F.col("html")).alias("base"))
    rows = rows.withColumn("base", F.coalesce(resolved(url, F.col("base")), url))
    rows = rows.select("id", "url", *[
        resolved(F.col("base"), F.col("targets")[i]).alias(f"target_{i}") for i in (0, 1)],
        host_of(url).alias("host"), path_of(url).alias("path"))
    allowed = F.array(*[F.lit(r.host + r.path) for r in rules if r.allow]).cast("array<string>")
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = saved(rows.withColumn("node", F.when(F.contains(url, F.lit("://")), normal_form(url)))
                 .withColumn("allow", F.array_contains(allowed, F.col("rule"))))
    declared = rows.select("node", F.explode(F.array("target_0", "target_1")).alias("target")).where(
        "target is not null")
    moves = declared.where("node is not null").select("node", normal_form(F.col("target")).alias("to"))
    # A target that is no row's own address can have a rule too.
    targets = (declared
               .select(normal_form(F.col("target")).alias("node"),
                       matching_rule(host_of(F.col("target")), path_of(F.col("target")),
                                     rules).alias("rule"))
               .withColumn("allow", F.array_contains(allowed, F.col("rule"))))
    decided = (rows.select("node", "allow").union(targets.select("node", "allow"))
               .where("node is not null and allow is not null")
               .groupBy("node").agg(F.max("allow").alias("allow")))
    parts = connected_components(moves)
    classes = decided.join(parts, "node", "left").select(
        F.coalesce("component", "node").alias("class"), "allow")
    classes = classes.groupBy("class").agg(F.max("allow").alias("class_allow"))
    # Addresses in a class of several, and those that decide for themselves alone.
    known = (parts.join(classes, parts.component == classes["class"]).select("node", "class_allow")
             .union(classes.join(parts, classes["class"] == parts.node, "left_anti")
                    .select("class", "class_allow")))
    verdict = F.when(F.coalesce("allow", "class_allow", F.lit(True)), "allow").otherwise("block")
    return rows.join(known, "node", "left").select(
        F.col("id").alias(id_col), "url", "host", "path", "rule", verdict.alias("verdict"))
