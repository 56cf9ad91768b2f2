"""The text operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.llm import (bpe, embedding_dedup, html_extract, language_id, license_scan,
                              lz_fingerprint, mixing, quality, quality_rules, simhash_dedup,
                              url_filter)
from keyedstreams.llm.samples import id_remainder, labelled_sample

#: Texts of each language, and of each quality label, that the classifiers are trained on.
TEXTS_PER_LANGUAGE, TEXTS_PER_QUALITY = 80, 400
#: A document is of good quality from this score on.
GOOD = 0.7

URL_RULES = (
    url_filter.Rule("org", "/", True),
    url_filter.Rule("example.org", "/es/", False),
    url_filter.Rule("example.org", "/en/1", False),
    url_filter.Rule("com", "/fr/", True),
    url_filter.Rule("com", "/de/", False),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Trained on a bounded sample of documents outside the held-out third."""
    training = docs.where(id_remainder("doc_id", 3) != 1)
    return language_id.train(labelled_sample(training, training, "doc_id", "text", "lang",
                                             TEXTS_PER_LANGUAGE))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from training."""
    docs = table(spark, data_dir, "documents")
    labelled = language_id.label_languages(docs, language_model(docs), keep=["doc_id"])
    return labelled.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"),
                           "lang_pred", "score")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements in every document."""
    return license_scan.summarise(license_scan.scan_licenses(table(spark, data_dir, "documents")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL, or else an alias of it, is allowed or blocked."""
    return (url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Trained on a bounded sample of labelled documents outside the held-out quarter."""
    training = labels.where(id_remainder("doc_id", 4) != 2)
    return quality.train(labelled_sample(docs, training, "doc_id", "text", "quality",
                                         TEXTS_PER_QUALITY))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether it was held out from training."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, table(spark, data_dir, "labels")),
                                   keep=["doc_id"])
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of every document's token ids and of the text decoded from them."""
    path = bpe.vocabulary_path()
    encoded = bpe.encode_texts(table(spark, data_dir, "documents"), path, keep=["doc_id"])
    decoded = bpe.decode_ids(encoded, path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = mixing.assign_copies(table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and its edited version, and what they are like."""
    prints = lz_fingerprint.edited_fingerprints(table(spark, data_dir, "documents"))
    return prints.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                         "edited_fingerprint", "near_edited", "near_next")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_extract.extract_text(table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their SimHash fingerprints."""
    return simhash_dedup.near_duplicates(table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    return quality_rules.judge_texts(table(spark, data_dir, "documents"))
