"""From raw documents to token ids: filter, remove near duplicates, mix and encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the
step before kept, and the data folder, from which the labels for training are read.
``run`` writes every step's documents to the shared work folder and reads them back,
so that a lost executor or a failed step doesn't cost the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedstreams.llm import bpe, jobs, language_id, mixing, quality, simhash_dedup
from keyedstreams.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, jobs.table(spark, data_dir, "labels"))
    return quality.keep_quality(docs, model, jobs.GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mostly in one of the languages that the corpus is labelled with."""
    return language_id.keep_languages(docs, jobs.language_model(docs), least=0.4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return simhash_dedup.keep_one(docs, shingle=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out until sources have their target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs, bpe.vocabulary_path(), keep=["doc_id", "source"])


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the documents of ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
