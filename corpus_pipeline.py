"""From raw documents to token ids: filter, remove near copies, mix sources and encode.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables.  ``run`` writes every stage's result to the shared
work folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breakshot.llm import bpe, jobs, mixing, quality_classifier, quality_rules, simhash
from breakshot.session import fresh_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier keeps."""
    return quality_classifier.good_documents(docs, jobs.table(spark, sf_dir, "labels"))


def well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs, shingle=4, max_bits=4)


def weighted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mixed(docs, weights=(3, 1, 2), total=1.5, max_rate=2.0)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text that they decode to."""
    tokens = bpe.round_trip(docs, jobs.vocabulary(jobs.BYTE_VOCABULARY))
    return bpe.digests(tokens)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", well_formed),
    ("near duplicates", distinct),
    ("source mix", weighted),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
