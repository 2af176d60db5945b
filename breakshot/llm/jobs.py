"""The operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakshot.llm import bpe, fill_in_middle, filter_audit, html_text, language_model, mixing, neighbours, quality_classifier, quality_rules, simhash, token_files, toxicity
from breakshot.session import fresh_dir

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicate_groups(table(spark, sf_dir, "documents"), shingle=4, max_bits=4)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mix = mixing.mix(table(spark, sf_dir, "documents"), weights=(3, 1, 2), total=1.5, max_rate=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(table(spark, sf_dir, "pages"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by its text and the record of its source."""
    judged = quality_classifier.classify(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "doc_quality", "site_standing", "quality", "kept")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_rules.judge(table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return bpe.digests(bpe.round_trip(table(spark, sf_dir, "documents"), vocabulary(BYTE_VOCABULARY)))


def token_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(table(spark, sf_dir, "documents"), path, vocabulary(WORD_VOCABULARY), end_id=1)
    return token_files.offsets(token_files.read_tokens(spark, path))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a model that never saw a tenth of them."""
    return language_model.score(table(spark, sf_dir, "documents"), held_out="crc32(cast(doc_id as string)) % 10 = 0")


def middles_moved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half of all documents turned into fill-in-the-middle texts, as digests."""
    return fill_in_middle.digests(fill_in_middle.fill_in_middle(table(spark, sf_dir, "documents")))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove in every order, per source."""
    return filter_audit.audit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned without a quarter of the labels."""
    return toxicity.score(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
