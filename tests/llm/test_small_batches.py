"""Texts go to Python in batches that are bounded by their size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from breakshot.llm import bpe, jobs


def test_long_texts_reach_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    docs = spark.range(0, 4000, 1, 1).select("id", F.repeat(F.lit("word "), 1000).alias("text"))
    bpe.round_trip(docs, jobs.vocabulary(jobs.BYTE_VOCABULARY), "id")
    assert docs.agg(F.max(batch_size("text"))).first()[0] < 6 << 20
