"""The continuous quality job: raw topic in, clean events and dead letters out.

Each micro-batch is judged once and its verdicts written under its batch id;
clean events, dead-letter envelopes and the batch's counters are published
from those verdicts, each into its own ``batch_id=<n>`` folder.  A retried
micro-batch rewrites its own folders, so nothing is published twice, and the
query's checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breakshot.operators import quality as Q
from breakshot.operators.rules import Lookup
from breakshot.sources.topics import KEY, read_store_or_empty, spread
from breakshot.streaming.common import batch_folder, start_batches


class QualityStream:
    """Folders of one quality stream: verdicts, clean, dead letters, counts."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.verdicts = f"{self.out_dir}/verdicts"
        self.clean = f"{self.out_dir}/clean"
        self.dead_letters = f"{self.out_dir}/dead_letters"
        self.counts = f"{self.out_dir}/counts"
        self.checkpoint = f"{self.out_dir}/_checkpoint"

    def process(self, lookup: Lookup | Mapping[str, str]):
        def run(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            clock = int(time.time() * 1000)
            judged = Q.judge(spread(batch), lookup)
            verdicts = batch_folder(self.verdicts, batch_id)
            judged.select(*KEY, "broker_ts", "status", "stage", "reason", "clean_value", "text").write.mode(
                "overwrite"
            ).parquet(verdicts)
            stored = spark.read.parquet(verdicts)
            clean = stored.filter(F.col("status") == Q.OK).select(*KEY, "broker_ts", F.col("clean_value").alias("value"))
            clean.write.mode("overwrite").parquet(batch_folder(self.clean, batch_id))
            dead = Q.dead_letter_envelopes(stored, F.lit(clock), keep=(*KEY, "broker_ts"))
            Q.envelope_json(dead, keep=(*KEY, "broker_ts")).write.mode("overwrite").parquet(
                batch_folder(self.dead_letters, batch_id)
            )
            Q.counters(stored).write.mode("overwrite").parquet(batch_folder(self.counts, batch_id))

        return run

    def start(self, raw_stream: DataFrame, lookup: Lookup | Mapping[str, str], available_now: bool = True) -> StreamingQuery:
        return start_batches(raw_stream, self.process(lookup), self.checkpoint, available_now)

    def published(self, spark: SparkSession) -> DataFrame:
        """Clean events published so far."""
        from breakshot.sources.topics import TEXT_SCHEMA
        from pyspark.sql import types as T

        schema = T.StructType([*TEXT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
        return read_store_or_empty(spark, self.clean, schema)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Running totals over all completed micro-batches."""
        from pyspark.sql import types as T

        schema = T.StructType(
            [T.StructField(n, T.LongType()) for n in ("processed", "clean", "dead_letter", *Q.STAGES, "batch_id")]
        )
        per_batch = read_store_or_empty(spark, self.counts, schema)
        names = ("processed", "clean", "dead_letter", *Q.STAGES)
        return per_batch.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
