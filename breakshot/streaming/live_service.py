"""The live service: two chained streams, from the raw topic to reports.

The first stream judges raw messages and publishes a clean event or a dead letter
for each.  The second keeps the reports current from the published clean events.
What the first has published is recorded in its sink's commit log, which the second
follows: it never sees a micro-batch that was cut off, nor one twice.  Either
stream can stop and start again on its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from breakshot.operators import quality as Q
from breakshot.operators.rules import Lookup
from breakshot.sources.topics import KEY, TEXT_SCHEMA, spread
from breakshot.streaming.report_stream import ReportStream

CLEAN_TOPIC, DEAD_LETTER_TOPIC = "events.clean", "events.dlq"
RECORDS = T.StructType([*TEXT_SCHEMA.fields, T.StructField("topic", T.StringType())])


class LiveService:
    """Folders of one service: the published topics, the reports, and each stream's progress."""

    def __init__(self, out_dir: str):
        self.topics = f"{out_dir.rstrip('/')}/topics"
        self.judging = f"{out_dir.rstrip('/')}/_judging"
        self.reports = ReportStream(f"{out_dir.rstrip('/')}/reports")

    def start_judging(self, raw_stream: DataFrame, lookup: Lookup | Mapping[str, str], available_now: bool = True) -> StreamingQuery:
        """Publish a record for every raw message, exactly once.

        ``available_now`` handles what is there and stops; otherwise the stream runs on.
        """
        judged = Q.judge(spread(raw_stream), lookup).withColumns({"original": F.col("text"), "failed_at": F.unix_millis(F.current_timestamp())})
        clean = F.col("status") == Q.OK
        records = judged.select(
            *KEY, "broker_ts",
            F.when(clean, F.col("clean_value")).otherwise(Q.envelope_text()).alias("value"),
            F.when(clean, F.lit(CLEAN_TOPIC)).otherwise(F.lit(DEAD_LETTER_TOPIC)).alias("topic"),
        )
        writer = records.writeStream.format("parquet").partitionBy("topic").option("path", self.topics).option("checkpointLocation", self.judging)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def published(self, spark: SparkSession, topic: str) -> DataFrame:
        """The records of one topic as a stream, in whole micro-batches as they were published."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.topics)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
        return spark.readStream.schema(RECORDS).parquet(self.topics).filter(F.col("topic") == topic).drop("topic")

    def start_reports(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        """Keep the user dimension and all reports current from the published clean events."""
        return self.reports.start(self.published(spark, CLEAN_TOPIC), available_now)
