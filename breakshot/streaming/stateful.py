"""Native stateful streaming operators: watermarked windows, dedupe, live counts.

These keep their state in Spark's state store, checkpointed with the query.
They trade completeness for bounded state: events later than the watermark
delay are dropped, which the exact report stream never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breakshot.operators import enrich as E
from breakshot.operators import reports as R
from breakshot.operators.events import canonical_json
from breakshot.operators.quality import decode_messages


def watermarked_purchase_metrics(parsed_stream: DataFrame, delay: str = "10 minutes", length: str = R.MINUTE) -> DataFrame:
    """Per-window purchases, revenue and distinct purchasers, finalised by a watermark.

    In append mode a window is emitted once the watermark passes its end and
    never changes again; purchases older than the watermark are dropped.  The
    distinct count is exact within a window (the window's user set is the
    state), since streaming aggregation has no exact ``count(distinct)``.
    """
    purchases = E.purchases(parsed_stream).filter(F.col("ts").isNotNull()).withWatermark("ts", delay)
    metrics = purchases.groupBy(F.window("ts", length).alias("window")).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("purchase_value").alias("revenue"),
        F.size(F.collect_set("user_id")).cast("bigint").alias("distinct_users"),
    )
    return metrics.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "purchase_count", "revenue", "distinct_users",
    )


def dedupe_within_watermark(clean_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Drop messages equal as JSON to one seen within ``delay`` of event time.

    The key is a SHA-256 digest of the canonical JSON.  Delivery repeats are
    close in arrival time but may carry any event time, so the watermark runs
    on ``broker_ts``: a late event is never dropped for being late, and state
    for a key is kept until the watermark passes its first copy plus ``delay``.
    """
    decoded = decode_messages(clean_stream)
    p = F.col("payload")
    event_ts = F.col("broker_ts")
    canonical = F.coalesce(canonical_json(p), F.concat(F.lit("\u0000undecoded:"), F.col("text")))
    keyed = decoded.select(
        "kafka_partition", "kafka_offset", "broker_ts", F.col("text").alias("value"),
        event_ts.alias("event_ts"), F.unhex(F.sha2(canonical, 256)).alias("digest"),
    )
    return keyed.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["digest"]).drop("digest")


def live_counts_by_reason(scanned_stream: DataFrame) -> DataFrame:
    """A running count of dead letters per (stage, reason)."""
    return scanned_stream.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("dead_letters"))


def to_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to Parquet files, exactly once via the file sink log."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def to_table_snapshot(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``path`` equal to a streaming aggregate's full current result.

    The aggregate runs in complete mode; each micro-batch overwrites the
    table with the whole result, so a retried batch leaves the same table.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = stream.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
