"""Dead-letter jobs over a folder of topic tables (``dead_letters``, ``country_lookup``).

``dlq_replay_job`` replays a fixed snapshot of the dead-letter topic: it reads
the topic once as a batch, so events it re-publishes are never read back by
the same run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakshot.functions import exact_json as X
from breakshot.operators import dead_letters as D
from breakshot.operators import quality as Q
from breakshot.operators.repairs import game_repairs
from breakshot.operators.rules import Rule, rewrite
from breakshot.plans.quality_jobs import all_raw_events, country_lookup, run_quality_job
from breakshot.session import configure, fresh_dir
from breakshot.sources.topics import KEY, BrokerTopic, publish, read_table, spread, write_messages

log = logging.getLogger(__name__)


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, tables_dir, "dead_letters"))


def scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.scan_envelopes(dead_letters(spark, tables_dir))


def scan_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scanned(spark, tables_dir).select(*KEY, "reason", "stage", "failed_at", "original_kind", "original")


def dlq_replay_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.replay_counters(scanned(spark, tables_dir))


def dead_letters_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.by_reason(scanned(spark, tables_dir))


@dataclass(frozen=True)
class ReplayRun:
    published: str
    replayed: int
    skipped: int


def run_replay(snapshot: DataFrame, raw_topic_folder: str) -> ReplayRun:
    """Publish object originals of a dead-letter snapshot to the raw topic folder.

    The snapshot is unpacked once and written; counts come from the same
    unpacked rows, so they describe exactly what was published.
    """
    spark = snapshot.sparkSession
    unpacked = D.scan_envelopes(snapshot)
    stage_dir = fresh_dir(spark, "replay-scan")
    unpacked.write.mode("overwrite").parquet(stage_dir)
    stored = spark.read.parquet(stage_dir)
    payloads = D.replay_payloads(stored).select(*KEY, F.col("payload").alias("value"))
    write_messages(payloads, raw_topic_folder, "append")
    counts = D.replay_counters(stored).first()
    log.info("replay: %s", counts.asDict())
    return ReplayRun(raw_topic_folder, counts["replayed"], counts["skipped"])


def dlq_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the dead-letter topic to a raw-topic folder; return what was published."""
    target = fresh_dir(spark, "raw-replayed")
    run_replay(dead_letters(spark, tables_dir), target)
    return spark.read.parquet(target).select(*KEY, F.col("value").alias("payload"))


def replay_reclassify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge each replayable original again, as if it were a new raw message."""
    payloads = D.replay_payloads(scanned(spark, tables_dir))
    as_raw = payloads.select(*KEY, F.col("payload").cast("binary").alias("value"))
    judged = Q.judge(as_raw, country_lookup(spark, tables_dir))
    return judged.select(*KEY, "status", "stage")


def dead_letters_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per failure stage and UTC hour of arrival, to see when failures cluster."""
    topic = dead_letters(spark, tables_dir)
    unpacked = D.scan_envelopes(topic, keep=(*KEY, "broker_ts"))
    return unpacked.groupBy(F.date_trunc("hour", "broker_ts").alias("hour_start"), "stage").agg(
        F.count(F.lit(1)).alias("dead_letters")
    )


def replay_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter the raw topic's failures, replay them and judge them again.

    The replay reads the dead letters of this one run, so events that fail again
    are not replayed again.  Nothing was repaired: each must fail for the same
    reason, which shows that dead letters keep their originals exactly.
    """
    lookup = country_lookup(spark, tables_dir)
    run = run_quality_job(all_raw_events(spark, tables_dir), lookup, fresh_dir(spark, "round-trip"))
    letters = D.scan_envelopes(spread(spark.read.parquet(run.dead_letters)))
    replayed = F.col("original_kind") == D.OBJECT
    again = letters.select(
        *KEY, F.col("stage").alias("first_stage"), F.col("reason").alias("first_reason"), replayed.alias("replayed"),
        F.when(replayed, F.col("original")).cast("binary").alias("value"))
    path = fresh_dir(spark, "round-trip-judged")
    Q.judge(again, lookup).select(
        *KEY, F.col("first_stage").alias("stage"), F.col("first_reason").alias("reason"), "replayed",
        F.when(F.col("replayed"), F.col("stage")).alias("second_stage"), F.when(F.col("replayed"), F.col("reason")).alias("second_reason"),
    ).write.parquet(path)
    judged = spark.read.parquet(path)
    log.info("round trip: %s", judged.agg(F.count_if("replayed").alias("replayed"), F.count_if(~F.col("replayed")).alias("skipped")).first().asDict())
    return judged


def repaired(letters: DataFrame, repairs: Sequence[Rule]) -> DataFrame:
    """``(key, payload)`` of the dead letters that can be replayed, after ``repairs`` on their envelopes."""
    objects = D.scan_envelopes(letters).filter(F.col("original_kind") == D.OBJECT)
    envelope = F.concat(F.lit('{"original":'), F.col("original"), F.lit("}"))
    return objects.select(*KEY, X.member(rewrite(envelope, repairs), "original").alias("payload"))


def repair_dead_letters(
    spark: SparkSession, tables_dir: str, repairs: Sequence[Rule] | None = None, raw_topic: str | BrokerTopic | None = None, quarantine: str | BrokerTopic | None = None
) -> DataFrame:
    """Repair quarantined events, judge them again, and replay those that now pass.

    Passing payloads go to ``raw_topic``, failing ones with their new reason to
    ``quarantine``; both are new folders unless given.  Returns every payload with
    its verdict.
    """
    rules = game_repairs() if repairs is None else list(repairs)
    payloads = repaired(dead_letters(spark, tables_dir), rules).select(*KEY, F.col("payload").cast("binary").alias("value"))
    path = fresh_dir(spark, "repaired")
    Q.judge(payloads, country_lookup(spark, tables_dir)).select(*KEY, "value", "text", "status", "stage", "reason").write.parquet(path)
    judged = spark.read.parquet(path)
    passing = judged.filter(F.col("status") == Q.OK).select(*KEY, "value")
    publish(passing, raw_topic or fresh_dir(spark, "raw-repaired"))
    publish(Q.envelope_json(Q.dead_letter_envelopes(judged)), quarantine or fresh_dir(spark, "dead-letters-again"))
    return judged.select(*KEY, F.col("text").alias("payload"), "status", "stage")
