"""Messages that lie in one row group of a file are judged and parsed by many tasks."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from breakshot.plans import dead_letter_jobs as DJ
from breakshot.plans import quality_jobs as QJ
from breakshot.sources.topics import RAW_SCHEMA, TEXT_SCHEMA, read_topic_stream, spread
from breakshot.streaming.common import drain
from breakshot.streaming.live_service import LiveService
from breakshot.streaming.quality_stream import QualityStream
from breakshot.streaming.stateful import dedupe_within_watermark


@pytest.fixture()
def cut_finely(spark):
    """Files are cut into many more splits than they have row groups."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "2k")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def topic(spark, folder, sf0001, name):
    spark.read.parquet(f"{sf0001}/{name}.parquet").limit(400).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return f"{folder}/{name}.parquet"


def busy(df):
    """Partitions of ``df`` that hold rows."""
    return df.groupBy(F.spark_partition_id()).count().count()


@pytest.mark.parametrize("read", [QJ.raw_events, QJ.all_raw_events])
def test_a_table_of_one_row_group(spark, scratch, sf0001, cut_finely, read):
    for name in ("raw_events", "raw_edge_events"):
        topic(spark, scratch, sf0001, name)
    assert busy(read(spark, scratch)) >= spark.sparkContext.defaultParallelism


def test_a_stream_judged_in_micro_batches(spark, scratch, sf0001):
    job = QualityStream(f"{scratch}/quality")
    drain(job.start(read_topic_stream(spark, topic(spark, scratch, sf0001, "raw_events"), RAW_SCHEMA), {}))
    assert len(glob.glob(f"{job.verdicts}/*/*.parquet")) >= spark.sparkContext.defaultParallelism


def test_the_live_service(spark, scratch, sf0001):
    service = LiveService(f"{scratch}/service")
    drain(service.start_judging(read_topic_stream(spark, topic(spark, scratch, sf0001, "raw_events"), RAW_SCHEMA), {}))
    assert len(glob.glob(f"{service.topics}/topic=events.clean/*.parquet")) >= spark.sparkContext.defaultParallelism


def test_replayed_dead_letters(spark, scratch, sf0001):
    """They are judged again by many tasks, even if one task could read all of their files."""
    for name in ("raw_events", "raw_edge_events"):
        topic(spark, scratch, sf0001, name)
    spark.read.parquet(f"{sf0001}/country_lookup.parquet").write.parquet(f"{scratch}/country_lookup.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        judged = DJ.replay_round_trip(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert judged.select(F.input_file_name()).distinct().count() > spark.sparkContext.defaultParallelism


def test_a_slow_task_does_not_double_the_time(spark, scratch, sf0001):
    """A table read by one task more than there are cores is dealt out to several tasks for each core."""
    topic(spark, scratch, sf0001, "raw_events")
    cores = spark.sparkContext.defaultParallelism
    raw = spark.read.parquet(f"{scratch}/raw_events.parquet").repartition(cores + 1)
    assert busy(spread(raw)) > 2 * cores
