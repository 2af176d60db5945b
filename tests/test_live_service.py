"""The chained streams of the live service, each stopped in turn."""

from __future__ import annotations

from pyspark.sql import functions as F

from breakshot.operators import enrich as E
from breakshot.operators import quality as Q
from breakshot.operators import reports as R
from breakshot.operators.events import parse_clean
from breakshot.sources.topics import RAW_SCHEMA, read_topic_stream
from breakshot.streaming.common import drain
from breakshot.streaming.live_service import CLEAN_TOPIC, LiveService


def metrics(report):
    return sorted((r.window_start, r.purchase_count, round(r.revenue, 6), r.distinct_users) for r in report.collect())


def test_reports_follow_the_raw_topic_whichever_stream_stops(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet").repartition(3)
    topic, service = f"{scratch}/raw", LiveService(f"{scratch}/service")

    def land(rows):
        rows.write.mode("append").parquet(topic)

    def judge(files=None):
        drain(service.start_judging(read_topic_stream(spark, topic, RAW_SCHEMA, files), {}))

    def report():
        drain(service.start_reports(spark))

    def expected(rows):
        clean = Q.judge(rows, {}).filter(F.col("status") == Q.OK).select("kafka_partition", "kafka_offset", "broker_ts", F.col("clean_value").alias("value"))
        return metrics(R.purchase_metrics(E.purchases(parse_clean(clean))))

    parts = [raw.filter(F.col("kafka_offset") % 3 == k) for k in range(3)]
    land(parts[0])
    judge(files=1)
    report()
    assert metrics(service.reports.report(spark, service.reports.metrics)) == expected(parts[0])
    # The reports stand still while two more parts are judged, in several micro-batches, then catch up.
    land(parts[1])
    judge(files=1)
    land(parts[2])
    judge()
    report()
    # Nothing new: neither stream counts anything again.
    judge()
    report()
    assert metrics(service.reports.report(spark, service.reports.metrics)) == expected(raw)
    published = spark.read.parquet(service.topics)
    assert published.count() == raw.count() and published.filter(F.col("topic") != CLEAN_TOPIC).filter("value like '{\"reason\":%'").count() == Q.judge(raw, {}).filter("status <> 'ok'").count()
