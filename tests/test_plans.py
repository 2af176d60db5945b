"""Physical plans: the quality path is narrow and native, reports prune their scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from breakshot.operators import quality as Q
from breakshot.plans import report_jobs as RJ
from breakshot.sources.topics import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_judge_has_no_shuffle_and_no_python(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_events")
    text = plan_text(Q.judge(raw, {"1": "X"}))
    assert "Exchange" not in text
    assert "EvalPython" not in text


def test_filters_do_not_copy_the_parse(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_events")
    judged = Q.judge(raw)
    filtered = judged.filter(F.col("status") == "ok").filter(F.col("stage").isNull())

    def parses(df) -> int:
        text = df._jdf.queryExecution().optimizedPlan().toString().lower()
        return text.count("parsejson") + text.count("parse_json")

    assert parses(judged) >= 1
    assert parses(filtered) == parses(judged)


def test_reports_read_only_the_message_columns(spark, sf0001):
    text = plan_text(RJ.minute_purchase_metrics(spark, sf0001))
    assert "broker_ts" not in text
    assert "EvalPython" not in text


def test_second_call_sees_rows_added_to_a_topic_folder(spark, sf0001, scratch):
    folder = f"{scratch}/clean_events.parquet"
    read_table(spark, sf0001, "clean_events").limit(100).write.parquet(f"{folder}/day=1")
    assert RJ.parse_clean_events(spark, scratch).count() == 100
    read_table(spark, sf0001, "clean_events").limit(50).write.mode("append").parquet(f"{folder}/day=1")
    assert RJ.parse_clean_events(spark, scratch).count() == 150


def test_clean_topic_is_parsed_from_the_value_column_only(spark, sf0001):
    from breakshot.operators.events import parse_clean

    text = plan_text(parse_clean(RJ.clean_events(spark, sf0001)))
    assert "struct<kafka_partition:bigint,kafka_offset:bigint,value:string>" in text
