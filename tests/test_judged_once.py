"""Judging is compiled, and its outcomes are neither sorted nor computed twice."""

from __future__ import annotations

from pathlib import Path

import pytest

from breakshot.functions.checks import with_violations
from breakshot.operators import quality as Q
from breakshot.plans import quality_jobs as QJ
from breakshot.plans import report_jobs as RJ
from breakshot.sources.topics import read_table

# The JVM interprets larger methods instead of compiling them.
LARGEST_METHOD = 8000


def plan(df):
    return df._jdf.queryExecution().executedPlan()


def test_checks_fit_into_methods_that_the_jvm_compiles(spark, sf0001):
    checked = with_violations(Q.decode_messages(read_table(spark, sf0001, "raw_events"))).select("violations")
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan(checked))
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < LARGEST_METHOD


def test_stored_verdicts_are_not_sorted_into_partitions(spark, sf0001, scratch):
    run = QJ.run_quality_job(QJ.raw_events(spark, sf0001), {}, scratch)
    assert not list(Path(run.verdicts).glob("status=*"))
    assert spark.read.parquet(run.verdicts).filter("status = 'ok'").count() == run.counts["clean"] > 0


@pytest.mark.parametrize("report", [QJ.dq_progress_log, RJ.minute_reports_from_raw])
def test_reports_that_read_judged_messages_twice_read_saved_ones(spark, sf0001, report):
    text = plan(report(spark, sf0001)).toString()
    assert "parse_json" not in text.lower() and "parsejson" not in text.lower()
    assert "ExistingRDD" not in text
