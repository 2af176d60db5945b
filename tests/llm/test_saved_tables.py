"""Saved intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time

from breakshot.llm.shared import saved


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}


def test_saving_removes_the_shuffle_files_of_the_table(spark):
    before = shuffle_files(spark)
    table = saved(spark.range(1000).repartition(4, "id"))
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000 and table.filter("id = 7").count() == 1
