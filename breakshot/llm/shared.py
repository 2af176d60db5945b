"""Helpers that several operators share: saved intermediate tables, checked broadcasts, batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.session import work_dir

BROADCAST_ROWS = 20_000
BATCH_BYTES = 8 << 20
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later reads survive a lost executor.

    Its shuffle files are removed as soon as it is written: nothing reads them again.
    """
    spark = df.sparkSession
    work_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A plan takes this setting from the time when it is made.
        return df.select("*").checkpoint()
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def lookup(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved table of narrow rows, broadcast in joins only if it is counted to hold at most ``max_rows``.

    A larger one is joined by shuffle, where adaptive execution splits hot keys.
    """
    table = saved(df)
    return F.broadcast(table) if table.count() <= max_rows else table


def in_small_batches(docs: DataFrame, max_bytes: int = BATCH_BYTES // 2) -> DataFrame:
    """``docs``, after setting its session to send rows to Python in batches of about ``max_bytes``.

    By default a batch holds 10,000 rows, however long, and each task keeps several
    copies of it in memory.
    """
    docs.sparkSession.conf.set(ARROW_BATCH, str(max_bytes))
    return docs


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> DataFrame:
    """``(row_key, row)``: every row of ``docs`` with a number of its own, saved so that the numbers never change."""
    return saved(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row")))


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows whose ``row_key`` is not among ``rejected(row_key)``."""
    return rows.join(rejected.select("row_key"), "row_key", "left_anti").select("row.*")


def long_struct(names: list[str]) -> T.StructType:
    """The type of a struct of whole numbers."""
    return T.StructType([T.StructField(name, T.LongType()) for name in names])


def by_size(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` at most in each (a single longer value stays whole)."""
    for batch in batches:
        values = batch.column(column)
        start, held = 0, 0
        for i, size in enumerate(pa.compute.binary_length(values).fill_null(0).to_pylist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
