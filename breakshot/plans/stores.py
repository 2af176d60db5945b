"""Job-written Parquet stores: reports, partition rewrites and the user dimension.

Plain Parquet has no transactions, so each store is laid out to make rewrites
small and repeatable: reports are partitioned by date and rewritten per
partition; the dimension keeps each batch apart and merges them on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.operators.enrich import earliest_init
from breakshot.sources.topics import path_exists, read_store_or_empty

DIM_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def write_report(report: DataFrame, path: str) -> str:
    """Write a report, replacing any earlier version at ``path``."""
    report.write.mode("overwrite").parquet(path)
    return path


def write_report_partitions(report: DataFrame, path: str, partition: str) -> str:
    """Write a report partitioned by ``partition``, replacing only the partitions it holds."""
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    return path


class VersionedStore:
    """A table on Parquet whose every version is written whole, beside the ones before it.

    A version counts once Spark has marked its folder as complete, so readers see
    the old version until the new one is there, whatever a job or its machine does
    in between.  Old versions stay until their owner removes them.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def versions(self, spark: SparkSession, complete: bool = True) -> list[int]:
        """Numbers of the versions, in order; with ``complete=False`` also of those cut off."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        numbers = sorted(int(name.removeprefix("v")) for name in found if name.startswith("v"))
        return [n for n in numbers if not complete or path_exists(spark, f"{self.folder(n)}/_SUCCESS")]

    def folder(self, version: int) -> str:
        return f"{self.path}/v{version}"

    def write(self, table: DataFrame) -> int:
        """Write ``table`` as the next version and return its number."""
        spark = table.sparkSession
        version = max(self.versions(spark, complete=False), default=0) + 1
        table.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(self.folder(version))
        return version

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The newest complete version, or the one asked for."""
        known = self.versions(spark)
        if not known or (version is not None and version not in known):
            raise FileNotFoundError(f"no complete version {version or ''} in {self.path}")
        return spark.read.parquet(self.folder(version or known[-1]))


class DimensionStore:
    """The user dimension on Parquet: each batch's earliest inits, merged on read.

    Rows are ``uid, time, country_name, platform``, in one folder per batch.  A
    merge writes its own batch and touches no other, so a crash or a retry can't
    lose stored users, and a batch costs what it brings.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per user: the earliest init of all batches."""
        stored = read_store_or_empty(spark, self.path, DIM_SCHEMA)
        return stored.groupBy("uid").agg(earliest_init().alias("first")).select("uid", "first.*")

    def merge(self, update: DataFrame, batch: int) -> None:
        """Store ``uid, time, country_name, platform`` rows as ``batch``, replacing an earlier try of it."""
        rows = update.select("uid", "time", "country_name", "platform").withColumn("batch", F.lit(batch).cast("bigint"))
        write_report_partitions(rows, self.path, "batch")

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)
