"""Topic sources and sinks.

A topic is a table of messages: ``kafka_partition``, ``kafka_offset``,
``broker_ts`` and ``value``.  It can be a Parquet dump of a topic (a file or
folder), a folder that receives new files (read as a stream), or a Kafka
topic when the Kafka connector is on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.LongType(), False),
        T.StructField("kafka_offset", T.LongType(), False),
        T.StructField("broker_ts", T.TimestampType(), False),
        T.StructField("value", T.BinaryType()),
    ]
)

TEXT_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.LongType(), False),
        T.StructField("kafka_offset", T.LongType(), False),
        T.StructField("broker_ts", T.TimestampType(), False),
        T.StructField("value", T.StringType()),
    ]
)

KEY = ("kafka_partition", "kafka_offset")


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic, wherever a job takes a source or sink; needs the Spark Kafka connector."""

    servers: str
    topic: str


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet table dumps."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table from a folder of Parquet dumps (``<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


# Tasks for each core: with just one, a single task too many or a slow one doubles the time.
TASKS_PER_CORE = 4


def spread(df: DataFrame) -> DataFrame:
    """Deal the messages of a topic, table or stream, out over all cores by their key.

    Decoding and validation cost CPU per row.  A scan cuts files by their bytes,
    but one task reads all rows of a Parquet row group: of many splits only a few
    may have rows.  So messages are always dealt out before that work.
    """
    tasks = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming:
        tasks = max(tasks, df.rdd.getNumPartitions())
    return df.repartition(tasks, *KEY)


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = RAW_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of Parquet topic files as an unbounded stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic as a stream from the earliest offset, in topic-table columns.

    Needs the Spark Kafka connector.  Progress is kept by the query's
    checkpoint, so a restart resumes after the last committed offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").cast("bigint").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


def read_store_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a job-written Parquet store; an empty frame of ``schema`` if it is missing.

    Only a missing path gives the empty frame: any other read failure is
    raised, so a broken store fails the job instead of silently dropping data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_messages(messages: DataFrame, folder: str, mode: str = "append") -> None:
    """Publish topic messages (``value`` plus key columns) to a Parquet folder."""
    messages.write.mode(mode).parquet(folder)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``value`` (UTF-8 JSON text) to a Kafka topic; needs the connector."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def read_messages(spark: SparkSession, source: str | BrokerTopic, offsets: tuple[str, str] = ("earliest", "latest")) -> DataFrame:
    """A fixed snapshot of a topic: a Parquet folder, or a Kafka topic between two offsets.

    ``offsets`` are those that the Kafka source takes: ``earliest``, ``latest`` or
    JSON with an offset per partition.
    """
    if isinstance(source, str):
        return spark.read.parquet(source)
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source.servers).option("subscribe", source.topic)
    rows = reader.option("startingOffsets", offsets[0]).option("endingOffsets", offsets[1]).load()
    return rows.select(
        F.col("partition").cast("bigint").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"), "value")


def publish(messages: DataFrame, sink: str | BrokerTopic) -> None:
    """Add messages to a topic: a Parquet folder, or a Kafka topic."""
    if isinstance(sink, str):
        write_messages(messages, sink)
    else:
        write_kafka(messages, sink.servers, sink.topic)
