"""The streaming report job over the clean topic, exact across micro-batches.

Per micro-batch:

1. parse the batch once (persisted for the steps below);
2. upsert the batch's inits into the stored user dimension (earliest init
   wins, whatever the arrival order);
3. enrich the batch's purchases and match player slots with the country
   known now, and store them partitioned by ``(time_slot, batch_id)``; a
   retried batch overwrites exactly its own partitions;
4. recompute the per-minute reports for the time slots the batch touched,
   from the stored facts, and overwrite those slot partitions.

A time slot is ``slot_seconds`` of event time (an hour by default) counted
from the epoch; the report window must divide it.

Distinct counts stay exact because reports are recomputed from stored facts,
never merged from partial results; late events rewrite their own time slot;
and the work per batch follows the slots it touched rather than all history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from breakshot.operators import enrich as E
from breakshot.operators import reports as R
from breakshot.operators.events import parse_clean
from breakshot.plans.stores import DimensionStore, write_report_partitions
from breakshot.sources.topics import read_store_or_empty, spread
from breakshot.streaming.common import start_batches

PURCHASE_FACTS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("time_slot", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

PLAYER_FACTS = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("slot", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("time_slot", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def window_seconds(length: str) -> int:
    """Seconds in a window length such as ``1 minute``."""
    count, unit = length.split()
    return int(count) * {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}[unit.rstrip("s")]


class ReportStream:
    """Stores of one report stream and the micro-batch step that maintains them."""

    def __init__(self, out_dir: str, length: str = R.MINUTE, slot_seconds: int = 3600):
        self.out_dir = out_dir.rstrip("/")
        if slot_seconds % window_seconds(length):
            raise ValueError(f"a window of {length} doesn't divide a slot of {slot_seconds} seconds")
        self.length = length
        self.slot_seconds = slot_seconds
        self.dims = DimensionStore(f"{self.out_dir}/user_dim")
        self.purchases = f"{self.out_dir}/enriched_purchases"
        self.players = f"{self.out_dir}/enriched_players"
        self.metrics = f"{self.out_dir}/minute_purchase_metrics"
        self.revenue = f"{self.out_dir}/minute_revenue_by_country"
        self.matches = f"{self.out_dir}/minute_matches_by_country"
        self.checkpoint = f"{self.out_dir}/_checkpoint"

    def _store_facts(self, facts: DataFrame, path: str, batch_id: int) -> None:
        rows = facts.withColumns({"time_slot": self.slot(F.col("ts")), "batch_id": F.lit(batch_id).cast("bigint")})
        write_report_partitions_multi(rows, path, ["time_slot", "batch_id"])

    def slot(self, ts) -> F.Column:
        """The time slot of a timestamp: whole ``slot_seconds`` since the epoch."""
        return F.floor(F.unix_micros(ts) / F.lit(self.slot_seconds * 1_000_000)).cast("bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_clean(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.dims.merge(E.user_dim_with_time(parsed), batch_id)
            dim = self.dims.read(spark)
            purchases = E.enrich_purchases(parsed, dim).select("ts", "purchase_value", "user_id", "country_name")
            players = E.attach_country(E.match_player_slots(parsed), dim, "uid").select("ts", "slot", "uid", "country_name")
            self._store_facts(purchases, self.purchases, batch_id)
            self._store_facts(players, self.players, batch_id)
            facts = E.purchases(parsed).select("ts").union(E.matches(parsed).select("ts"))
            self.refresh(spark, facts.select(self.slot(F.col("ts")).alias("time_slot")).distinct())
        finally:
            parsed.unpersist()

    def refresh(self, spark: SparkSession, time_slots: DataFrame) -> None:
        """Recompute the reports of the given ``time_slot`` rows from the stored facts.

        The range of slots prunes the stores' partitions at once, the join to the
        slots those in between.
        """
        first, last = time_slots.agg(F.min("time_slot"), F.max("time_slot")).first()
        if first is None:
            return
        within = F.col("time_slot").between(first, last)

        def of_slots(path: str, schema: T.StructType) -> DataFrame:
            facts = read_store_or_empty(spark, path, schema).filter(within)
            return facts.join(time_slots.filter(within), "time_slot", "left_semi")

        stored, players = of_slots(self.purchases, PURCHASE_FACTS), of_slots(self.players, PLAYER_FACTS)

        def slotted(report: DataFrame) -> DataFrame:
            return report.withColumn("time_slot", self.slot(F.col("window_start")))

        write_report_partitions(slotted(R.purchase_metrics(stored, self.length)), self.metrics, "time_slot")
        write_report_partitions(slotted(R.revenue_by_country(stored, self.length)), self.revenue, "time_slot")
        write_report_partitions(slotted(R.matches_by_country(players, self.length)), self.matches, "time_slot")

    def start(self, clean_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        return start_batches(clean_stream, self.process, self.checkpoint, available_now)

    def report(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(path).drop("time_slot")


def write_report_partitions_multi(rows: DataFrame, path: str, partitions: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)
