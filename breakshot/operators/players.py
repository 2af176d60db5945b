"""Reports about players and about how late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.functions import json as J
from breakshot.functions.contracts import LAST_MILLI_OF_9999
from breakshot.operators.enrich import inits
from breakshot.operators.events import CLEAN_EVENT, lenient
from breakshot.operators.quality import decode_messages

ARRIVAL = ("broker_ts", "kafka_partition", "kafka_offset")
MATCH_KEYS = ("event-type", "time", "user-a", "user-b", "winner", "user-a-postmatch-info", "user-b-postmatch-info")


def match_events(clean: DataFrame) -> DataFrame:
    """``(*ARRIVAL, event)`` of the clean topic's matches, read leniently."""
    shape = T.StructType([CLEAN_EVENT[k] for k in MATCH_KEYS])
    read = decode_messages(clean.select(*ARRIVAL, "value")).select(*ARRIVAL, lenient(F.col("payload"), shape).alias("event"))
    return J.pin(read, ["event"]).filter(F.col("event")["event-type"] == "match")


def player_profiles(matches: DataFrame) -> DataFrame:
    """Per player: matches, wins, and level, coins and device after the latest match that reports them.

    Takes the rows of ``match_events``.  A match against oneself counts once.  The
    latest match has the greatest time, then the latest arrival, then side b.
    """
    event = F.col("event")
    sides = [
        F.struct(F.lit(s).alias("side"), event[f"user-{s}"].alias("uid"), event[f"user-{s}-postmatch-info"].alias("block"))
        for s in "ab"
    ]
    players = matches.select(
        *ARRIVAL, event["time"].alias("time"), event["winner"].alias("winner"),
        event["user-a"].eqNullSafe(event["user-b"]).alias("alone"), F.inline(F.array(*sides)),
    ).filter(F.col("uid").isNotNull())
    counted = (F.col("side") == "a") | ~F.col("alone")
    latest = F.struct(
        "time", *ARRIVAL, "side",
        F.col("block")["level-after-match"].alias("level"),
        F.col("block")["coin-balance-after-match"].alias("coins"),
        F.col("block")["device"].alias("device"),
    )
    profiles = players.groupBy("uid").agg(
        F.count_if(counted).alias("matches"),
        F.count_if(counted & (F.col("winner") == F.col("uid"))).alias("wins"),
        F.max(F.when(F.col("block").isNotNull() & F.col("time").isNotNull(), latest)).alias("last"),
    )
    return profiles.select("uid", "matches", "wins", "last.level", "last.coins", "last.device", J.epoch_millis_to_ts(F.col("last.time")).alias("as_of"))


def retention(parsed: DataFrame) -> DataFrame:
    """Users per day of their first init and number of days since then, ``(cohort_date, day, users)``.

    Each user's days are made distinct first, so a user with many inits costs one
    row a day.
    """
    opened = inits(parsed).filter(F.col("user_id").isNotNull() & F.col("time").between(0, LAST_MILLI_OF_9999))
    days = opened.select("user_id", F.to_date("ts").alias("date")).distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    since = days.select(first.alias("cohort_date"), "date")
    day = F.date_diff("date", "cohort_date").cast("bigint").alias("day")
    return since.groupBy("cohort_date", day).agg(F.count(F.lit(1)).alias("users"))


def arrival_delays(parsed: DataFrame) -> DataFrame:
    """Per event type, the delays in milliseconds within which 90%, 99%, 99.9% and all events arrive.

    Delays are exact.  Events are counted per delay, and the counts are summed up
    per second of delay first, so that no task sorts all delays of a type.
    """
    late = F.unix_millis("broker_ts") - F.col("time")
    counts = parsed.filter(F.col("time").between(0, LAST_MILLI_OF_9999)).groupBy("event_type", late.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("second", F.floor(F.col("delay") / 1000))
    of_type = Window.partitionBy("event_type")
    before = of_type.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = counts.groupBy("event_type", "second").agg(F.sum("n").alias("in_second")).select(
        F.col("event_type").alias("type"), F.col("second").alias("of_second"),
        F.coalesce(F.sum("in_second").over(before), F.lit(0)).alias("before"), F.sum("in_second").over(of_type).alias("events"),
    )
    inside = Window.partitionBy("event_type", "second").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        counts.withColumn("here", F.sum("n").over(inside))
        .join(seconds, F.col("event_type").eqNullSafe(F.col("type")) & (F.col("second") == F.col("of_second")))
        .withColumn("reached", F.col("before") + F.col("here"))
    )

    def within(per_mille: int):
        return F.min(F.when(F.col("reached") * 1000 >= F.col("events") * per_mille, F.col("delay")))

    return reached.groupBy("event_type").agg(
        F.sum("n").alias("events"), within(900).alias("delay_90"), within(990).alias("delay_99"),
        within(999).alias("delay_999"), F.max("delay").alias("delay_all"),
    )
