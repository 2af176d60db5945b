"""User dimension and enrichment of purchases and match players with country.

Purchases and matches carry no country; it comes from the user's earliest
init.  The dimension has one row per user and grows with the user base, so
joins to it are left to the planner: a broadcast only when its measured size
is under the broadcast threshold, else a shuffle join.  A hot user's rows then
meet in one task, unless the dimension is read from a stored table.  Reports aggregate facts per
(window, user) before the join, so a hot user reaches the join once per
window rather than once per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakshot.operators.rules import UNKNOWN

INIT = "init"
PURCHASE = "in-app-purchase"
MATCH = "match"


def inits(parsed: DataFrame) -> DataFrame:
    """Init events with a user id and a time."""
    return parsed.filter(
        (F.col("event_type") == INIT) & F.col("user_id").isNotNull() & F.col("time").isNotNull()
    )


def earliest_init(time: str = "time", country: str = "country_name", platform: str = "platform") -> F.Column:
    """Aggregate picking the earliest init; ties by country then platform, nulls first."""
    return F.min(F.struct(F.col(time).alias("time"), F.col(country).alias("country_name"), F.col(platform).alias("platform")))


def user_dim_with_time(parsed: DataFrame) -> DataFrame:
    """``uid, time, country_name, platform``: each user's earliest init."""
    first = (
        inits(parsed)
        .groupBy(F.col("user_id").alias("uid"))
        .agg(earliest_init().alias("first"))
    )
    return first.select("uid", "first.time", "first.country_name", "first.platform")


def user_dim(parsed: DataFrame) -> DataFrame:
    """One row per user id (exact text) with the earliest init's country and platform."""
    return user_dim_with_time(parsed).drop("time")


def purchases(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("event_type") == PURCHASE)


def matches(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("event_type") == MATCH)


def match_player_slots(parsed: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Two rows per match, slot ``a`` and slot ``b``, in one scan (no union)."""
    slots = F.array(
        F.struct(F.lit("a").alias("slot"), F.col("user_a").alias("uid")),
        F.struct(F.lit("b").alias("slot"), F.col("user_b").alias("uid")),
    )
    return matches(parsed).select(*keep, "ts", F.inline(slots)).select(*keep, "slot", "ts", "uid")


def attach_country(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join ``country_name`` from the dimension on ``key``; misses give UNKNOWN."""
    right = dim.select(F.col("uid").alias("_dim_uid"), F.col("country_name").alias("_dim_country"))
    joined = facts.join(right, facts[key] == right["_dim_uid"], "left")
    return joined.withColumn("country_name", F.coalesce(F.col("_dim_country"), F.lit(UNKNOWN))).drop(
        "_dim_uid", "_dim_country"
    )


def enrich_purchases(parsed: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Each purchase with its buyer's country (UNKNOWN without an init)."""
    dim = dim if dim is not None else user_dim(parsed)
    facts = purchases(parsed).select("kafka_partition", "kafka_offset", "ts", "purchase_value", "user_id")
    return attach_country(facts, dim, "user_id")


def enrich_match_players(parsed: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Each match player slot with the player's country; the user id is dropped."""
    dim = dim if dim is not None else user_dim(parsed)
    slots = match_player_slots(parsed)
    return attach_country(slots, dim, "uid").select("kafka_partition", "kafka_offset", "slot", "ts", "country_name")


def as_of_countries(parsed: DataFrame, late: DataFrame) -> DataFrame:
    """Purchases per (day, country known on arrival, final country).

    ``parsed`` and ``late`` are parsed clean events with ``broker_ts``; the country
    known on arrival comes from the inits of ``parsed`` that arrived by the end of
    the purchase's hour, the final one from all inits of both.  Inits and purchases
    are summed up per user and hour first, so a busy user has few rows in the window
    that carries the earliest init forward.
    """
    hour = F.date_trunc("hour", "broker_ts").alias("hour")
    known = inits(parsed).groupBy(F.col("user_id").alias("uid"), hour).agg(earliest_init().alias("first"))
    later = inits(late).groupBy(F.col("user_id").alias("uid")).agg(earliest_init().alias("late_first"))
    bought = (
        purchases(parsed).filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("uid"), hour, F.to_date("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("purchase_value").alias("revenue"))
    )
    rows = known.unionByName(later, allowMissingColumns=True).unionByName(bought, allowMissingColumns=True)
    user = Window.partitionBy("uid")
    so_far = user.orderBy("hour").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    live, final = F.min("first").over(so_far), F.least(F.min("first").over(user), F.min("late_first").over(user))
    placed = rows.select("event_date", "purchases", "revenue", live.alias("live"), final.alias("final")).filter(F.col("purchases").isNotNull())
    named = placed.select("event_date", "purchases", "revenue", *[F.coalesce(F.col(f"{c}.country_name"), F.lit(UNKNOWN)).alias(f"{c}_country") for c in ("live", "final")])
    return named.groupBy("event_date", "live_country", "final_country").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))


def dimension_changes(parsed: DataFrame, late: DataFrame) -> DataFrame:
    """Users whose dimension row changes when the batches of ``late`` (with ``batch_id``) arrive, in order.

    Each user's earliest init so far is a running minimum over one row per batch;
    a row is listed where its values differ from those before the batch.
    """
    batches = inits(parsed).withColumn("batch_id", F.lit(None).cast("bigint")).unionByName(inits(late), allowMissingColumns=True)
    firsts = batches.groupBy(F.col("user_id").alias("uid"), "batch_id").agg(earliest_init().alias("first"))
    order = Window.partitionBy("uid").orderBy(F.col("batch_id").asc_nulls_first())
    now = firsts.withColumn("new", F.min("first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    steps = now.withColumn("old", F.lag("new").over(order)).filter(F.col("old").isNotNull() & F.col("batch_id").isNotNull())
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in ("country_name", "platform")]
    same = F.col("old.country_name").eqNullSafe(F.col("new.country_name")) & F.col("old.platform").eqNullSafe(F.col("new.platform"))
    return steps.filter(~same).select("batch_id", "uid", *values)
