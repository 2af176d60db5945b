"""Reports over parsed clean events: daily users, per-window purchases and matches.

All reports are exact unless named ``approx_*``.  Windows are tumbling,
``[start, end)``, aligned to UTC; windows without events give no row, and a
late event counts in the window of its own time.  Distinct counts use Spark's
two-phase distinct aggregation, which removes repeated (group, user) pairs
map-side, so a hot user costs one row per group and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.operators.enrich import INIT, attach_country, match_player_slots, matches, purchases
from breakshot.operators.rules import UNKNOWN

MINUTE = "1 minute"
HOUR = "1 hour"
DAY = "1 day"

# Relative standard deviation asked of approximate distinct counts.
APPROX_RSD = 0.01
# log2 of the number of HLL sketch buckets kept per group (about 0.8% error).
SKETCH_LG_K = 14


def tumbling(ts: Column, length: str = MINUTE) -> list[Column]:
    """``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    w = F.window(ts, length)
    return [w["start"].alias("window_start"), w["end"].alias("window_end")]


def daily_inits(parsed: DataFrame) -> DataFrame:
    """Inits with an integer time, with their UTC ``event_date``."""
    return parsed.filter((F.col("event_type") == INIT) & F.col("time").isNotNull()).withColumn(
        "event_date", F.to_date(F.col("ts"))
    )


def daily_distinct_users(parsed: DataFrame) -> DataFrame:
    """Exact distinct user ids per (UTC date, country name, platform) among inits."""
    return (
        daily_inits(parsed)
        .groupBy("event_date", "country_name", "platform")
        .agg(F.count_distinct("user_id").alias("distinct_users"))
    )


def approx_daily_distinct_users(parsed: DataFrame) -> DataFrame:
    """Approximate daily distinct users, from mergeable HLL sketches per group.

    ``daily_user_sketches`` gives the sketches themselves; they can be stored
    and unioned across batches or days with ``hll_union_agg``.
    """
    sketches = daily_user_sketches(parsed)
    return sketches.select(
        "event_date",
        "country_name",
        "platform",
        F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("approx_users"),
    )


def daily_user_sketches(parsed: DataFrame) -> DataFrame:
    """An HLL sketch of user ids per (date, country name, platform)."""
    return (
        daily_inits(parsed)
        .groupBy("event_date", "country_name", "platform")
        .agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users"))
    )


def timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ts").isNotNull())


def purchase_metrics(purchase_rows: DataFrame, length: str = MINUTE) -> DataFrame:
    """Purchases, revenue and exact distinct purchasers per window.

    ``purchase_rows`` has ``ts``, ``purchase_value`` and ``user_id``.
    """
    return (
        timed(purchase_rows)
        .groupBy(*tumbling(F.col("ts"), length))
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum("purchase_value").alias("revenue"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
    )


def approx_purchasers(purchase_rows: DataFrame, length: str = MINUTE) -> DataFrame:
    """Approximate distinct purchasers per window (mergeable HLL++ state)."""
    return (
        timed(purchase_rows)
        .groupBy(*tumbling(F.col("ts"), length))
        .agg(F.approx_count_distinct("user_id", APPROX_RSD).alias("approx_users"))
    )


def revenue_by_country(enriched: DataFrame, length: str = MINUTE) -> DataFrame:
    """Revenue per window and country, from purchases that carry ``country_name``."""
    return (
        timed(enriched)
        .groupBy(*tumbling(F.col("ts"), length), "country_name")
        .agg(F.sum("purchase_value").alias("revenue"))
    )


def matches_by_country(enriched_slots: DataFrame, length: str = MINUTE) -> DataFrame:
    """Player slots per window and country, from slots that carry ``country_name``."""
    return (
        timed(enriched_slots)
        .groupBy(*tumbling(F.col("ts"), length), "country_name")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def revenue_by_country_joined(parsed: DataFrame, dim: DataFrame, length: str = MINUTE) -> DataFrame:
    """Revenue per window and buyer country, joining the dimension once per (window, user).

    Purchases are summed per window and user before the join, so the join
    sees at most one row per user and window, however hot the user.
    """
    per_user = (
        timed(purchases(parsed))
        .groupBy(*tumbling(F.col("ts"), length), "user_id")
        .agg(F.sum("purchase_value").alias("revenue"))
    )
    with_country = attach_country(per_user, dim, "user_id")
    return with_country.groupBy("window_start", "window_end", "country_name").agg(F.sum("revenue").alias("revenue"))


def matches_by_country_joined(parsed: DataFrame, dim: DataFrame, length: str = MINUTE) -> DataFrame:
    """Player slots per window and player country, counted per (window, user) before the join."""
    per_user = (
        timed(match_player_slots(parsed))
        .groupBy(*tumbling(F.col("ts"), length), "uid")
        .agg(F.count(F.lit(1)).alias("slots"))
    )
    with_country = attach_country(per_user, dim, "uid")
    return with_country.groupBy("window_start", "window_end", "country_name").agg(F.sum("slots").alias("matches"))


def match_volume(parsed: DataFrame, length: str = MINUTE) -> DataFrame:
    """Match messages per window, each match once whoever played."""
    return timed(matches(parsed)).groupBy(*tumbling(F.col("ts"), length)).agg(F.count(F.lit(1)).alias("matches"))


def conflicting_inits(parsed: DataFrame) -> DataFrame:
    """Users whose inits hold more than one (country name, platform) pair."""
    from breakshot.operators.enrich import earliest_init, inits

    per_user = (
        inits(parsed)
        .groupBy(F.col("user_id").alias("uid"))
        .agg(
            F.count(F.lit(1)).alias("inits"),
            F.count_distinct(F.struct("country_name", "platform")).alias("pairs"),
            earliest_init().alias("first"),
        )
    )
    return per_user.filter(F.col("pairs") > 1).select(
        "uid", "inits", "pairs", "first.country_name", "first.platform"
    )


def purchasers_without_init(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Buyers absent from the dimension, with purchase count and spend.

    Purchases are totalled per buyer first, then anti-joined to the
    dimension's user ids.
    """
    per_user = (
        purchases(parsed)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("purchase_value").alias("revenue"))
    )
    return per_user.join(dim.select(F.col("uid").alias("user_id")), "user_id", "left_anti")


def unknown_bucket(country: Column) -> Column:
    return F.coalesce(country, F.lit(UNKNOWN))
