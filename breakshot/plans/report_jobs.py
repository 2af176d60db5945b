"""Report jobs over a folder of topic tables (``clean_events``, ``raw_events``).

Each function takes a session and the folder holding the tables and returns a
DataFrame.  ``daily_report_job`` and ``overwrite_report_partitions`` write
their reports; ``merge_user_dim`` keeps a stored dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakshot.functions import exact_json as X
from breakshot.functions import json as J
from breakshot.operators import enrich as E
from breakshot.operators import events as V
from breakshot.operators import players as P
from breakshot.operators import quality as Q
from breakshot.operators import reports as R
from breakshot.operators.rules import UNKNOWN
from breakshot.plans.quality_jobs import judged_raw
from breakshot.plans.stores import DimensionStore, VersionedStore, write_report, write_report_partitions
from breakshot.session import configure, fresh_dir, saved
from breakshot.sources.topics import KEY, read_table, spread


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, tables_dir, "clean_events"))


def parsed_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean topic as typed report columns, parsed as it is read."""
    return V.parse_clean(clean_events(spark, tables_dir))


def parse_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean topic as flat typed report columns."""
    return parsed_clean(spark, tables_dir)


def user_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.user_dim(parsed_clean(spark, tables_dir))


def first_half(parsed: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows in the first half of each topic partition (2 x offset below its row count)."""
    sizes = clean.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("_rows"))
    with_size = parsed.join(F.broadcast(sizes), "kafka_partition")
    return with_size.filter(2 * F.col("kafka_offset") < F.col("_rows")).drop("_rows")


def second_half(parsed: DataFrame, clean: DataFrame) -> DataFrame:
    sizes = clean.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("_rows"))
    with_size = parsed.join(F.broadcast(sizes), "kafka_partition")
    return with_size.filter(2 * F.col("kafka_offset") >= F.col("_rows")).drop("_rows")


def merge_user_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a dimension from the first half of the topic, then upsert the second half's inits."""
    clean = clean_events(spark, tables_dir)
    parsed = parsed_clean(spark, tables_dir)
    store = DimensionStore(fresh_dir(spark, "user-dim"))
    store.merge(E.user_dim_with_time(first_half(parsed, clean)), 0)
    store.merge(E.user_dim_with_time(second_half(parsed, clean)), 1)
    return store.read(spark).select("uid", "country_name", "platform")


def match_player_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.match_player_slots(parsed_clean(spark, tables_dir))


def enrich_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_purchases(parsed_clean(spark, tables_dir))


def enrich_match_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_match_players(parsed_clean(spark, tables_dir))


def minute_purchase_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.purchase_metrics(E.purchases(parsed_clean(spark, tables_dir)), R.MINUTE)


def hourly_purchase_metrics(spark: SparkSession, tables_dir: str, length: str = R.HOUR) -> DataFrame:
    return R.purchase_metrics(E.purchases(parsed_clean(spark, tables_dir)), length)


def minute_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_clean(spark, tables_dir)
    return R.revenue_by_country_joined(parsed, E.user_dim(parsed), R.MINUTE)


def minute_matches_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_clean(spark, tables_dir)
    return R.matches_by_country_joined(parsed, E.user_dim(parsed), R.MINUTE)


def minute_match_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.match_volume(parsed_clean(spark, tables_dir), R.MINUTE)


def approx_minute_distinct_purchasers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_purchasers(E.purchases(parsed_clean(spark, tables_dir)), R.MINUTE)


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_daily_distinct_users(parsed_clean(spark, tables_dir))


def conflicting_inits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.conflicting_inits(parsed_clean(spark, tables_dir))


def purchasers_without_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_clean(spark, tables_dir)
    return R.purchasers_without_init(parsed, E.user_dim(parsed))


def dedupe_events(clean: DataFrame) -> DataFrame:
    """One row per distinct event (equal as JSON): its earliest copy and the copy count.

    Events are grouped by a SHA-256 digest of their canonical JSON, so the
    shuffle carries 32 bytes per message instead of the message.
    """
    decoded = Q.decode_messages(clean.select(*KEY, "broker_ts", "value"))
    canonical = F.coalesce(
        V.canonical_json(F.col("payload")), F.concat(F.lit("\u0000undecoded:"), F.col("text"))
    )
    keyed = decoded.select(*KEY, "broker_ts", F.unhex(F.sha2(canonical, 256)).alias("digest"))
    groups = keyed.groupBy("digest").agg(
        F.min(F.struct("broker_ts", *KEY)).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return groups.select("first.kafka_partition", "first.kafka_offset", "copies")


def dedupe_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_events(clean_events(spark, tables_dir))


def encode_clean_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events parsed into the typed event shape and written back as JSON."""
    typed = V.typed_events(clean_events(spark, tables_dir))
    return typed.select(*KEY, V.encode(typed).alias("value"))


def daily_report(parsed: DataFrame) -> DataFrame:
    return R.daily_distinct_users(parsed)


def daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily report once, write it (replacing any earlier one), return what was written."""
    path = write_report(daily_report(parsed_clean(spark, tables_dir)), fresh_dir(spark, "daily-report"))
    return spark.read.parquet(path)


def report_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first rows of the written daily report, values shown in full."""
    written = daily_report_job(spark, tables_dir)
    written.show(rows, truncate=False)
    return written.limit(rows)


def overwrite_report_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store revenue by country per date; after new data, rewrite only the dates it touched."""
    clean = clean_events(spark, tables_dir)
    parsed = parsed_clean(spark, tables_dir)
    early = first_half(parsed, clean)
    path = fresh_dir(spark, "revenue-by-country")

    def by_date(rows: DataFrame) -> DataFrame:
        report = R.revenue_by_country_joined(rows, E.user_dim(rows), R.MINUTE)
        return report.withColumn("event_date", F.to_date("window_start"))

    write_report_partitions(by_date(early), path, "event_date")
    # Dates to rewrite: those of the new messages, and those of purchases by
    # users whose dimension row the new inits changed.
    new_dates = second_half(parsed, clean).filter(F.col("ts").isNotNull()).select(F.to_date("ts").alias("event_date"))
    before, after = E.user_dim(early), E.user_dim(parsed)
    changed = after.join(before, (after.uid == before.uid) & after.country_name.eqNullSafe(before.country_name), "left_anti")
    moved = (
        E.purchases(parsed)
        .filter(F.col("ts").isNotNull())
        .join(changed.select(F.col("uid").alias("user_id")), "user_id", "left_semi")
        .select(F.to_date("ts").alias("event_date"))
    )
    touched = new_dates.unionByName(moved).distinct()
    write_report_partitions(by_date(parsed).join(touched, "event_date", "left_semi"), path, "event_date")
    stored = spark.read.parquet(path)
    return stored.select("event_date", "window_start", "window_end", "country_name", "revenue")


# -- end to end from the raw topic -----------------------------------------


def parsed_from_verdicts(judged: DataFrame) -> DataFrame:
    """Report columns of the clean events among verdicts.

    Equal to parsing each ``ok`` row's ``clean_value`` as a clean message.
    """
    report = judged.filter(F.col("status") == Q.OK).select(*KEY, V.report_columns_of(F.col("event")).alias("report"))
    flat = J.pin(report, ["report"]).select(*KEY, "report.*")
    ordered = [c for c in flat.columns if c != "time"]
    at = ordered.index("event_type") + 1
    return flat.select(*ordered[:at], "time", J.epoch_millis_to_ts(F.col("time")).alias("ts"), *ordered[at:])


def daily_distinct_users_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge raw messages and report daily distinct users over the clean ones."""
    return daily_report(parsed_from_verdicts(judged_raw(spark, tables_dir)))


def minute_reports_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge raw messages, build the dimension from clean inits, report revenue by country.

    Purchases and dimension both come from the verdicts, so this run's report
    columns are saved once instead of judging the topic twice.
    """
    parsed = saved(parsed_from_verdicts(judged_raw(spark, tables_dir)), "parsed")
    return R.revenue_by_country_joined(parsed, E.user_dim(parsed), R.MINUTE)


def stored_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the daily report store, empty before its first write, then after writing it."""
    from breakshot.sources.topics import read_store_or_empty
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("event_date", T.DateType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("platform", T.StringType()),
            T.StructField("distinct_users", T.LongType()),
        ]
    )
    path = fresh_dir(spark, "daily-report-store")
    before = read_store_or_empty(spark, path, schema)
    assert before.isEmpty(), "a fresh store must read as empty"
    write_report(daily_report(parsed_clean(spark, tables_dir)), path)
    return read_store_or_empty(spark, path, schema)


def clean_with_late_inits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean topic and the inits that reached it late, parsed, with their time of arrival."""
    keep = ("kafka_partition", "kafka_offset", "broker_ts")
    late = read_table(spark, tables_dir, "late_inits").select(*keep, "value")
    return V.parse_clean(clean_events(spark, tables_dir).select(*keep, "value").unionByName(late), keep=keep)


def player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, wins and latest state of every player."""
    return P.player_profiles(P.match_events(clean_events(spark, tables_dir)))


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each day's newcomers came back on each later day."""
    return P.retention(clean_with_late_inits(spark, tables_dir))


def watermark_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long a watermark must wait for 90%, 99%, 99.9% and all events of each type."""
    return P.arrival_delays(clean_with_late_inits(spark, tables_dir))


def arrivals(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean topic and the inits that reached it late, parsed, with their time of arrival."""
    late = spread(read_table(spark, tables_dir, "late_inits"))
    return V.parse_clean(clean_events(spark, tables_dir), keep=(*KEY, "broker_ts")), V.parse_clean(late, keep=(*KEY, "broker_ts", "batch_id"))


def restated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue that live reports booked under another country than all inits together give."""
    return E.as_of_countries(*arrivals(spark, tables_dir)).filter("live_country != final_country")


def user_dim_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose country or platform changes as late inits arrive, per micro-batch."""
    return E.dimension_changes(*arrivals(spark, tables_dir))


def renamed_countries(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """``clean`` messages with the country names that ``lookup(country_id, country_name)`` gives now, and whether each ``changed``.

    Only inits whose country is a text get a name, ``UNKNOWN`` if the lookup lacks
    their id.  Messages that need no change keep their text; in the others all
    other values stay as they are.
    """
    decoded = Q.decode_messages(clean)
    payload = F.col("payload")
    is_init = (J.json_kind(payload) == "object") & (J.as_text(J.field(payload, "event-type")) == E.INIT)
    country, named = J.field(payload, "country"), J.field(payload, "country_name")
    text_of = [F.when(is_init & (J.variant_type(v) == "STRING"), F.try_variant_get(v, "$", "string")) for v in (country, named)]
    rows = decoded.select(*clean.columns, text_of[0].alias("_id"), text_of[1].alias("_old"))
    names = lookup.select(F.col("country_id").alias("_key"), F.col("country_name").alias("_name"))
    # Most messages have no country id; keys that no lookup holds keep them from meeting in one task.
    spread_key = F.coalesce("_id", F.concat(F.lit("\0"), F.xxhash64("value").cast("string")))
    found = rows.withColumn("_key", spread_key).join(names, "_key", "left").withColumn("_new", F.when(F.col("_id").isNotNull(), F.coalesce("_name", F.lit(UNKNOWN))))
    changed = F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))
    marked = found.withColumn("changed", changed)
    new = X.with_member(F.when(F.col("changed"), F.col("value")), "country_name", F.col("_new"))
    others = [c for c in clean.columns if c != "value"]
    return marked.select(*others, F.coalesce(new, F.col("value")).alias("value"), "changed")


def backfill_country_names(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the clean topic's history up to date with the country lookup.

    The history becomes a new version of the store, and the user dimension and the
    daily report are rebuilt from it as versions of their own.  Readers keep the
    old versions until the new ones are complete.
    """
    root = store or fresh_dir(spark, "clean-history")
    history = clean_events(spark, tables_dir).unionByName(read_table(spark, tables_dir, "late_inits").drop("batch_id"))
    clean = VersionedStore(f"{root}/clean")
    clean.write(renamed_countries(history, read_table(spark, tables_dir, "country_lookup")))
    stored = clean.read(spark)
    parsed = V.parse_clean(stored)
    VersionedStore(f"{root}/user_dim").write(E.user_dim(parsed))
    VersionedStore(f"{root}/daily_distinct_users").write(R.daily_distinct_users(parsed))
    return stored.select(*KEY, "value", "changed")
