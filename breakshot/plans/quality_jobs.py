"""Quality jobs over a folder of topic tables (``raw_events``, ``country_lookup``).

Each function takes a session and the folder holding the tables and returns a
DataFrame.  ``dq_batch_job`` and ``strict_publish`` are jobs that write; the
rest are lazy views of the verdicts of the quality service for inspection.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakshot.functions import json as J
from breakshot.functions.checks import sorted_messages, with_violations
from breakshot.functions.contracts import EVENT_TYPES, GAME_CONTRACTS, POSTMATCH_BLOCKS
from breakshot.operators import quality as Q
from breakshot.operators.rules import Lookup, Rule, game_rules, map_id_to_name, python_transform, reverse_text, uppercase
from breakshot.session import configure, fresh_dir, saved
from breakshot.sources.topics import KEY, BrokerTopic, publish, read_table, spread, write_messages

CLEAN_TOPIC, DEAD_LETTER_TOPIC = "events.clean", "events.dlq"
log = logging.getLogger(__name__)


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, tables_dir, "raw_events"))


def country_lookup(spark: SparkSession, tables_dir: str) -> Lookup:
    """The country lookup, inlined as a map when small (it holds 40 rows)."""
    return Lookup.from_table(read_table(spark, tables_dir, "country_lookup"), "country_id", "country_name")


def judged_raw(spark: SparkSession, tables_dir: str, rules: Mapping[str, Sequence[Rule]] | None = None, normalise: bool = True) -> DataFrame:
    raw = raw_events(spark, tables_dir)
    lookup = country_lookup(spark, tables_dir) if normalise or rules is not None else None
    return Q.judge(raw, lookup, rules, normalise=normalise)


def decoded_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic, decoded only."""
    return Q.decode_messages(raw_events(spark, tables_dir), with_kind=True)


def checked_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded JSON objects with their contract and violations; no rule runs."""
    return with_violations(Q.decode_messages(raw_events(spark, tables_dir)), "payload", GAME_CONTRACTS).filter(F.col("kind") == "object")


# -- decoding and validation -------------------------------------------------


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw message: decoded or not, its text, and its JSON type."""
    return decoded_raw(spark, tables_dir).select(*KEY, "decoded", "text", "kind")


def validate_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract picked for each decoded object; null when its type is unknown."""
    return checked_raw(spark, tables_dir).select(*KEY, "contract")


def violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per violation of a dispatched event: key, field, rule, message."""
    dispatched = checked_raw(spark, tables_dir).filter(F.col("contract").isNotNull())
    return dispatched.select(*KEY, F.inline("violations"))


def _by_rule(spark: SparkSession, tables_dir: str, *rules: str) -> DataFrame:
    return violations(spark, tables_dir).filter(F.col("rule").isin(*rules)).select(*KEY, "field")


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required keys absent from dispatched events (dotted paths)."""
    return _by_rule(spark, tables_dir, "required")


def validate_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present keys whose JSON type breaks the contract, without coercion."""
    return _by_rule(spark, tables_dir, "type")


def validate_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers below their contract minimum."""
    return _by_rule(spark, tables_dir, "minimum")


def validate_string_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings whose length in code points is outside the contract bounds."""
    return _by_rule(spark, tables_dir, "minLength", "maxLength")


def validate_closed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the contract does not declare, top level or in a post-match block."""
    return _by_rule(spark, tables_dir, "additionalProperties")


def validate_nested_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken post-match blocks of match events: missing A, non-objects, bad children."""
    matches = checked_raw(spark, tables_dir).filter(F.col("contract") == "match")

    def touches(block: str):
        return lambda v: (v["field"] == block) | v["field"].startswith(block + ".")

    broken = F.array(*[F.when(F.exists("violations", touches(b)), F.lit(b)) for b in POSTMATCH_BLOCKS])
    return matches.select(*KEY, F.explode(F.array_compact(broken)).alias("block"))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded object: number of violations and all messages, sorted."""
    return checked_raw(spark, tables_dir).select(
        *KEY,
        F.size("violations").cast("int").alias("n_violations"),
        sorted_messages(F.col("violations")).alias("reason"),
    )


def validate_enum(spark: SparkSession, tables_dir: str, allowed: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Event types present but outside ``allowed`` (exact text), as compact JSON."""
    objects = decoded_raw(spark, tables_dir).filter(F.col("kind") == "object")
    value = J.field(F.col("payload"), "event-type")
    listed = F.coalesce(declared_type(F.col("payload")).isin(*allowed), F.lit(False))
    return objects.filter(value.isNotNull() & ~listed).select(*KEY, J.render(value).alias("value"))


def declared_type(payload: Column) -> Column:
    """The event type that a JSON object names as text; else null."""
    value = J.field(payload, "event-type")
    return F.when((J.json_kind(payload) == "object") & (J.variant_type(value) == "STRING"), F.try_variant_get(value, "$", "string"))


# -- verdicts, routing and counters ------------------------------------------


@dataclass(frozen=True)
class QualityRun:
    """Where one run of the quality job wrote its outputs, and its counts."""

    verdicts: str
    clean: str
    dead_letters: str
    counts: dict


def run_quality_job(
    raw: DataFrame,
    lookup: Lookup | Mapping[str, str],
    out_dir: str,
    clock_ms: int | None = None,
    rules: Mapping[str, Sequence[Rule]] | None = None,
) -> QualityRun:
    """Judge raw messages once and publish both sides.

    The verdicts are written once (one pass over the input, lineage cut);
    clean events and dead-letter envelopes are then published from them, so
    every input row lands on exactly one side.  ``clock_ms`` stamps every dead
    letter of the run (default: now).
    """
    clock = clock_ms if clock_ms is not None else int(time.time() * 1000)
    judged = Q.judge(raw, lookup, rules)
    verdict_path = f"{out_dir}/verdicts"
    # Not partitioned by status: that would sort each task's messages, texts included, in memory.
    judged.select(*KEY, "broker_ts", "status", "stage", "reason", "clean_value", "text").write.mode("overwrite").parquet(verdict_path)
    spark = raw.sparkSession
    stored = spark.read.parquet(verdict_path)
    clean = stored.filter(F.col("status") == Q.OK).select(*KEY, "broker_ts", F.col("clean_value").alias("value"))
    write_messages(clean, f"{out_dir}/clean", "overwrite")
    dead = Q.dead_letter_envelopes(stored, F.lit(clock), keep=(*KEY, "broker_ts"))
    write_messages(Q.envelope_json(dead, keep=(*KEY, "broker_ts")), f"{out_dir}/dead_letters", "overwrite")
    counts = Q.counters(stored).first().asDict()
    log.info("quality run: %s", counts)
    return QualityRun(verdict_path, f"{out_dir}/clean", f"{out_dir}/dead_letters", counts)


def dq_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quality job, publishing clean events and dead letters; return verdicts."""
    raw = raw_events(spark, tables_dir)
    run = run_quality_job(raw, country_lookup(spark, tables_dir), fresh_dir(spark, "quality"))
    stored = spark.read.parquet(run.verdicts)
    return stored.select(*KEY, "status", "stage", "reason", "clean_value")


def all_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic with the stretch from the faulty client build."""
    configure(spark)
    return spread(read_table(spark, tables_dir, "raw_events").unionByName(read_table(spark, tables_dir, "raw_edge_events")))


def topic_records(spark: SparkSession, run: QualityRun) -> DataFrame:
    """What a quality run published: one record of the clean or the dead-letter topic per message."""
    sides = [
        spark.read.parquet(folder).select(*KEY, F.lit(topic).alias("topic"), F.col("value").cast("binary").alias("value"))
        for folder, topic in ((run.clean, CLEAN_TOPIC), (run.dead_letters, DEAD_LETTER_TOPIC))
    ]
    return sides[0].unionByName(sides[1])


def publish_verdicts(spark: SparkSession, tables_dir: str, sinks: Mapping[str, str | BrokerTopic] | None = None) -> DataFrame:
    """Judge the raw topic and publish every verdict in the form that other consumers read.

    Returns the records.  They are first written to the run's own folders; ``sinks``
    names further folders or broker topics by ``events.clean`` and ``events.dlq``.
    """
    run = run_quality_job(all_raw_events(spark, tables_dir), country_lookup(spark, tables_dir), fresh_dir(spark, "verdicts"))
    records = topic_records(spark, run)
    for topic, sink in (sinks or {}).items():
        publish(records.filter(F.col("topic") == topic).drop("topic"), sink)
    return records


def normalise_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events after their type's rules, as JSON."""
    judged = judged_raw(spark, tables_dir)
    return judged.filter(F.col("status") == Q.OK).select(*KEY, F.col("clean_value").alias("event"))


def dq_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter envelope fields for every failed message."""
    dead = Q.dead_letter_envelopes(judged_raw(spark, tables_dir))
    return dead.select(*KEY, "stage", "reason", "original", "failed_at")


def dq_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.counters(judged_raw(spark, tables_dir))


def dq_progress_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counters; the log reads the outcomes twice, so they are saved instead of judging twice."""
    outcomes = judged_raw(spark, tables_dir).select(*KEY, "broker_ts", "status")
    return Q.progress_log(saved(outcomes, "outcomes"))


def dq_outcomes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per (declared event type, failing stage)."""
    judged = judged_raw(spark, tables_dir)
    return judged.groupBy(declared_type(F.col("payload")).alias("event_type"), "stage").agg(F.count(F.lit(1)).alias("messages"))


def dq_outcomes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed, clean and dead-lettered messages per UTC hour of arrival."""
    judged = judged_raw(spark, tables_dir)
    return judged.groupBy(F.date_trunc("hour", "broker_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == Q.OK).alias("clean"),
        F.count_if(F.col("status") == Q.DEAD_LETTER).alias("dead_letter"),
    )


def strict_messages(raw: DataFrame) -> DataFrame:
    """Messages to publish, or a failure naming the first invalid one met.

    Evaluating the frame raises an error carrying the reason of a row that
    fails decoding or its contract; writing it through a file sink therefore
    commits nothing when any row fails.
    """
    judged = Q.judge(raw, normalise=False)
    value = F.when(F.col("status") == Q.OK, F.col("text")).otherwise(
        F.raise_error(F.concat(F.lit("strict publish stopped at an invalid event: "), F.col("reason")))
    )
    return judged.select(*KEY, value.alias("value"))


def strict_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate-before-publish over the raw topic; fails on the first invalid event."""
    return strict_messages(raw_events(spark, tables_dir))


def publish_strict(raw: DataFrame, folder: str) -> None:
    """Publish all messages to ``folder`` only if every one is valid."""
    write_messages(strict_messages(raw), folder, "append")


# -- rules ------------------------------------------------------------------


def _ok_of_type(judged: DataFrame, event_type: str) -> DataFrame:
    return judged.filter((F.col("status") == Q.OK) & (F.col("contract") == event_type))


def _text(event_field) -> F.Column:
    return J.as_text(event_field)


def rule_uppercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = judged_raw(spark, tables_dir, rules={"init": [Rule(uppercase, "platform")]})
    return _ok_of_type(judged, "init").select(*KEY, _text(F.col("event.platform")).alias("platform"))


def rule_country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = country_lookup(spark, tables_dir)
    rules = {"init": [Rule(map_id_to_name, "country", {"lookup": lookup, "target": "country_name"})]}
    judged = judged_raw(spark, tables_dir, rules=rules)
    return _ok_of_type(judged, "init").select(
        *KEY, _text(F.col("event.country")).alias("country"), _text(F.col("event.country_name")).alias("country_name")
    )


def rule_nested_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = {"match": [Rule(uppercase, f"{b}.platform") for b in POSTMATCH_BLOCKS]}
    judged = judged_raw(spark, tables_dir, rules=rules)
    event = F.col("event")
    return _ok_of_type(judged, "match").select(
        *KEY,
        _text(event[POSTMATCH_BLOCKS[0]]["platform"]).alias("a_platform"),
        _text(event[POSTMATCH_BLOCKS[1]]["platform"]).alias("b_platform"),
    )


def rule_target_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = {"match": [Rule(uppercase, "user-a-postmatch-info.platform", {"target": "platform_upper"})]}
    judged = judged_raw(spark, tables_dir, rules=rules)
    return _ok_of_type(judged, "match").select(*KEY, F.to_json(F.col("event")["user-a-postmatch-info"]).alias("block"))


def rule_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = country_lookup(spark, tables_dir)
    rules = {"init": [Rule(map_id_to_name, "country", {"lookup": lookup}), Rule(uppercase, "country")]}
    judged = judged_raw(spark, tables_dir, rules=rules)
    return _ok_of_type(judged, "init").select(*KEY, _text(F.col("event.country")).alias("country"))


def rule_custom_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = {"in-app-purchase": [Rule(reverse_text, "user-id")]}
    judged = judged_raw(spark, tables_dir, rules=rules)
    return _ok_of_type(judged, "in-app-purchase").select(*KEY, _text(F.col("event")["user-id"]).alias("user_id"))


def ascii_text_only(value):
    """A user transform that accepts only all-ASCII strings and fails otherwise."""
    if not isinstance(value, str):
        raise TypeError(f"expected text, got {type(value).__name__}")
    if not value.isascii():
        raise ValueError(f"non-ASCII text {value!r}")
    return value


def rule_failure_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rules plus a failing-prone Python transform on init and purchase user ids."""
    lookup = country_lookup(spark, tables_dir)
    rules = game_rules(lookup)
    strict_id = Rule(python_transform(ascii_text_only), "user-id")
    rules = {t: [*rs, strict_id] if t in ("init", "in-app-purchase") else list(rs) for t, rs in rules.items()}
    judged = judged_raw(spark, tables_dir, rules=rules)
    return judged.select(*KEY, "stage", F.when(F.col("status") != Q.OK, F.col("text")).alias("original"))


def failures_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per (event type, key path, rule) over the raw topic: what breaks most."""
    found = checked_raw(spark, tables_dir).filter(F.col("contract").isNotNull()).select("contract", F.inline("violations"))
    return found.groupBy("contract", "field", "rule").agg(F.count(F.lit(1)).alias("violations"))
