"""Dead letters: unpack envelopes, count them by reason, and replay originals.

A dead-letter message is an envelope ``{"reason", "original", "failed_at"}``.
``original`` is the failed event as an object for schema and transform
failures, or the undecodable text as a string for decode failures.  Only
object originals can be replayed; the rest are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakshot.functions import exact_json as X
from breakshot.functions import json as J
from breakshot.operators.quality import STAGES, decode_messages

OBJECT, STRING, OTHER, ABSENT = "object", "string", "other", "absent"


def scan_envelopes(dead_letters: DataFrame, value: str = "value", keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Unpack each envelope: reason, stage, failed_at, original_kind, original.

    ``original`` is JSON text with every value as it was sent; a string
    original is given as its content.  A value that is not a JSON object
    gives nulls throughout.
    """
    decoded = decode_messages(dead_letters.select(*keep, value), value)
    p = F.col("payload")
    envelope = J.json_kind(p) == "object"
    reason_value = J.field(p, "reason")
    reason = F.when(envelope & (J.variant_type(reason_value) == "STRING"), F.try_variant_get(reason_value, "$", "string"))
    prefix = F.substring_index(reason, ": ", 1)
    stage = F.when(F.instr(reason, ": ") > 0, F.when(prefix.isin(*STAGES), prefix))
    original = J.field(p, "original")
    kind = J.json_kind(original)
    original_kind = F.when(
        envelope,
        F.when(original.isNull(), F.lit(ABSENT))
        .when(kind == "object", F.lit(OBJECT))
        .when(kind == "string", F.lit(STRING))
        .otherwise(F.lit(OTHER)),
    )
    original_text = F.when(
        envelope,
        F.when(kind == "string", F.try_variant_get(original, "$", "string")).when(
            kind != "null", X.member(F.when(envelope & original.isNotNull() & ~kind.isin("string", "null"), F.col("text")), "original")
        ),
    )
    return decoded.select(
        *keep,
        reason.alias("reason"),
        stage.alias("stage"),
        F.when(envelope, J.as_bigint(J.field(p, "failed_at"))).alias("failed_at"),
        original_kind.alias("original_kind"),
        original_text.alias("original"),
    )


def replay_payloads(scanned: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Object originals, whatever the reason, as JSON text; nothing is deduplicated."""
    return scanned.filter(F.col("original_kind") == OBJECT).select(*keep, F.col("original").alias("payload"))


def replay_counters(scanned: DataFrame) -> DataFrame:
    """``replayed`` (object originals) and ``skipped`` (every other row)."""
    replayed = F.coalesce(F.col("original_kind") == OBJECT, F.lit(False))
    return scanned.agg(
        F.count_if(replayed).alias("replayed"),
        F.count_if(~replayed).alias("skipped"),
    )


def by_reason(scanned: DataFrame) -> DataFrame:
    """Dead letters per (stage, reason); unparsable envelopes form (null, null)."""
    return scanned.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("dead_letters"))
