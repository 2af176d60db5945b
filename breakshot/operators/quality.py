"""Quality verdicts: decode, validate, normalise, and route every raw message.

``judge`` is the core of the quality service.  It adds to a frame of raw
messages the decoded text and payload, the picked contract, every contract
violation, the normalised document, and a verdict: ``status`` (``ok`` or
``dead_letter``), ``stage`` (the first failing step: ``decode``, ``schema``
or ``transform``) and ``reason``.  It is a narrow plan with no shuffle, so it
serves a table and a stream micro-batch alike.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from breakshot.functions import exact_json as X
from breakshot.functions import json as J
from breakshot.functions.checks import sorted_messages, with_violations
from breakshot.functions.contracts import GAME_CONTRACTS, Contract, DocumentShape, document_shape
from breakshot.operators.rules import Layout, Lookup, Rule, apply_rules, game_rules, text_variant

OK = "ok"
DEAD_LETTER = "dead_letter"
STAGES = ("decode", "schema", "transform")


def decode_messages(raw: DataFrame, value: str = "value", with_kind: bool = False) -> DataFrame:
    """Add ``text``, ``decoded`` and ``payload`` (a variant) to raw messages.

    With ``with_kind`` also the payload's JSON type as ``kind``.
    """
    text, decoded, payload = J.decode(F.col(value))
    staged = J.pin(raw.withColumns({"text": text, "decoded": decoded, "payload": payload}), ["text", "decoded", "payload"])
    if with_kind:
        staged = staged.withColumn("kind", J.json_kind(F.col("payload")))
    return staged


def _fractional_keys(contracts: Sequence[Contract]) -> set[str]:
    """Dotted keys whose valid values may be fractional numbers (``number`` or untyped)."""
    out: set[str] = set()

    def visit(specs, prefix):
        for spec in specs:
            if not spec.types or "number" in spec.types:
                out.add(prefix + spec.name)
            if spec.properties is not None:
                visit(spec.properties, f"{prefix}{spec.name}.")

    for contract in contracts:
        visit(contract.fields, "")
    return out


def flat_document(
    df: DataFrame, payload: str, shape: DocumentShape, guard: Column, fractional: set[str] | None = None
) -> tuple[DataFrame, Layout]:
    """Add the declared keys of the payload as flat variant columns.

    Absent keys are null; a nested object gets a presence flag, false when it
    is absent or not an object.  Fractional numbers (in keys listed in
    ``fractional``; all keys when it is None) are held as doubles so they
    print with their fraction.  Rows where ``guard`` is false get nulls.
    """
    record = J.as_record(F.col(payload), [*shape.leaves, *[name for name, _ in shape.objects]])
    staged = df.withColumn("_record", F.when(guard, record))
    r = F.col("_record")

    def number_form(value: Column, key: str) -> Column:
        return J.canonical_number(value) if fractional is None or key in fractional else value

    layout = Layout()
    cols: dict[str, Column] = {}
    for name in shape.leaves:
        cols[layout.add_leaf(name)] = number_form(r[name], name)
    for name, children in shape.objects:
        block = J.as_record(r[name], list(children))
        cols[layout.add_object(name)] = F.when(r.isNotNull(), block.isNotNull())
        for child in children:
            cols[layout.add_leaf(name, child)] = number_form(block[child], f"{name}.{child}")
    return staged.withColumns(cols).drop("_record"), layout


def _spliced(text: Column, members: Column) -> Column:
    """A JSON object with ``members``, each led by a comma, added at its end."""
    empty = text == "{}"
    return F.when(members == "", text).otherwise(
        F.concat(F.substring(text, F.lit(1), F.length(text) - 1), F.when(empty, F.substring(members, F.lit(2), F.length(members))).otherwise(members), F.lit("}"))
    )


def judge(
    raw: DataFrame,
    lookup: Lookup | Mapping[str, str] | None = None,
    rules_by_type: Mapping[str, Sequence[Rule]] | None = None,
    contracts: Sequence[Contract] = GAME_CONTRACTS,
    value: str = "value",
    normalise: bool = True,
    text_keys: Sequence[str] = ("user-id",),
) -> DataFrame:
    """Judge each raw message; keeps the input columns and adds the verdict.

    Added columns: ``text``, ``decoded``, ``payload``, ``kind``, ``contract``,
    ``violations``, ``event`` (the normalised document of a valid event, a
    struct of variants), ``transform_error``, ``stage``, ``status``, ``reason``
    and ``clean_value`` (the normalised event as JSON text, ``ok`` rows only).

    ``rules_by_type`` defaults to the game rules over ``lookup``; with
    ``normalise=False`` no rule runs.  ``text_keys`` are written as JSON
    strings in the clean output.
    """
    contracts = tuple(contracts)
    if rules_by_type is None:
        rules_by_type = game_rules(lookup if lookup is not None else {}) if normalise else {}
    decoded = decode_messages(raw, value)
    checked = with_violations(decoded, "payload", contracts)
    checked = checked.withColumn("_valid", F.coalesce(F.col("decoded") & (F.size(F.col("violations")) == 0), F.lit(False)))
    shape = document_shape(contracts)
    flat, layout = flat_document(checked, "payload", shape, F.col("_valid"), _fractional_keys(contracts))
    ruled = apply_rules(flat, rules_by_type, layout, guard=F.col("_valid"))
    text_overrides = {
        k: F.when(F.col(layout.leaves[k,]).isNotNull(), text_variant(J.as_text(F.col(layout.leaves[k,]))))
        for k in text_keys
        if (k,) in layout.leaves
    }
    # Numbers that may have a fraction go into the clean text as they were written, unless a rule writes their key.
    ruled_keys = {k for rules in rules_by_type.values() for r in rules for k in (r.path, r.params.get("target"))}
    numbers = sorted(k for k in _fractional_keys(contracts) if (k,) in layout.leaves and k not in ruled_keys)
    as_written = [
        F.when(leaf.isNotNull(), F.concat(F.lit(f",{json.dumps(k)}:"), F.coalesce(F.when(J.json_kind(leaf) == "number", X.written_number(F.col("text"), k)), F.to_json(leaf))))
        for k, leaf in ((k, F.col(layout.leaves[k,])) for k in numbers)
    ]
    assembled = ruled.withColumns(
        {
            "event": F.when(F.col("_valid"), layout.struct()),
            "_clean": F.when(F.col("_valid"), layout.struct(text_overrides, set(numbers))),
            "_numbers": F.when(F.col("_valid"), F.concat_ws("", *as_written)),
        }
    ).drop(*layout.columns())
    pinned = assembled
    stage = (
        F.when(~F.col("decoded"), F.lit("decode"))
        .when(F.size(F.col("violations")) > 0, F.lit("schema"))
        .when(F.col("transform_error").isNotNull(), F.lit("transform"))
    )
    decode_reason = (
        F.when(F.col(value).isNull(), F.lit("message has no value"))
        .when(~F.is_valid_utf8(F.col(value).cast("string")), F.lit("payload is not valid UTF-8"))
        .otherwise(F.lit("payload is not exactly one JSON text"))
    )
    stage_col = F.col("stage")
    detail = (
        F.when(stage_col == "decode", decode_reason)
        .when(stage_col == "schema", sorted_messages(F.col("violations")))
        .otherwise(F.col("transform_error"))
    )
    judged = pinned.withColumns(
        {
            "stage": stage,
            "status": F.when(stage.isNull(), F.lit(OK)).otherwise(F.lit(DEAD_LETTER)),
            "clean_value": F.when(stage.isNull(), _spliced(F.to_json(F.col("_clean")), F.col("_numbers"))),
        }
    )
    judged = judged.drop("_clean", "_numbers", "_valid")
    # Sorting the messages uses lambda functions, which run interpreted: keep
    # them in a projection of their own, after the compiled checks.
    with_reason = judged.withColumn("reason", F.when(F.col("stage").isNotNull(), F.concat(F.col("stage"), F.lit(": "), detail)))
    return J.pin(with_reason, ["reason"])


def verdicts(judged: DataFrame) -> DataFrame:
    """The per-message verdict columns of a judged frame."""
    return judged.select("kafka_partition", "kafka_offset", "status", "stage", "reason", "clean_value")


def dead_letter_envelopes(judged: DataFrame, failed_at: Column | None = None, keep: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Dead-letter rows: stage, reason, original payload text and failure time.

    ``failed_at`` defaults to the query's clock in epoch milliseconds, one
    value for the whole run.
    """
    clock = failed_at if failed_at is not None else F.unix_millis(F.current_timestamp())
    return judged.filter(F.col("status") == DEAD_LETTER).select(
        *keep,
        "stage",
        "reason",
        F.col("text").alias("original"),
        clock.alias("failed_at"),
    )


def envelope_text() -> Column:
    """The topic message of a dead letter: ``{"reason", "original", "failed_at"}``, from its columns.

    A schema or transform failure carries its original as a JSON object; a
    decode failure carries the text as a JSON string.  The text is kept as
    sent so that a replay publishes exactly the original bytes' meaning.
    """
    original = F.when(
        F.col("stage") == "decode", F.to_json(F.col("original").cast("variant"))
    ).otherwise(F.col("original"))
    return F.concat(
        F.lit('{"reason":'),
        F.to_json(F.col("reason").cast("variant")),
        F.lit(',"original":'),
        F.coalesce(original, F.lit("null")),
        F.lit(',"failed_at":'),
        F.col("failed_at").cast("string"),
        F.lit("}"),
    )


def envelope_json(dead: DataFrame, keep: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Dead letters as topic messages."""
    return dead.select(*keep, envelope_text().alias("value"))


def counters(judged: DataFrame) -> DataFrame:
    """One row of totals: processed, clean, dead_letter and dead letters per stage."""
    stage = F.col("stage")
    return judged.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == OK).alias("clean"),
        F.count_if(F.col("status") == DEAD_LETTER).alias("dead_letter"),
        *[F.count_if(stage == s).alias(s) for s in STAGES],
    )


def progress_log(judged: DataFrame, every: int = 500) -> DataFrame:
    """Running counters after every ``every``-th message in arrival order.

    Arrival order is ``broker_ts``, then partition, then offset.  Messages are
    counted per second of arrival; running sums over that small table say how many
    came before each second, and rows are numbered within their second.  No step
    needs all rows in one place or the same shuffle twice.
    """
    order = ["broker_ts", "kafka_partition", "kafka_offset"]
    rows = judged.select(*order, F.unix_seconds("broker_ts").alias("second"), (F.col("status") == OK).cast("long").alias("ok"))
    before = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("second").agg(F.count(F.lit(1)).alias("n"), F.sum("ok").alias("oks"))
    earlier = seconds.select("second", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "oks")])
    here = Window.partitionBy("second").orderBy(*order)
    numbered = rows.withColumns({"nth": F.row_number().over(here), "oks": F.sum("ok").over(here.rowsBetween(Window.unboundedPreceding, 0))})
    return (
        numbered.join(earlier, "second")
        .select((F.col("n_before") + F.col("nth")).alias("processed"), (F.col("oks_before") + F.col("oks")).alias("clean"))
        .filter(F.col("processed") % every == 0)
        .withColumn("dead_letter", F.col("processed") - F.col("clean"))
    )
