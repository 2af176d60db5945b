"""Reading clean events: lenient typed projection, canonical JSON, re-encoding.

The report jobs read the clean topic leniently: a key that is absent, null or
of another JSON type reads as null, except that a JSON integer read as text
gives its digits.  Parsing is the same strict decoder as the quality step, so
a value that is not exactly one JSON object gives nulls throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.functions import json as J
from breakshot.operators.quality import decode_messages

POSTMATCH = T.StructType(
    [
        T.StructField("coin-balance-after-match", T.LongType()),
        T.StructField("level-after-match", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

# Every key of the three clean event types, as typed columns.
CLEAN_EVENT = T.StructType(
    [
        T.StructField("event-type", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("user-id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("product-id", T.StringType()),
        T.StructField("user-a", T.StringType()),
        T.StructField("user-b", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("game-tier", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("user-a-postmatch-info", POSTMATCH),
        T.StructField("user-b-postmatch-info", POSTMATCH),
    ]
)

# Flat report columns: output name and the JSON key it reads.
REPORT_COLUMNS = (
    ("event_type", "event-type", T.StringType()),
    ("time", "time", T.LongType()),
    ("user_id", "user-id", T.StringType()),
    ("country_name", "country_name", T.StringType()),
    ("platform", "platform", T.StringType()),
    ("purchase_value", "purchase_value", T.DoubleType()),
    ("product_id", "product-id", T.StringType()),
    ("user_a", "user-a", T.StringType()),
    ("user_b", "user-b", T.StringType()),
)


PARSED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.LongType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        *[T.StructField(name, t) for name, _, t in REPORT_COLUMNS if name not in ("event_type", "time")],
    ]
)


def lenient(v: Column, data_type: T.DataType) -> Column:
    """Read a variant as ``data_type`` without coercion across JSON types.

    Text accepts strings and integers (as digits); BIGINT accepts integers
    that fit; DOUBLE accepts any number; a struct accepts an object and reads
    its keys the same way.  Anything else is null.
    """
    if isinstance(data_type, T.StringType):
        return J.as_text(v)
    if isinstance(data_type, T.LongType):
        return J.as_bigint(v)
    if isinstance(data_type, T.DoubleType):
        return J.as_double(v)
    if isinstance(data_type, T.StructType):
        inner = F.struct(*[lenient(J.field(v, f.name), f.dataType).alias(f.name) for f in data_type.fields])
        return F.when(J.json_kind(v) == "object", inner)
    raise TypeError(f"no lenient reading for {data_type}")


def parse_clean(clean: DataFrame, value: str = "value", keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Flat, typed report columns of clean-topic messages, plus ``ts``.

    ``ts`` is ``time`` as epoch milliseconds in UTC, null when ``time`` is
    null or outside Spark's timestamp range.
    """
    decoded = decode_messages(clean.select(*keep, value), value)
    p = F.col("payload")
    is_object = J.json_kind(p) == "object"
    cols = [F.when(is_object, lenient(J.field(p, key), t)).alias(name) for name, key, t in REPORT_COLUMNS]
    flat = decoded.select(*keep, *cols)
    ordered = [c for c in flat.columns if c != "time"]
    at = ordered.index("event_type") + 1
    ts = J.epoch_millis_to_ts(F.col("time")).alias("ts")
    return flat.select(*ordered[:at], "time", ts, *ordered[at:])


def typed_events(clean: DataFrame, value: str = "value", keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Clean messages as one typed ``event`` struct of the clean-event shape."""
    decoded = decode_messages(clean.select(*keep, value), value)
    return decoded.select(*keep, lenient(F.col("payload"), CLEAN_EVENT).alias("event"))


def encode(events: DataFrame, column: str = "event") -> Column:
    """One JSON message per typed event; null keys are left out."""
    return F.to_json(F.col(column))


def canonical_json(v: Column, depth: int = 3) -> Column:
    """A text equal for JSON values that are equal: keys sorted, numbers by value.

    ``5`` and ``5.0`` agree; texts compare exactly.  Below ``depth`` levels
    Spark's variant rendering is used (keys sorted, numbers as parsed).
    """
    return J.render(v, depth, numbers_by_value=True)


def report_columns_of(event: Column) -> Column:
    """The report columns of a normalised event (a struct of variants) as a struct.

    Equal to parsing the event's JSON text leniently, without writing and
    re-reading that text.
    """
    fields = [lenient(event[key], t).alias(name) for name, key, t in REPORT_COLUMNS]
    return F.struct(*fields)
