"""Strict JSON decoding and JSON-type inspection as native column expressions.

Spark's ``try_parse_json`` is close to a strict decoder: it rejects single
quotes, comments, ``NaN``/``Infinity`` and a byte-order mark.  It does accept
trailing text after the first value, so the payload is parsed wrapped in a
two-element array whose second element is the payload's MD5 digest.  A payload
with anything after its first value either breaks the array or adds elements,
and a payload cannot carry its own hash, so "exactly two elements and the
second is the hash" means "exactly one JSON text".

Everything here is a ``Column`` expression evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON number written without fraction or
# exponent and fitting a BIGINT.
INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Largest epoch-millisecond value that ``timestamp_millis`` accepts without
# overflowing its microsecond result.
MAX_EPOCH_MILLIS = 9223372036854775


def payload_text(value: Column) -> Column:
    """Message bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode(value: Column) -> tuple[Column, Column, Column]:
    """Decode message bytes (or text) strictly.

    Returns ``(text, decoded, payload)``: the payload as text (null for a null
    message), whether it is valid UTF-8 holding exactly one JSON text, and the
    parsed value as a ``VARIANT`` (null when not decoded).
    """
    as_string = value.cast("string")
    text = F.make_valid_utf8(as_string)
    seal = F.md5(value)
    wrapped = F.when(
        F.is_valid_utf8(as_string),
        F.try_parse_json(F.concat(F.lit("["), as_string, F.lit(',"'), seal, F.lit('"]'))),
    )
    decoded = (
        value.isNotNull()
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == seal, F.lit(False))
    )
    payload = F.when(decoded, F.try_variant_get(wrapped, "$[0]", "variant"))
    return text, decoded, payload


def variant_type(v: Column) -> Column:
    """Spark's type name of a variant value (``OBJECT<...>``, ``BIGINT``...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object; a cheap test that does not render the object's type."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def type_name(v: Column) -> Column:
    """Spark's type name of a variant, with objects shortened to ``OBJECT``."""
    return F.when(is_object(v), F.lit("OBJECT")).otherwise(variant_type(v))


def kind_of_type(t: Column) -> Column:
    """JSON type (object, array, string, number, boolean, null) from a type name."""
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def json_kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null.

    Null when the value itself is missing (SQL null).
    """
    return F.when(v.isNull(), F.lit(None).cast("string")).when(is_object(v), F.lit("object")).otherwise(
        kind_of_type(variant_type(v))
    )


def is_integral(v: Column) -> Column:
    """True for a JSON integer that fits a BIGINT (``1``, not ``1.0`` or ``1e0``)."""
    return F.coalesce(variant_type(v).isin(*INTEGRAL_TYPES), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The value of key ``name`` of a JSON object as a variant, null if absent."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(v, f'$["{escaped}"]', "variant")


def field_path(v: Column, keys: tuple[str, ...]) -> Column:
    """The value at a sequence of object keys as a variant, null if any is absent."""
    steps = "".join('["' + k.replace("\\", "\\\\").replace('"', '\\"') + '"]' for k in keys)
    return F.try_variant_get(v, "$" + steps, "variant")


def as_record(v: Column, keys) -> Column:
    """The given keys of a JSON object as a struct of variants, in one pass.

    An absent key is a SQL null; a JSON ``null`` stays a (null-typed)
    variant.  Non-objects give a null struct.
    """
    fields = ",".join("`" + k.replace("`", "``") + "`:variant" for k in keys)
    return F.try_variant_get(v, "$", f"struct<{fields}>")


def object_keys(v: Column) -> Column:
    """Keys of a JSON object as an array of strings; null for non-objects."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def as_text(v: Column) -> Column:
    """A JSON string's text, or an integer's decimal digits; else null."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string")).when(
        is_integral(v), F.try_variant_get(v, "$", "bigint").cast("string")
    )


def as_bigint(v: Column) -> Column:
    """A JSON integer that fits a BIGINT; else null."""
    return F.when(is_integral(v), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column) -> Column:
    """Any JSON number as a DOUBLE; else null."""
    return F.when(json_kind(v) == "number", F.try_variant_get(v, "$", "double"))


def compact(v: Column) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(v)


def epoch_millis_to_ts(millis: Column) -> Column:
    """UTC timestamp of epoch milliseconds; null when out of Spark's range."""
    return F.when(
        millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )


# Whole numbers up to here are exact as doubles.
EXACT_DOUBLE = 2**53


def _whole(v: Column) -> Column:
    """True for a decimal without a fraction that a double holds exactly, such as a parsed ``236.0``."""
    value = F.try_variant_get(v, "$", "decimal(38,0)")
    return variant_type(v).rlike(r"^DECIMAL\(\d+,0\)$") & F.coalesce(F.abs(value) <= EXACT_DOUBLE, F.lit(False))


def canonical_number(v: Column) -> Column:
    """A variant number in the form a JSON writer round-trips.

    Spark stores ``236.0`` as a scale-0 decimal and would print it as ``236``; it
    is re-encoded as a double, which prints with a fraction.  Larger integers and
    all other decimals keep their digits.
    """
    return F.when(_whole(v), F.try_variant_get(v, "$", "double").cast("variant")).otherwise(v)


def pin(df, names):
    """Compute ``names`` once per row, out of reach of predicate pushdown.

    Catalyst rewrites a filter on a derived column into the expression behind
    it and pushes it towards the scan; over a chain of projections that copies
    a JSON parse and every check into the filter many times.  Columns produced
    by a generator cannot be substituted, so a one-element ``inline`` makes the
    given columns a boundary: filters above it see plain column references.
    """
    keep = [c for c in df.columns if c not in names]
    packed = F.array(F.struct(*[F.col(f"`{n}`") for n in names]))
    return df.select(*[F.col(f"`{c}`") for c in keep], F.inline(packed))


def _render_scalar(v: Column, numbers_by_value: bool) -> Column:
    if not numbers_by_value:
        return F.to_json(canonical_number(v))
    # Integers and decimals already print by value (``5.0`` as ``5``); numbers
    # written with an exponent are doubles and print as integers if they are whole.
    double = F.when(variant_type(v) == "DOUBLE", F.try_variant_get(v, "$", "double"))
    whole = F.when((F.abs(double) <= EXACT_DOUBLE) & (double == F.floor(double)), double.cast("bigint").cast("string"))
    return F.coalesce(whole, F.to_json(v))


def render(v: Column, depth: int = 3, numbers_by_value: bool = False, sort_keys: bool = True) -> Column:
    """JSON text of a variant that keeps each number's written form.

    Spark prints a parsed ``1.0`` as ``1``; here fractional numbers are
    printed as doubles (``1.0``), integers as integers.  With
    ``numbers_by_value`` equal numbers give the same text, so ``5`` and ``5.0``
    agree while large integers that differ by one don't.  Objects are written with sorted keys and
    arrays element by element down to ``depth`` levels; deeper values use
    Spark's own rendering.
    """
    if depth <= 0:
        return F.to_json(v)
    kind = json_kind(v)
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    if sort_keys:
        entries = F.array_sort(
            entries, lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)
        )
    obj = F.concat(
        F.lit("{"),
        F.array_join(
            F.transform(
                entries,
                lambda e: F.concat(
                    F.to_json(e["key"].cast("variant")), F.lit(":"), render(e["value"], depth - 1, numbers_by_value, sort_keys)
                ),
            ),
            ",",
        ),
        F.lit("}"),
    )
    arr = F.concat(
        F.lit("["),
        F.array_join(
            F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: render(e, depth - 1, numbers_by_value, sort_keys)),
            ",",
        ),
        F.lit("]"),
    )
    return F.when(kind == "object", obj).when(kind == "array", arr).otherwise(_render_scalar(v, numbers_by_value))
