"""Contract checks as column expressions.

``with_violations`` adds, for every decoded payload, the contract picked by its
``event-type`` and the list of all violations of that contract.  A violation is
a ``struct<field, rule, message>``: ``field`` is the dotted path of the key,
``rule`` the keyword it breaks (``required``, ``type``, ``enum``, ``minimum``,
``maximum``, ``minLength``, ``maxLength``, ``additionalProperties``, or
``dispatch`` for an unknown event type, ``object`` for a non-object payload).

Most events are valid and have the usual form: each key in its contract's first
type.  The type name of the whole payload tells that at once, and only bounds are
left to check.  Only the other payloads get every check of their contract, in one
expression that usual events skip: it reads each key once, so the dozens of checks
of a match event share one extraction per key.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.functions import json as J
from breakshot.functions.contracts import GAME_CONTRACTS, Contract, FieldSpec

VIOLATION_TYPE = "array<struct<field:string,rule:string,message:string>>"

_TYPE_NAMES = {"string", "integer", "number", "object", "array", "boolean", "null"}


def _violation(path: str, rule: str, message: Column) -> Column:
    return F.struct(
        F.lit(path).alias("field"), F.lit(rule).alias("rule"), message.alias("message")
    )


def _none() -> Column:
    return F.array().cast(VIOLATION_TYPE)


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn`` of a value that is computed once, however often ``fn`` names it."""
    return F.transform(F.array(value), fn)[0]


def _repr(value: Column, kind: Column) -> Column:
    """A short rendering of a JSON value for messages: strings in single quotes."""
    return (
        F.when(kind == "string", F.concat(F.lit("'"), F.try_variant_get(value, "$", "string"), F.lit("'")))
        .when(kind == "null", F.lit("None"))
        .otherwise(F.to_json(J.canonical_number(value)))
    )


def _number_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(x)


class _Refs:
    """Per key path: the extracted value, its type name and its JSON type, each computed once."""

    def __init__(self, record: Column, specs: tuple[FieldSpec, ...]) -> None:
        self.objects: set[str] = set()
        self.paths: dict[str, int] = {}
        self.exprs: list[Column] = []
        self._collect(record, (), specs)

    def _collect(self, record: Column, parents: tuple[str, ...], specs: tuple[FieldSpec, ...]) -> None:
        """Register every declared key path, read from ``record`` (a struct of variants)."""
        for spec in specs:
            path = ".".join((*parents, spec.name))
            if "object" in spec.types:
                self.objects.add(path)
            value = J.field_path(record[parents[0]], (*parents[1:], spec.name)) if parents else record[spec.name]
            self.exprs.append(value.alias(f"_{len(self.paths)}"))
            self.paths[path] = len(self.paths)
            if spec.properties is not None:
                self._collect(record, (*parents, spec.name), spec.properties)

    def value(self, path: str) -> Column:
        return self.values[f"_{self.paths[path]}"]

    def kind(self, path: str) -> Column:
        return self.kinds[f"_{self.paths[path]}"]

    def integral(self, path: str) -> Column:
        return F.coalesce(self.types[f"_{self.paths[path]}"].isin(*J.INTEGRAL_TYPES), F.lit(False))

    def held(self, fn: Callable[[], Column]) -> Column:
        """``fn`` evaluated where all values and their types are at hand."""

        def with_values(values: Column) -> Column:
            self.values = values
            # Objects are told apart with a cheap cast; other keys by their type name.
            types = [(J.type_name if path in self.objects else J.variant_type)(self.value(path)).alias(f"_{i}") for path, i in self.paths.items()]
            return _let(F.struct(*types), with_types)

        def with_types(types: Column) -> Column:
            self.types = types
            return _let(F.struct(*[J.kind_of_type(types[f"_{i}"]).alias(f"_{i}") for i in self.paths.values()]), with_kinds)

        def with_kinds(kinds: Column) -> Column:
            self.kinds = kinds
            return fn()

        return _let(F.struct(*self.exprs), with_values)


def _type_ok(kind: Column, integral: Column, types: tuple[str, ...]) -> Column:
    ok = F.lit(False)
    for t in types:
        if t not in _TYPE_NAMES:
            raise ValueError(f"unknown JSON type {t!r}")
        ok = ok | (integral if t == "integer" else kind == t)
    return ok


def _field_checks(refs: _Refs, spec: FieldSpec, parent_path: str, guard: Column | None = None) -> list[tuple[Column, Column]]:
    """(condition, violation) pairs for one key and, if it is an object, its children.

    The condition is cheap; the violation (with its message) is only built for
    rows where the condition holds.
    """
    path = f"{parent_path}{spec.name}"
    v, kind, integral = refs.value(path), refs.kind(path), refs.integral(path)
    present = v.isNotNull()
    shown = _repr(v, kind)
    out: list[tuple[Column, Column]] = []

    def add(cond: Column, rule: str, message: Column) -> None:
        full = cond if guard is None else guard & cond
        out.append((F.coalesce(full, F.lit(False)), _violation(path, rule, message)))

    if spec.required:
        add(~present, "required", F.lit(f"'{spec.name}' is a required property"))
    if spec.types:
        names = ", ".join(f"'{t}'" for t in spec.types)
        add(present & ~_type_ok(kind, integral, spec.types), "type", F.concat(shown, F.lit(f" is not of type {names}")))
    if spec.enum is not None:
        allowed = [json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in spec.enum]
        listed = ", ".join(repr(x) for x in spec.enum)
        add(present & ~F.to_json(v).isin(*allowed), "enum", F.concat(shown, F.lit(f" is not one of [{listed}]")))
    number = F.when(kind == "number", F.try_variant_get(v, "$", "double"))
    if spec.minimum is not None:
        add(number < F.lit(float(spec.minimum)), "minimum",
            F.concat(shown, F.lit(f" is less than the minimum of {_number_text(spec.minimum)}")))
    if spec.maximum is not None:
        add(number > F.lit(float(spec.maximum)), "maximum",
            F.concat(shown, F.lit(f" is greater than the maximum of {_number_text(spec.maximum)}")))
    chars = F.when(kind == "string", F.length(F.try_variant_get(v, "$", "string")))
    if spec.min_length is not None:
        add(chars < spec.min_length, "minLength", F.concat(shown, F.lit(" is too short")))
    if spec.max_length is not None:
        add(chars > spec.max_length, "maxLength", F.concat(shown, F.lit(" is too long")))
    if spec.properties is not None:
        inner = kind == "object" if guard is None else guard & (kind == "object")
        for child in spec.properties:
            out.extend(_field_checks(refs, child, f"{path}.", inner))
    return out


def _extra_keys(obj: Column, names: tuple[str, ...]) -> Column:
    """Keys of an object that are not in ``names`` (empty for non-objects)."""
    extras = F.array_except(J.object_keys(obj), F.array(*[F.lit(n) for n in names]))
    return F.coalesce(extras, F.array().cast("array<string>"))


def _extra_violations(keys: Column, parent_path: str) -> Column:
    """One ``additionalProperties`` violation per extra key."""
    listed = F.transform(
        keys,
        lambda k: F.struct(
            F.concat(F.lit(parent_path), k).alias("field"),
            F.lit("additionalProperties").alias("rule"),
            F.concat(F.lit("Additional properties are not allowed ('"), k, F.lit("' was unexpected)")).alias("message"),
        ),
    )
    return F.when(F.size(keys) > 0, listed).otherwise(_none())


def _contract_checks(refs: _Refs, contract: Contract) -> list[tuple[Column, Column]]:
    out: list[tuple[Column, Column]] = []
    for spec in contract.fields:
        out.extend(_field_checks(refs, spec, ""))
    return out


def _contract_extras(refs: _Refs, payload: Column, contract: Contract) -> list[tuple[str, Column]]:
    """(parent path, extra keys) for the top level and each closed nested object."""
    out = []
    if contract.closed:
        out.append(("", _extra_keys(payload, contract.names())))
    for spec in contract.fields:
        if spec.properties is not None and spec.closed:
            block = refs.value(spec.name)
            keys = F.when(refs.kind(spec.name) == "object", _extra_keys(block, tuple(c.name for c in spec.properties)))
            out.append((f"{spec.name}.", F.coalesce(keys, F.array().cast("array<string>"))))
    return out


def dispatch(payload: Column, contracts: tuple[Contract, ...] = GAME_CONTRACTS, type_key: str = "event-type") -> Column:
    """The event type of a decoded object when a contract exists for it, else null.

    The match is exact: ``Init``, ``init `` and non-string values pick none.
    """
    et = J.field(payload, type_key)
    text = F.when(J.variant_type(et) == "STRING", F.try_variant_get(et, "$", "string"))
    return F.when(text.isin(*[c.event_type for c in contracts]), text)


def _usual_form(specs: tuple[FieldSpec, ...], closed: bool) -> tuple[str, str] | None:
    """The usual form of an object: a pattern of its type name, and the SQL type that holds it.

    Null when the keys have no such form; then every object gets all checks.
    """
    integers = "|".join(J.INTEGRAL_TYPES)
    forms = {"string": ("STRING", "string"), "integer": (f"(?:{integers})", "bigint"), "number": (rf"(?:{integers}|DOUBLE|DECIMAL\(\d+,\d+\))", "double")}
    names, types = [], []
    # Keys stand in order of their UTF-16 text in a type name; only plain ones are written as they are.
    for spec in sorted(specs, key=lambda s: s.name):
        if spec.properties is not None and spec.types == ("object",):
            form = _usual_form(spec.properties, spec.closed)
        elif spec.enum is not None:
            form = forms["string"] if not spec.types and all(isinstance(x, str) for x in spec.enum) else None
        else:
            form = forms.get(spec.types[0]) if spec.types and spec.properties is None else None
        if form is None or not closed or not re.fullmatch(r"[A-Za-z][A-Za-z0-9_-]*", spec.name):
            return None
        quoted = spec.name if re.fullmatch(r"\w+", spec.name) else f"`{spec.name}`"
        names.append(f"(?:{quoted}: {form[0]}(?:, |(?=>))){'' if spec.required else '?'}")
        types.append(f"`{spec.name}`:{form[1]}")
    return f"OBJECT<{''.join(names)}>", f"struct<{','.join(types)}>"


def _within_bounds(record: Column, specs: tuple[FieldSpec, ...]) -> Column:
    """Whether the values of an object in its usual form keep their bounds; absent keys do."""
    ok = F.lit(True)
    for spec in specs:
        value = record[spec.name]
        if spec.properties is not None:
            ok = ok & (value.isNull() | _within_bounds(value, spec.properties))
        elif spec.enum is not None:
            ok = ok & value.isin(*spec.enum)
        elif spec.types[0] == "string":
            bounds = (spec.min_length, spec.max_length)
            value = F.length(value)
        else:
            bounds = (spec.minimum, spec.maximum)
            value = value.cast("double")
        if spec.properties is None and spec.enum is None:
            low, high = bounds
            ok = ok if low is None else ok & F.coalesce(value >= F.lit(low), F.lit(True))
            ok = ok if high is None else ok & F.coalesce(value <= F.lit(high), F.lit(True))
    return ok


def with_violations(
    df: DataFrame,
    payload: str = "payload",
    contracts: tuple[Contract, ...] = GAME_CONTRACTS,
    type_key: str = "event-type",
) -> DataFrame:
    """Add ``contract``, ``kind`` and ``violations`` for a decoded-payload column.

    ``kind`` is the payload's JSON type.  ``violations`` is null for rows with
    no payload; for a non-object it holds one ``object`` violation; for an
    object of unknown type one ``dispatch`` violation; otherwise every breach
    of the picked contract (possibly none).
    """
    plan = _plan(df.sparkSession, payload, tuple(contracts), type_key)
    staged = df.withColumn("_shape", J.variant_type(F.col(payload)))
    staged = staged.select("*", *plan.usual_records)
    staged = staged.withColumn("_usual", plan.usual)
    staged = staged.select(*df.columns, plan.checked.alias("_checked"))
    # As in ``pin``, a generator keeps filters on these columns from copying the checks.
    return staged.select(*df.columns, F.inline(F.array("_checked")))


@dataclass(frozen=True)
class _Plan:
    """The column expressions of ``with_violations``, built once per contract set."""

    usual_records: list
    usual: Column
    checked: Column


_PLANS: dict = {}


def _plan(spark, payload: str, contracts: tuple[Contract, ...], type_key: str) -> _Plan:
    """Build (or reuse) the expressions for ``contracts``.

    Building them takes tens of thousands of calls into the JVM, so they are
    kept per application and contract set (each micro-batch has a session of its own); they name columns, not data, and are
    valid for any DataFrame.
    """
    key = (spark.sparkContext.applicationId, payload, contracts, type_key)
    if key not in _PLANS:
        _PLANS[key] = _build_plan(payload, contracts, type_key)
    return _PLANS[key]


def _build_plan(payload: str, contracts: tuple[Contract, ...], type_key: str) -> _Plan:
    usual_records, usual = [], F.when(F.lit(False), F.lit(""))
    for i, c in enumerate(contracts):
        form = _usual_form(c.fields, c.closed)
        if form is None or type_key not in c.names():
            continue
        usual_records.append(F.when(F.col("_shape").rlike(f"^{form[0]}$"), F.try_variant_get(F.col(payload), "$", form[1])).alias(f"_u{i}"))
        held = F.col(f"_u{i}")
        usual = usual.when(held.isNotNull() & (held[type_key] == c.event_type) & _within_bounds(held, c.fields), F.lit(c.event_type))
    known = F.struct(F.lit("object").alias("kind"), F.col("_usual").alias("contract"), _none().alias("violations"))
    checked = F.when(F.col("_usual").isNotNull(), known).otherwise(_all_checks(F.col(payload), contracts, type_key))
    return _Plan(usual_records, usual, checked)


def _all_checks(p: Column, contracts: tuple[Contract, ...], type_key: str) -> Column:
    """``kind``, ``contract`` and ``violations`` of any payload, as a struct."""
    picked = dispatch(p, contracts, type_key)
    kind = J.json_kind(p)
    et = J.field(p, type_key)
    unknown = F.array(
        _violation(
            type_key,
            "dispatch",
            F.concat(
                F.lit("unknown event-type: "),
                F.when(et.isNull(), F.lit("None")).otherwise(_repr(et, J.json_kind(et))),
            ),
        )
    )
    not_object = F.array(_violation("", "object", F.concat(_repr(p, kind), F.lit(" is not of type 'object'"))))
    violations = (
        F.when(p.isNull(), F.lit(None).cast(VIOLATION_TYPE))
        .when(kind != "object", not_object)
        .when(picked.isNull(), unknown)
    )
    for contract in contracts:
        violations = violations.when(picked == contract.event_type, _breaches(p, contract))
    return F.struct(kind.alias("kind"), picked.alias("contract"), violations.alias("violations"))


def _breaches(payload: Column, contract: Contract) -> Column:
    """All violations of one contract: broken checks in its order, then undeclared keys."""

    def of_record(record: Column) -> Column:
        refs = _Refs(record, contract.fields)

        def found() -> Column:
            checks = F.array(*[F.when(cond, violation) for cond, violation in _contract_checks(refs, contract)])
            extras = [_extra_violations(keys, parent) for parent, keys in _contract_extras(refs, payload, contract)]
            return F.concat(_none(), F.array_compact(checks), *extras)

        return refs.held(found)

    # One pass over the object reads all its declared keys at once.
    return _let(J.as_record(payload, contract.names()), of_record)


def sorted_messages(violations: Column) -> Column:
    """All violation messages, sorted, joined by ``'; '``; null when none."""
    messages = F.array_sort(F.transform(violations, lambda v: v["message"]))
    return F.when(F.size(violations) > 0, F.array_join(messages, "; "))
