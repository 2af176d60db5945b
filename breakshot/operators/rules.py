"""Normalisation rules: ordered transforms of event fields, chosen per event type.

An event under normalisation is a struct column (the *document*) whose leaves
are ``VARIANT`` values, so a rule sees the JSON value as sent, integer or
string.  A ``Rule`` binds a transform to a dotted path such as
``user-a-postmatch-info.platform``:

* the transform is a function ``(value: Column, **params) -> Column`` or an
  ``Outcome`` carrying an error column for values it cannot handle;
* a missing key, or a missing or non-object parent, skips the rule;
* ``params["target"]`` writes the result to a sibling key of the same object
  and keeps the source; it is one key, never a path, whatever it holds;
* rules run in order, each seeing the results of the ones before.

Rules compile to column expressions, so a rule set is one projection over the
data.  Lookups with a proven small size become a map literal; larger lookup
tables are joined.  Arbitrary Python transforms run as an Arrow-batched
``pandas_udf`` (``python_transform``).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.functions import exact_json as X
from breakshot.functions import json as J

UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Outcome:
    """A transform's result and, when it failed for a row, why (else null)."""

    value: Column
    error: Column | None = None


@dataclass(frozen=True)
class Rule:
    """Apply ``transform`` to the value at ``path`` with keyword ``params``."""

    transform: Callable[..., Any]
    path: str
    params: Mapping[str, Any] = field(default_factory=dict)


def text_variant(text: Column) -> Column:
    """A text column as a JSON string variant (null stays null)."""
    return text.cast("variant")


def _string_of(value: Column) -> Column:
    return F.when(J.variant_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def uppercase(value: Column, **_: Any) -> Outcome:
    """Upper-case a string by the full Unicode mapping (``ß`` becomes ``SS``)."""
    text = _string_of(value)
    return Outcome(
        text_variant(F.upper(text)),
        F.when(text.isNull(), F.concat(F.to_json(value), F.lit(" has no upper case: not a string"))),
    )


class Lookup:
    """A key-to-name table for ``map_id_to_name``: exact keys, a default for misses.

    Built from a ``dict``, or from a table with ``Lookup.from_table``, which
    inlines the table as a map literal only when it holds at most
    ``max_inline`` rows and otherwise keeps it for a join.
    """

    def __init__(self, mapping: Mapping[str, str] | None = None, table: DataFrame | None = None):
        if (mapping is None) == (table is None):
            raise ValueError("give a mapping or a table")
        self.mapping = dict(mapping) if mapping is not None else None
        self.table = table

    @classmethod
    def from_table(cls, table: DataFrame, key: str, value: str, max_inline: int = 10_000) -> Lookup:
        pairs = table.select(F.col(key).cast("string"), F.col(value).cast("string"))
        head = pairs.limit(max_inline + 1).collect()
        if len(head) <= max_inline:
            mapping: dict[str, str] = {}
            for k, v in head:
                if k is not None and (k not in mapping or (v is not None and (mapping[k] is None or v < mapping[k]))):
                    mapping[k] = v
            return cls(mapping=mapping)
        keyed = pairs.toDF("_lookup_key", "_lookup_value").groupBy("_lookup_key").agg(
            F.min("_lookup_value").alias("_lookup_value")
        )
        return cls(table=keyed)

    @property
    def inline(self) -> bool:
        return self.mapping is not None

    def column(self, key: Column, default: str = UNKNOWN) -> Column:
        if not self.mapping:
            return F.when(F.lit(True), F.lit(default))
        literal = F.create_map(*[F.lit(x) for kv in sorted(self.mapping.items()) for x in kv])
        return F.coalesce(F.try_element_at(literal, key), F.lit(default))


@dataclass(frozen=True)
class LookupRequest:
    """Result of a transform that needs a joined lookup table."""

    key: Column
    lookup: Lookup
    default: str = UNKNOWN


def map_id_to_name(value: Column, *, lookup: Lookup | Mapping[str, str], target: str | None = None, default: str = UNKNOWN, **_: Any):
    """Replace an id by its name in ``lookup``; ids it lacks give ``default``.

    Keys match exactly: no trimming, padding or case folding.
    """
    if not isinstance(lookup, Lookup):
        lookup = Lookup(mapping=lookup)
    key = _string_of(value)
    if lookup.inline:
        return text_variant(lookup.column(key, default))
    return LookupRequest(key, lookup, default)


def reverse_text(value: Column, **_: Any) -> Column:
    """Reverse the code points of a string, or of an integer's digits."""
    return text_variant(F.reverse(J.as_text(value)))


def _ship_by_value(fn: Callable[..., Any]) -> None:
    """Let Python workers run ``fn`` without importing the module it lives in."""
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        cloudpickle.register_pickle_by_value(module)


def python_transform(fn: Callable[..., Any]) -> Callable[..., Outcome]:
    """Wrap a plain Python ``fn(value, **params)`` as a rule transform.

    The value reaches ``fn`` as the decoded JSON value (str, int, float, dict,
    ...).  Values travel in Arrow batches through a ``pandas_udf``; an
    exception from ``fn`` becomes that row's error and leaves the value as it
    was.
    """

    _ship_by_value(fn)

    def transform(value: Column, **params: Any) -> Outcome:
        bound = {k: v for k, v in params.items() if k != "target"}

        @F.pandas_udf("struct<value:string,error:string>")
        def run(texts: pd.Series) -> pd.DataFrame:
            values, errors = [], []
            for text in texts:
                if text is None:
                    values.append(None)
                    errors.append(None)
                    continue
                try:
                    values.append(json.dumps(fn(json.loads(text), **bound), ensure_ascii=False))
                    errors.append(None)
                except Exception as exc:  # the error is data: it routes the row
                    values.append(None)
                    errors.append(str(exc) or type(exc).__name__)
            return pd.DataFrame({"value": values, "error": errors})

        result = run(F.to_json(value))
        return Outcome(F.parse_json(result["value"]), result["error"])

    return transform


class Layout:
    """A document held as flat columns during normalisation.

    Each declared key is one column, found by its keys from the top (``("a",)``, or
    ``("a", "b")`` inside an object), so that a key may hold a dot.  Each nested
    object has a presence flag.  Rules then update single columns, so a rule
    chain never nests copies of the whole document inside itself; ``struct``
    assembles the document once at the end.
    """

    def __init__(self) -> None:
        self.leaves: dict[tuple[str, ...], str] = {}
        self.objects: dict[str, str] = {}
        self.children: dict[str, list[str]] = {}
        self.top: list[str] = []

    def _name(self) -> str:
        return f"_doc{len(self.leaves) + len(self.objects)}"

    def add_leaf(self, *keys: str) -> str:
        if keys not in self.leaves:
            self.leaves[keys] = self._name()
            if len(keys) == 1:
                self.top.append(keys[0])
            else:
                self.children.setdefault(keys[0], []).append(keys[1])
        return self.leaves[keys]

    def add_object(self, name: str) -> str:
        if name not in self.objects:
            self.objects[name] = self._name()
            self.top.append(name)
            self.children.setdefault(name, [])
        return self.objects[name]

    def columns(self) -> list[str]:
        return [*self.leaves.values(), *self.objects.values()]

    def struct(self, overrides: Mapping[str, Column] | None = None, without: Collection[str] = ()) -> Column:
        """The document as one struct column, ``without`` some top-level keys; absent objects are null."""
        overrides = overrides or {}
        fields = []
        for name in self.top:
            if name in without:
                continue
            if name in self.objects:
                inner = F.struct(
                    *[F.col(self.leaves[name, c]).alias(c) for c in self.children[name]]
                )
                fields.append(F.when(F.col(self.objects[name]), inner).alias(name))
            else:
                fields.append(overrides.get(name, F.col(self.leaves[name,])).alias(name))
        return F.struct(*fields)


def _split(path: str) -> tuple[str, ...]:
    parts = tuple(path.split("."))
    if any(p == "" for p in parts) or len(parts) > 2:
        raise ValueError(f"rule path {path!r}: one key, or an object key and a child key")
    return parts


def apply_rules(
    df: DataFrame,
    rules_by_type: Mapping[str, Sequence[Rule]],
    layout: Layout,
    type_column: str = "contract",
    error_column: str = "transform_error",
    guard: Column | None = None,
) -> DataFrame:
    """Run each event type's rules, in order, over a flat document.

    Rows whose ``type_column`` has no rules, or where ``guard`` is false, are
    left unchanged.  ``error_column`` holds the first failure in rule order
    (null when every rule succeeded); a failed rule leaves its field as it was.
    A target key is added to ``layout``.
    """
    out = df.withColumn(error_column, F.lit(None).cast("string"))
    for event_type, rules in rules_by_type.items():
        for rule in rules:
            parts = _split(rule.path)
            if parts not in layout.leaves:
                continue
            value = F.col(layout.leaves[parts])
            applies = (F.col(type_column) == event_type) & value.isNotNull()
            if guard is not None:
                applies = applies & guard
            if len(parts) == 2:
                applies = applies & F.coalesce(F.col(layout.objects[parts[0]]), F.lit(False))
            result = rule.transform(value, **dict(rule.params))
            joined: list[str] = []
            if isinstance(result, LookupRequest):
                out = out.withColumn("_lookup_key", F.when(applies, result.key))
                out = out.join(result.lookup.table, "_lookup_key", "left")
                result = text_variant(F.coalesce(F.col("_lookup_value"), F.lit(result.default)))
                joined = ["_lookup_key", "_lookup_value"]
            if not isinstance(result, Outcome):
                result = Outcome(result)
            failed = (applies & result.error.isNotNull()) if result.error is not None else F.lit(False)
            target = rule.params.get("target")
            dest = (*parts[:-1], target) if target else parts
            known = dest in layout.leaves
            dest_col = layout.add_leaf(*dest)
            current = F.col(dest_col) if known else F.lit(None).cast("variant")
            updates = {dest_col: F.when(applies & ~failed, result.value).otherwise(current)}
            if result.error is not None:
                updates[error_column] = F.coalesce(F.col(error_column), F.when(failed, result.error))
            out = out.withColumns(updates)
            if joined:
                out = out.drop(*joined)
    return out


def rewritten(tree: Any, rules: Sequence[Rule]) -> Any:
    """A JSON tree after ``rules``, in order, whose paths may have any depth.

    Here transforms are plain functions ``(value, **params)`` that may take and
    return whole objects.  An absent key, or a parent that is no object, skips the
    rule.  The tree is changed in place.
    """
    for rule in rules:
        *parents, last = rule.path.split(".")
        at = tree
        for key in parents:
            at = at.get(key) if isinstance(at, dict) else None
        if isinstance(at, dict) and last in at:
            params = {k: v for k, v in rule.params.items() if k != "target"}
            at[rule.params.get("target", last)] = rule.transform(at[last], **params)
    return tree


def rewrite(text: Column, rules: Sequence[Rule]) -> Column:
    """JSON texts after the rules of ``rewritten``; all that no rule changes keeps its value exactly."""
    for rule in rules:
        _ship_by_value(rule.transform)
    return X.per_text(lambda body: X.write(rewritten(X.read(body), rules)))(text)


def game_rules(lookup: Lookup | Mapping[str, str]) -> dict[str, list[Rule]]:
    """The default rule set: upper-case platforms, add the init's country name."""
    return {
        "init": [
            Rule(uppercase, "platform"),
            Rule(map_id_to_name, "country", {"lookup": lookup, "target": "country_name"}),
        ],
        "match": [
            Rule(uppercase, "user-a-postmatch-info.platform"),
            Rule(uppercase, "user-b-postmatch-info.platform"),
        ],
        "in-app-purchase": [],
    }
