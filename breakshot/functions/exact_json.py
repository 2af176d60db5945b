"""JSON trees that keep every value as it was sent, for rewriting single messages.

Numbers stay the text they were written as, whatever their size, and texts may
hold lone surrogates.  A repeated key keeps its last value.  Trees are read and
written on the executors, in Arrow batches; the column functions give null for
null, and expect texts that are valid JSON.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The strict decoder takes texts nested a thousand levels deep.
DEEPEST = 10_000


class Number(str):
    """A JSON number as it was written."""


def read(text: str) -> Any:
    """The tree of a JSON text; its numbers are ``Number``."""
    return json.loads(text, parse_int=Number, parse_float=Number)


def write(value: Any) -> str:
    """Compact JSON of a tree, in ASCII."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join([f"{json.dumps(k)}:{write(v)}" for k, v in value.items()]) + "}"
    if isinstance(value, list):
        return "[" + ",".join([write(v) for v in value]) + "]"
    return json.dumps(value)


def per_text(fn: Callable[..., str | None]) -> Callable[..., Column]:
    """``fn`` over the texts of columns; any null gives null."""

    @F.arrow_udf(T.StringType())
    def run(*columns: pa.Array) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), DEEPEST))
        rows = zip(*(c.to_pylist() for c in columns), strict=True)
        return pa.array([None if None in row else fn(*row) for row in rows], pa.string())

    return run


def member(text: Column, key: str) -> Column:
    """The value of ``key`` in a JSON object as JSON text; null if it is absent."""

    def cut(body: str) -> str | None:
        found = read(body)
        return write(found[key]) if key in found else None

    return per_text(cut)(text)


def with_member(text: Column, key: str, value: Column) -> Column:
    """A JSON object with ``key`` set to the string ``value``; a new key goes last."""
    return per_text(lambda body, new: write(read(body) | {key: new}))(text, value)


def written_number(text: Column, key: str) -> Column:
    """The number that a flat JSON object holds under ``key``, as written; null if the key is absent or spelt with escapes."""
    # Anchored: a text without the key is searched once, not again from each of its characters.
    pattern = rf'(?s)\A.*"\Q{key}\E"\s*+:\s*+(-?[0-9][0-9.eE+\-]*+)'
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != "", found)
