"""A plain-Python, row-at-a-time model of the quality verdicts, for comparison.

It reads the contract data of ``breakshot.functions.contracts`` and applies
the rules with Python's own JSON decoder, so it shares no expression code
with the Spark implementation.
"""

from __future__ import annotations

import json

from breakshot.functions.contracts import GAME_CONTRACTS, FieldSpec

BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


def decode(value: bytes | None):
    """(decoded, text, payload): strict UTF-8 and exactly one JSON text."""
    if value is None:
        return False, None, None
    text = value.decode("utf-8", errors="replace")
    try:
        strict = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, text, None
    if strict.startswith("\ufeff"):
        return False, text, None
    try:
        payload = json.loads(strict, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, text, None
    return True, text, payload


def json_kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def is_integer(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and BIGINT_MIN <= v <= BIGINT_MAX


def _type_ok(v, types) -> bool:
    for t in types:
        if t == "integer" and is_integer(v):
            return True
        if t != "integer" and json_kind(v) == t:
            return True
    return False


def _check_field(obj: dict, spec: FieldSpec, prefix: str, out: list) -> None:
    path = prefix + spec.name
    if spec.name not in obj:
        if spec.required:
            out.append((path, "required"))
        return
    v = obj[spec.name]
    if spec.types and not _type_ok(v, spec.types):
        out.append((path, "type"))
    if spec.enum is not None and not any(json_kind(v) == json_kind(e) and v == e for e in spec.enum):
        out.append((path, "enum"))
    if json_kind(v) == "number":
        if spec.minimum is not None and v < spec.minimum:
            out.append((path, "minimum"))
        if spec.maximum is not None and v > spec.maximum:
            out.append((path, "maximum"))
    if isinstance(v, str):
        if spec.min_length is not None and len(v) < spec.min_length:
            out.append((path, "minLength"))
        if spec.max_length is not None and len(v) > spec.max_length:
            out.append((path, "maxLength"))
    if spec.properties is not None and isinstance(v, dict):
        for child in spec.properties:
            _check_field(v, child, path + ".", out)
        if spec.closed:
            names = {c.name for c in spec.properties}
            out.extend((path + "." + k, "additionalProperties") for k in v if k not in names)


def violations(payload) -> tuple[str | None, list[tuple[str, str]]]:
    """(contract, sorted (field, rule) pairs) for a decoded payload."""
    if not isinstance(payload, dict):
        return None, [("", "object")]
    et = payload.get("event-type")
    contracts = {c.event_type: c for c in GAME_CONTRACTS}
    if not isinstance(et, str) or et not in contracts:
        return None, [("event-type", "dispatch")]
    contract = contracts[et]
    out: list[tuple[str, str]] = []
    for spec in contract.fields:
        _check_field(payload, spec, "", out)
    names = set(contract.names())
    out.extend((k, "additionalProperties") for k in payload if k not in names)
    return et, sorted(out)


def normalise(payload: dict, lookup: dict[str, str]) -> dict:
    event = json.loads(json.dumps(payload))
    et = event["event-type"]
    if et == "init":
        event["platform"] = event["platform"].upper()
        event["country_name"] = lookup.get(event["country"], "UNKNOWN")
    elif et == "match":
        for block in ("user-a-postmatch-info", "user-b-postmatch-info"):
            if isinstance(event.get(block), dict) and "platform" in event[block]:
                event[block]["platform"] = event[block]["platform"].upper()
    if "user-id" in event:
        event["user-id"] = str(event["user-id"])
    return event


def judge(value: bytes | None, lookup: dict[str, str]) -> dict:
    decoded, text, payload = decode(value)
    if not decoded:
        return {"stage": "decode", "text": text, "violations": None, "clean": None}
    contract, found = violations(payload)
    if found:
        return {"stage": "schema", "text": text, "violations": found, "clean": None, "contract": contract}
    return {"stage": None, "text": text, "violations": [], "clean": normalise(payload, lookup), "contract": contract}


def typed_equal(a, b) -> bool:
    """JSON equality that also tells integers from fractional numbers."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(typed_equal(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(typed_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return type(a) is type(b) and a == b
    return a == b
