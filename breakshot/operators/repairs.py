"""Repairs of quarantined events: what producers got wrong and a rule can put right.

Repairs are rules over dead-letter envelopes, as ``rules.rewrite`` applies them.
Each leaves a value that needs no repair as it is, so repairing twice equals
repairing once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from breakshot.functions.contracts import GAME_CONTRACTS, POSTMATCH_BLOCKS, Contract
from breakshot.functions.exact_json import Number
from breakshot.operators.rules import Rule


def keep_declared(event: Any, *, contracts: dict[str, list[str]]) -> Any:
    """An event without keys that its type's contract doesn't declare; events of unknown type stay whole."""
    kind = event.get("event-type") if isinstance(event, dict) else None
    if not isinstance(kind, str) or isinstance(kind, Number) or kind not in contracts:
        return event
    return {k: v for k, v in event.items() if k in contracts[kind]}


def keep_keys(value: Any, *, keys: list[str]) -> Any:
    """An object with only ``keys``; other values stay."""
    return {k: v for k, v in value.items() if k in keys} if isinstance(value, dict) else value


def digits_to_integer(value: Any) -> Any:
    """A text of ASCII digits as the integer it spells; other values stay."""
    if isinstance(value, str) and not isinstance(value, Number) and value.isascii() and value.isdigit():
        return Number(value.lstrip("0") or "0")
    return value


def shorten(value: Any, *, most: int) -> Any:
    """The first ``most`` characters of a longer text; other values stay."""
    return value[:most] if isinstance(value, str) and not isinstance(value, Number) else value


def game_repairs(contracts: Sequence[Contract] = GAME_CONTRACTS, event: str = "original") -> list[Rule]:
    """Drop undeclared keys, turn times sent as text into integers, and shorten device names."""
    declared = {c.event_type: list(c.names()) for c in contracts}
    blocks = {f.name: f.properties for c in contracts for f in c.fields if f.name in POSTMATCH_BLOCKS}
    longest = {name: next(p.max_length for p in fields if p.name == "device") for name, fields in blocks.items()}
    return [
        Rule(keep_declared, event, {"contracts": declared}),
        *[Rule(keep_keys, f"{event}.{name}", {"keys": [p.name for p in fields]}) for name, fields in blocks.items()],
        Rule(digits_to_integer, f"{event}.time"),
        *[Rule(shorten, f"{event}.{name}.device", {"most": most}) for name, most in longest.items()],
    ]
