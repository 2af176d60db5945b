"""Event contracts: which keys an event of each type must carry, and their rules.

A contract is plain data held on the driver.  ``breakshot.functions.checks``
turns it into column expressions once, so executors never load or interpret a
schema per event.  The keywords are those of JSON Schema draft 3 that the game
contracts use: ``required``, ``type``, ``enum``, ``minimum``, ``minLength``,
``maxLength``, nested ``properties`` and ``additionalProperties: false``; plus
``maximum``, used to keep event times inside the range of a calendar date.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FieldSpec:
    """One key of a JSON object and the rules its value must follow.

    ``types`` lists allowed JSON types: ``string``, ``integer`` (a number
    without fraction or exponent that fits a BIGINT), ``number``, ``object``.
    An empty tuple means any type.  String bounds count Unicode code points;
    ``minimum``/``maximum`` apply to numbers only, bounds to strings only.
    ``properties`` declares the keys of a nested object; with ``closed`` set,
    any other key is a violation.
    """

    name: str
    types: tuple[str, ...] = ()
    required: bool = True
    minimum: float | None = None
    maximum: float | None = None
    min_length: int | None = None
    max_length: int | None = None
    enum: tuple | None = None
    properties: tuple[FieldSpec, ...] | None = None
    closed: bool = True


@dataclass(frozen=True)
class Contract:
    """The contract of one event type, chosen by the ``event-type`` key."""

    event_type: str
    fields: tuple[FieldSpec, ...]
    closed: bool = True
    type_key: str = "event-type"

    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)


# The last epoch millisecond of the year 9999 (9999-12-31 23:59:59.999 UTC).
LAST_MILLI_OF_9999 = 253402300799999


def _event_type(value: str) -> FieldSpec:
    return FieldSpec("event-type", enum=(value,))


def _time() -> FieldSpec:
    return FieldSpec("time", ("integer",), minimum=0, maximum=LAST_MILLI_OF_9999)


def _user_id() -> FieldSpec:
    return FieldSpec("user-id", ("string", "integer"), min_length=1, max_length=50, minimum=0)


def _player(name: str) -> FieldSpec:
    return FieldSpec(name, ("string",), min_length=1, max_length=50)


def _postmatch(name: str, required: bool) -> FieldSpec:
    return FieldSpec(
        name,
        ("object",),
        required=required,
        properties=(
            FieldSpec("coin-balance-after-match", ("integer",), minimum=0),
            FieldSpec("level-after-match", ("integer",), minimum=0),
            FieldSpec("device", ("string",), min_length=1, max_length=200),
            FieldSpec("platform", ("string",), min_length=1, max_length=10),
        ),
    )


INIT = Contract(
    "init",
    (
        _event_type("init"),
        _time(),
        _user_id(),
        FieldSpec("country", ("string",), min_length=1, max_length=100),
        FieldSpec("platform", ("string",), min_length=1, max_length=100),
    ),
)

PURCHASE = Contract(
    "in-app-purchase",
    (
        _event_type("in-app-purchase"),
        _time(),
        FieldSpec("purchase_value", ("number",), minimum=0),
        _user_id(),
        FieldSpec("product-id", ("string",), min_length=1, max_length=100),
    ),
)

MATCH = Contract(
    "match",
    (
        _event_type("match"),
        _time(),
        _player("user-a"),
        _player("user-b"),
        _postmatch("user-a-postmatch-info", required=True),
        _postmatch("user-b-postmatch-info", required=False),
        _player("winner"),
        # The game tier's floor is 5; lower tiers are rejected.
        FieldSpec("game-tier", ("integer",), minimum=5),
        FieldSpec("duration", ("integer",), minimum=0),
    ),
)

GAME_CONTRACTS: tuple[Contract, ...] = (INIT, PURCHASE, MATCH)

EVENT_TYPES: tuple[str, ...] = tuple(c.event_type for c in GAME_CONTRACTS)

POSTMATCH_BLOCKS: tuple[str, ...] = ("user-a-postmatch-info", "user-b-postmatch-info")


@dataclass(frozen=True)
class DocumentShape:
    """Union of the declared keys of several contracts, for one struct column."""

    leaves: tuple[str, ...]
    objects: tuple[tuple[str, tuple[str, ...]], ...] = field(default=())


def document_shape(contracts: tuple[Contract, ...]) -> DocumentShape:
    """The keys a struct must hold to carry an event of any of the contracts."""
    order: list[str] = []
    nested: dict[str, list[str]] = {}
    for contract in contracts:
        for spec in contract.fields:
            if spec.properties is not None:
                children = nested.setdefault(spec.name, [])
                for child in spec.properties:
                    if child.name not in children:
                        children.append(child.name)
            if spec.name not in order:
                order.append(spec.name)
    leaves = tuple(n for n in order if n not in nested)
    objects = tuple((n, tuple(nested[n])) for n in order if n in nested)
    return DocumentShape(leaves, objects)
