"""Strict decoding and each contract keyword, on small made-up messages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from breakshot.functions.checks import _usual_form, sorted_messages, with_violations
from breakshot.functions.contracts import GAME_CONTRACTS
from breakshot.operators import quality as Q
from breakshot.operators.rules import Lookup

LOOKUP = Lookup(mapping={"31": "Kelmora", "8": "Ostvik"})

# Made-up valid events; tests change one key at a time.
INIT = {"event-type": "init", "time": 1772530496789, "user-id": "nadir", "country": "31", "platform": "tvos"}
PURCHASE = {"event-type": "in-app-purchase", "time": 1772530500001, "purchase_value": 12.25, "user-id": "nadir", "product-id": "lantern"}
BLOCK_A = {"coin-balance-after-match": 7, "level-after-match": 41, "device": "living room box", "platform": "tvos"}
BLOCK_B = {"coin-balance-after-match": 90210, "level-after-match": 1, "device": "kiosk", "platform": "web"}
MATCH = {
    "event-type": "match", "time": 1772530777777, "user-a": "nadir", "user-b": "quill",
    "user-a-postmatch-info": BLOCK_A, "user-b-postmatch-info": BLOCK_B,
    "winner": "quill", "game-tier": 6, "duration": 913,
}


def raw_frame(spark, payloads):
    rows = [(0, i, p if isinstance(p, (bytes, type(None))) else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition bigint, kafka_offset bigint, value binary").withColumn(
        "broker_ts", F.current_timestamp()
    )


def judged(spark, payloads):
    return {r["kafka_offset"]: r for r in Q.judge(raw_frame(spark, payloads), LOOKUP).collect()}


def with_change(base, **changes):
    event = json.loads(json.dumps(base))
    for key, value in changes.items():
        key = key if key in ("purchase_value", "country_name") else key.replace("_", "-")
        if value is ...:
            event.pop(key, None)
        else:
            event[key] = value
    return json.dumps(event, ensure_ascii=False)


@pytest.mark.parametrize(
    "payload",
    [b'{"a":1', b"", b"   ", b'{"a":1} x', b"{'a':1}", b'{"a":"\xff"}', None, b'{"a":NaN}', b'{"a":Infinity}',
     b'\xef\xbb\xbf{"a":1}', b'{"a":1}//c', b'/*c*/{"a":1}'],
)
def test_undecodable_messages(spark, payload):
    row = Q.decode_messages(raw_frame(spark, [payload]), with_kind=True).first()
    assert row["decoded"] is False
    assert row["kind"] is None
    assert row["text"] == (None if payload is None else payload.decode("utf-8", errors="replace"))


@pytest.mark.parametrize(
    "payload,kind", [(b'{"a":1}', "object"), (b"[1]", "array"), (b"5", "number"), (b"null", "null"),
                     (b'"x"', "string"), (b"true", "boolean"), (b' \n {"a" : [ ] } \t', "object")],
)
def test_decodable_messages(spark, payload, kind):
    row = Q.decode_messages(raw_frame(spark, [payload]), with_kind=True).first()
    assert row["decoded"] is True and row["kind"] == kind


def test_duplicate_key_keeps_last(spark):
    payload = with_change(INIT)[:-1] + ', "platform": "web"}'
    row = judged(spark, [payload])[0]
    assert row["status"] == "ok"
    assert json.loads(row["clean_value"])["platform"] == "WEB"


def _fields(row):
    return sorted((v["field"], v["rule"]) for v in row["violations"])


@pytest.mark.parametrize(
    "change,expected",
    [
        ({"time": "1"}, [("time", "type")]),
        ({"time": 1.0}, [("time", "type")]),
        ({"time": True}, [("time", "type")]),
        ({"time": None}, [("time", "type")]),
        ({"time": -1}, [("time", "minimum")]),
        ({"time": 0}, []),
        ({"time": 253402300800000}, [("time", "maximum")]),
        ({"time": -1.5}, [("time", "minimum"), ("time", "type")]),
        ({"user_id": 7}, []),
        ({"user_id": -1}, [("user-id", "minimum")]),
        ({"user_id": ""}, [("user-id", "minLength")]),
        ({"user_id": "x" * 50}, []),
        ({"user_id": "x" * 51}, [("user-id", "maxLength")]),
        ({"user_id": "玩" * 50}, []),
        ({"user_id": 12345678901234567890}, [("user-id", "type")]),
        ({"country": ...}, [("country", "required")]),
        ({"country_name": "Kelmora"}, [("country_name", "additionalProperties")]),
    ],
)
def test_init_keywords(spark, change, expected):
    row = with_violations(Q.decode_messages(raw_frame(spark, [with_change(INIT, **change)]))).first()
    assert row["contract"] == "init"
    assert _fields(row) == sorted(expected)


@pytest.mark.parametrize(
    "change,expected",
    [
        ({"user_a": 7}, [("user-a", "type")]),
        ({"game_tier": 4}, [("game-tier", "minimum")]),
        ({"game_tier": 5}, []),
        ({"user_b_postmatch_info": ...}, []),
        ({"user_b_postmatch_info": None}, [("user-b-postmatch-info", "type")]),
        ({"user_a_postmatch_info": ...}, [("user-a-postmatch-info", "required")]),
        ({"user_b_postmatch_info": {k: v for k, v in BLOCK_B.items() if k != "device"}}, [("user-b-postmatch-info.device", "required")]),
        ({"user_a_postmatch_info": {**BLOCK_A, "platform": "x" * 11}}, [("user-a-postmatch-info.platform", "maxLength")]),
        ({"user_a_postmatch_info": {**BLOCK_A, "skin": "gold"}}, [("user-a-postmatch-info.skin", "additionalProperties")]),
        ({"session": 1}, [("session", "additionalProperties")]),
    ],
)
def test_match_keywords(spark, change, expected):
    row = with_violations(Q.decode_messages(raw_frame(spark, [with_change(MATCH, **change)]))).first()
    assert _fields(row) == sorted(expected)


def test_purchase_number_forms(spark):
    rows = judged(spark, [with_change(PURCHASE, purchase_value=5), with_change(PURCHASE, purchase_value=236.0), with_change(PURCHASE, purchase_value="5")])
    assert json.loads(rows[0]["clean_value"])["purchase_value"] == 5
    assert isinstance(json.loads(rows[0]["clean_value"])["purchase_value"], int)
    assert isinstance(json.loads(rows[1]["clean_value"])["purchase_value"], float)
    assert rows[2]["stage"] == "schema"


def test_dispatch_and_non_objects(spark):
    payloads = ["[1]", "5", "null", with_change(INIT, event_type=...), with_change(INIT, event_type=["init"]),
                with_change(INIT, event_type="Init"), with_change(INIT, event_type="logout")]
    rows = judged(spark, payloads)
    assert all(r["stage"] == "schema" for r in rows.values())
    assert rows[5]["reason"] == "schema: unknown event-type: 'Init'"
    assert rows[6]["reason"] == "schema: unknown event-type: 'logout'"
    assert rows[3]["reason"] == "schema: unknown event-type: None"


def test_two_violations_sorted_in_one_reason(spark):
    row = judged(spark, [with_change(INIT, country=..., time=-1)])[0]
    assert row["reason"] == "schema: " + "; ".join(sorted(["'country' is a required property", "-1 is less than the minimum of 0"]))


def test_sorted_messages_of_empty_list_is_null(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        sorted_messages(F.array().cast("array<struct<field:string,rule:string,message:string>>")).alias("m")
    )
    assert df.first()["m"] is None


def test_clean_init_fed_back_fails(spark):
    first = judged(spark, [with_change(INIT)])[0]
    again = judged(spark, [first["clean_value"]])[0]
    assert again["stage"] == "schema" and "country_name" in again["reason"]


def test_user_id_integer_written_as_text(spark):
    row = judged(spark, [with_change(INIT, user_id=7)])[0]
    assert json.loads(row["clean_value"])["user-id"] == "7"


def test_absent_player_b_block_stays_absent(spark):
    row = judged(spark, [with_change(MATCH, user_b_postmatch_info=...)])[0]
    event = json.loads(row["clean_value"])
    assert "user-b-postmatch-info" not in event
    assert event["user-a-postmatch-info"]["platform"] == "TVOS"


def test_the_usual_form_of_an_event_is_known_by_its_type(spark):
    patterns = [f"^{_usual_form(c.fields, c.closed)[0]}$" for c in GAME_CONTRACTS]
    usual = [json.dumps(INIT), json.dumps(PURCHASE), with_change(PURCHASE, purchase_value=3), json.dumps(MATCH), with_change(MATCH, user_b_postmatch_info=...)]
    others = [with_change(INIT, country=...), with_change(INIT, extra=1), with_change(INIT, platform=None), with_change(INIT, time=1.0),
              with_change(MATCH, user_a_postmatch_info=...), with_change(MATCH, user_a_postmatch_info={**BLOCK_A, "extra": 1}), "[]", "{}"]
    shape = F.schema_of_variant(F.parse_json(F.col("value").cast("string")))
    known = F.greatest(*[shape.rlike(p) for p in patterns])
    rows = raw_frame(spark, [*usual, *others]).select("kafka_offset", known.alias("known")).collect()
    assert {r["kafka_offset"] for r in rows if r["known"]} == set(range(len(usual)))
