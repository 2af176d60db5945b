"""Normalisation rules: single transforms, paths, targets, chains and failures."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from breakshot.operators import quality as Q
from breakshot.operators.rules import (
    Lookup,
    Rule,
    game_rules,
    map_id_to_name,
    python_transform,
    reverse_text,
    uppercase,
)
from tests.test_decode_and_validate import INIT, MATCH, PURCHASE, raw_frame, with_change

LOOKUP = {"31": "Kelmora", "8": "Ostvik"}


def clean_events(spark, payloads, rules=None, lookup=LOOKUP):
    judged = Q.judge(raw_frame(spark, payloads), Lookup(mapping=lookup), rules)
    return [(r["status"], r["stage"], r["clean_value"], r["text"]) for r in judged.orderBy("kafka_offset").collect()]


def test_awkward_platforms_are_upper_cased_as_python_does(spark):
    platforms = ["tv straße", "ﬁre os", "ŉ-box", "already UP", "ÿ 9", "x"]
    rows = clean_events(spark, [with_change(INIT, platform=p) for p in platforms])
    assert [json.loads(r[2])["platform"] for r in rows] == [p.upper() for p in platforms]


def test_every_near_miss_of_an_id_stays_unknown(spark):
    names = {"40": "Kelmora", "4": "Ostvik", "": "Nowhere"}
    ids = ["40", "4", "04", "4 ", "4.0", "400", "٤"]
    rows = clean_events(spark, [with_change(INIT, country=i) for i in ids], lookup=names)
    assert [json.loads(r[2])["country_name"] for r in rows] == [names.get(i, "UNKNOWN") for i in ids]


def test_lookup_table_joined_when_large(spark):
    big = spark.createDataFrame([(str(i), f"name{i}") for i in range(50)], "country_id string, country_name string")
    lookup = Lookup.from_table(big, "country_id", "country_name", max_inline=10)
    assert not lookup.inline
    judged = Q.judge(raw_frame(spark, [with_change(INIT, country="7"), with_change(INIT, country="70")]), lookup)
    names = [json.loads(r["clean_value"])["country_name"] for r in judged.orderBy("kafka_offset").collect()]
    assert names == ["name7", "UNKNOWN"]


def test_default_rules_touch_only_platforms_of_a_match(spark):
    sent = [with_change(MATCH), with_change(MATCH, user_b_postmatch_info=...)]
    for (_, _, clean, _), before in zip(clean_events(spark, sent), map(json.loads, sent), strict=True):
        for block in (b for b in before.values() if isinstance(b, dict)):
            block["platform"] = block["platform"].upper()
        assert json.loads(clean) == before


def test_rule_on_absent_field_changes_nothing(spark):
    rules = {"in-app-purchase": [Rule(uppercase, "no-such-key")]}
    rows = clean_events(spark, [with_change(PURCHASE)], rules)
    assert json.loads(rows[0][2]) == json.loads(with_change(PURCHASE))


def test_target_keeps_source(spark):
    rules = {"match": [Rule(uppercase, "user-a-postmatch-info.platform", {"target": "platform_upper"})]}
    judged = Q.judge(raw_frame(spark, [with_change(MATCH)]), rules_by_type=rules)
    block = json.loads(judged.select(F.to_json(F.col("event")["user-a-postmatch-info"])).first()[0])
    assert block["platform"] == "tvos" and block["platform_upper"] == "TVOS"


def test_target_with_a_dot_is_one_key(spark):
    rules = {
        "init": [Rule(uppercase, "platform", {"target": "shown.as"})],
        "match": [Rule(uppercase, "user-a-postmatch-info.platform", {"target": "shown.as"})],
    }
    init, match = (json.loads(r[2]) for r in clean_events(spark, [with_change(INIT), with_change(MATCH)], rules))
    assert init["shown.as"] == init["platform"].upper()
    block = match["user-a-postmatch-info"]
    assert block["shown.as"] == block["platform"].upper() and "shown.as" not in match


def test_chain_sees_earlier_results(spark):
    rules = {"init": [Rule(map_id_to_name, "country", {"lookup": LOOKUP}), Rule(uppercase, "country")]}
    rows = clean_events(spark, [with_change(INIT), with_change(INIT, country="9")], rules)
    assert [json.loads(r[2])["country"] for r in rows] == ["KELMORA", "UNKNOWN"]


def test_custom_transform_reverses_code_points(spark):
    rules = {"in-app-purchase": [Rule(reverse_text, "user-id")]}
    rows = clean_events(spark, [with_change(PURCHASE, user_id="u_ab1"), with_change(PURCHASE, user_id="玩家x"), with_change(PURCHASE, user_id=123)], rules)
    assert [json.loads(r[2])["user-id"] for r in rows] == ["1ba_u", "x家玩", "321"]


def _only_ascii(value):
    if not isinstance(value, str) or not value.isascii():
        raise ValueError("not ascii text")
    return value


def test_python_transform_failure_is_isolated(spark):
    rules = game_rules(LOOKUP)
    rules["in-app-purchase"] = [Rule(python_transform(_only_ascii), "user-id")]
    payloads = [with_change(PURCHASE), with_change(PURCHASE, user_id="玩家"), with_change(PURCHASE, user_id=7), with_change(INIT)]
    rows = clean_events(spark, payloads, rules)
    assert [r[1] for r in rows] == [None, "transform", "transform", None]
    assert rows[1][3] == payloads[1] and rows[1][2] is None


def test_python_transform_maps_values(spark):
    rules = {"in-app-purchase": [Rule(python_transform(lambda v, suffix: v + suffix), "product-id", {"suffix": "-x"})]}
    rows = clean_events(spark, [with_change(PURCHASE)], rules)
    assert json.loads(rows[0][2])["product-id"] == "lantern-x"


def test_uppercase_of_non_string_is_a_transform_failure(spark):
    from breakshot.functions.contracts import Contract, FieldSpec

    loose = (Contract("init", (FieldSpec("event-type", enum=("init",)), FieldSpec("platform"))),)
    judged = Q.judge(raw_frame(spark, ['{"event-type": "init", "platform": 5}']), rules_by_type={"init": [Rule(uppercase, "platform")]}, contracts=loose)
    row = judged.first()
    assert row["stage"] == "transform" and row["reason"].startswith("transform: ")
