"""Audits of cards, messages and feed values on small hand-built rows."""

from __future__ import annotations

import os

import pytest
from cardpulse.operators.enrich import to_points
from cardpulse.operators.feed import feed_consistency, feed_window_totals, json_fields
from cardpulse.plans.quality import quarantine_split

from helpers import message, topic_rows

CARD_COLUMNS = "card_no string, age int, gender string, card_type string, city string, state string"


def test_quarantine_reasons(spark):
    # Deliberately broken messages, made up for the test.
    good = dict(card_no="5", age="3", gender="M", card_type="Gold", city="C", state="S",
                txn_datetime="2024-01-01 10:00:00", amount=1, expense_type="Fuel", txn_type="Swipe",
                merchant="M1", payment_type="P1")
    plain = message(**good).decode()
    values = [plain, None, "", '{"card_no": "5', "hello", '"' + plain.replace('"', '\\"') + '"', "[1]", '"text"',
              message(**{**good, "amount": "1", "merchant": None})]
    judged = {r["offset"]: r for r in quarantine_split(topic_rows(spark, values)).collect()}
    reasons = [judged[i]["reason"] for i in range(len(values))]
    assert reasons == [None, "empty", "empty", "unparseable", "unparseable", "wrapped", "not_object",
                       "not_object", "invalid_fields"]
    assert judged[8]["null_fields"] == ["amount", "merchant"]
    assert judged[0]["outcome"] == "clean" and judged[0]["value"] == plain.encode()
    assert judged[3]["value"] == b'{"card_no": "5'


def test_feed_checks_and_fields(spark):
    values = ['{"Datetime":"2024-01-01T10:04:59.000Z","Male":1,"Female":0,"Platinum":0,"Silver":0,"Gold":1,'
              '"Signature":0,"State":"K","Revenue":200,"Expense_type":"Fuel"}',
              '{"Male":1,"Female":1,"Gold":1,"Silver":1,"Revenue":"200","meta":{"a":1}}',
              "heartbeat", "[1,2]"]
    feed = topic_rows(spark, values, topic="txn-enriched")
    issues = {r["offset"]: r["issues"] for r in feed_consistency(feed).collect() if r["issues"]}
    assert issues == {1: ["extra_keys", "indicator_conflict", "missing_datetime", "missing_state",
                          "revenue_not_integer"], 2: ["not_object"], 3: ["not_object"]}
    fields = {(r["offset"], r["field"]): (r["json_type"], r["value_text"]) for r in json_fields(feed).collect()}
    assert fields[(1, "Revenue")] == ("string", '"200"') and fields[(0, "Revenue")] == ("number", "200")
    assert fields[(1, "meta")] == ("object", '{"a":1}') and not any(k[0] >= 2 for k in fields)
    totals = feed_window_totals(feed).collect()
    assert len(totals) == 1 and totals[0]["Revenue"] == 200 and totals[0]["transactions"] == 1


def test_feed_values_with_fractions_odd_times_or_trailing_text(spark):
    # Made-up feed values, most of them broken on purpose.
    values = ['{"Datetime":"2024-01-01T10:04:59.000Z","State":"K","Revenue":200.0}', '{"Datetime":"12:30","Revenue":1}',
              '{"Datetime":"2026","Revenue":1}', '{"Revenue":1} x', '{"Revenue":1}{"Revenue":2}', '\t{"Revenue":1}']
    feed = topic_rows(spark, values, topic="txn-enriched")
    issues = {r["offset"]: r["issues"] for r in feed_consistency(feed).collect()}
    assert issues[0] == ["revenue_not_integer"]
    assert issues[3] == issues[4] == ["not_object"] and issues[5] == ["missing_datetime", "missing_state"]
    fields = {(r["offset"], r["field"]): r["value_text"] for r in json_fields(feed).collect()}
    assert fields[(0, "Revenue")] == "200.0" and fields[(5, "Revenue")] == "1"
    assert not any(offset in (3, 4) for offset, _ in fields)
    points = {r["offset"]: r for r in to_points(feed, keep=["offset"]).collect()}
    assert points[0]["time"].year == 2024 and points[1]["time"] is None and points[2]["time"] is None
    assert points[3]["fields"] is None and points[5]["fields"] is not None
    assert feed_window_totals(feed).count() == 1
