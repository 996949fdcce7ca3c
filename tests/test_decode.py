"""Decoding raw transaction messages: strict, field by field, never failing."""

from __future__ import annotations

import datetime as dt


from cardpulse.operators.decode import decode_transactions, output_names
from cardpulse.operators.enrich import feed_messages, transaction_messages, with_gender_flags, with_tier_flags
from cardpulse.operators.records import distinct_records

from helpers import message, topic_rows

# Made-up card number and holder for the test.
GOOD = dict(card_no="5555555555554444", age="34", gender="F", card_type="Gold", city="Kochi", state="Kerala",
            txn_datetime="2024-01-01 10:04:59", amount=200, expense_type="Fuel", txn_type="Swipe",
            merchant="M2", payment_type="P1")


def decoded_by_offset(spark, values, **kw):
    rows = decode_transactions(topic_rows(spark, values), **kw).collect()
    return {r["offset"]: r for r in rows}


def test_clean_message_decodes_every_field(spark):
    row = decoded_by_offset(spark, [message(**GOOD)])[0]
    assert row["card_no"] == "5555555555554444"
    assert row["age"] == "34"
    assert row["txn_datetime"] == dt.datetime(2024, 1, 1, 10, 4, 59)
    assert row["amount"] == 200
    assert row["payment_type"] == "P1"


def test_bad_field_is_null_and_others_survive(spark):
    values = [
        message(**{**GOOD, "amount": "200"}),
        message(**{**GOOD, "amount": 12.5}),
        message(**{**GOOD, "amount": 3_000_000_000}),
        message(**{**GOOD, "txn_datetime": "2024-01-01 10-04-59"}),
        message(**{**GOOD, "txn_datetime": "2024-01-01T10:04:59"}),
        message(**{**GOOD, "age": 34}),
    ]
    rows = decoded_by_offset(spark, values)
    assert [rows[i]["amount"] for i in range(3)] == [None, None, None]
    assert all(rows[i]["card_no"] == GOOD["card_no"] for i in range(6))
    assert rows[3]["txn_datetime"] is None
    assert rows[4]["txn_datetime"] == dt.datetime(2024, 1, 1, 10, 4, 59)
    assert rows[5]["age"] == "34"


def test_field_names_are_case_sensitive_and_extra_keys_ignored(spark):
    odd = {k: v for k, v in GOOD.items() if k not in ("card_no", "amount")}
    odd.update({"Card_No": "5555555555554444", "Amount": 7, "device": "x", "note": "n" * 10_000})
    row = decoded_by_offset(spark, [message(**odd)])[0]
    assert row["card_no"] is None and row["amount"] is None
    assert row["state"] == "Kerala"


def test_unreadable_values_give_all_nulls(spark):
    wrapped = '"' + message(**GOOD).decode().replace('"', '\\"') + '"'
    values = [b'{"card_no": "55', b"heartbeat", b"[1, 2]", wrapped, b"", None, b"null"]
    rows = decoded_by_offset(spark, values)
    for i in range(len(values)):
        assert all(rows[i][f] is None for f in GOOD), i


def test_wrapped_message_decodes_like_plain_when_unwrapping(spark):
    plain = message(**GOOD).decode()
    wrapped = '"' + plain.replace('"', '\\"') + '"'
    rows = decoded_by_offset(spark, [plain, wrapped], unwrap=True)
    assert rows[0].asDict() | {"offset": 1} == rows[1].asDict()


def test_stored_copies_count_once_but_retries_count_again(spark):
    one = topic_rows(spark, [message(**GOOD)])
    copy = topic_rows(spark, [message(**GOOD)])
    retry = topic_rows(spark, [message(**GOOD)], start_offset=1)
    records = distinct_records(one.unionByName(copy).unionByName(retry).select("partition", "offset", "value"))
    assert records.count() == 2


def test_indicators_are_exact_and_never_null(spark):
    genders = ["M", "F", "m", "F ", "U", None]
    tiers = ["Gold", "gold", "Gold ", "Signature", None, "Platinum"]
    values = [message(**{**GOOD, "gender": g, "card_type": t}) for g, t in zip(genders, tiers)]
    df = with_tier_flags(with_gender_flags(decode_transactions(topic_rows(spark, values))))
    rows = {r["offset"]: r for r in df.collect()}
    assert [(rows[i]["Male"], rows[i]["Female"]) for i in range(6)] == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0), (0, 0)]
    assert [rows[i]["Gold"] for i in range(6)] == [1, 0, 0, 0, 0, 0]
    assert rows[3]["Signature"] == 1 and rows[5]["Platinum"] == 1
    assert all(rows[i][c] is not None for i in range(6) for c in ("Male", "Female", "Silver"))


def test_output_names_rename_without_leaving_lower_case_twins(spark):
    df = output_names(decode_transactions(topic_rows(spark, [message(**GOOD)])), keep=["partition", "offset"])
    assert df.columns == ["partition", "offset", "Card_no", "Card_type", "State", "Expense_type", "Amount", "Revenue"]
    row = df.first()
    assert row["Amount"] == row["Revenue"] == 200


def test_feed_message_layout(spark):
    values = [message(**GOOD), b"not json"]
    rows = {r["offset"]: r for r in feed_messages(decode_transactions(topic_rows(spark, values)),
                                                   keep=["offset"]).collect()}
    assert rows[0]["key"] == "5555555555554444"
    assert rows[0]["value"] == ('{"Datetime":"2024-01-01T10:04:59.000Z","Male":0,"Female":1,"Platinum":0,'
                                '"Silver":0,"Gold":1,"Signature":0,"State":"Kerala","Revenue":200,'
                                '"Expense_type":"Fuel"}')
    assert rows[1]["key"] is None
    assert rows[1]["value"] == '{"Male":0,"Female":0,"Platinum":0,"Silver":0,"Gold":0,"Signature":0}'


def test_feed_message_keeps_non_ascii_and_escapes_quotes(spark):
    values = [message(**{**GOOD, "state": 'Jammu & "Kashmir" é'})]
    value = feed_messages(decode_transactions(topic_rows(spark, values))).first()["value"]
    assert '"State":"Jammu & \\"Kashmir\\" é"' in value


def test_producer_message_round_trips(spark):
    decoded = decode_transactions(topic_rows(spark, [message(**GOOD)]))
    encoded = transaction_messages(decoded, keep=["partition", "offset"])
    again = decode_transactions(encoded.select("partition", "offset", "value"))
    assert again.drop("partition", "offset").first().asDict() == decoded.drop("partition", "offset").first().asDict()
    text = encoded.first()["value"].decode()
    assert '"age":"34"' in text and '"amount":200' in text and '"txn_datetime":"2024-01-01 10:04:59"' in text


def test_a_value_must_be_exactly_one_json_value(spark):
    # Deliberately broken messages, made up for the test.
    good = message(**GOOD)
    broken = [good + b" trailing", good + good, good + b"," + good, good + b"]", good + b"] x",
              good + b"," + good + b"] ", good + b',"w":0} ']
    rows = decoded_by_offset(spark, [b"\t" + good + b"\n", *broken])
    assert rows[0]["card_no"] == GOOD["card_no"]
    assert all(rows[i][f] is None for i in range(1, 8) for f in GOOD)
