"""Spend reports on a small hand-built case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardpulse.operators import reports
from cardpulse.operators.decode import decode_transactions
from cardpulse.tables import read_table

from helpers import message, topic_rows


def txn(gender, card_type, state, time, amount):
    # Made-up transactions for the test.
    return message(card_no="5555555555554444", age="30", gender=gender, card_type=card_type, city="C",
                   state=state, txn_datetime=time, amount=amount, expense_type="Fuel", txn_type="Swipe",
                   merchant="M1", payment_type="P1")


CASE = [
    txn("M", "Gold", "Kerala", "2024-01-01 10:00:00", 100),
    txn("F", "Gold", "Kerala", "2024-01-01 10:04:59", 200),
    txn("M", "Gold", "Kerala", "2024-01-01 10:05:00", 300),
    txn("F", "Silver", "Jammu & Kashmir", "2024-01-01 10:02:00", 400),
    txn("F", "Silver", "Jammu & Kashmir", "2024-01-01 18:00:00", 500),
    txn("M", "Gold", "Kerala", "2024-01-01 10:01:00", 50),
    txn("m", "Gold", "Kerala", "2024-01-01 10:03:00", 7),
    txn("M", None, "Delhi", "2024-01-01 10:00:00", None),
    txn("M", "Gold", "Kerala", None, 999),
]

EXPECTED = {
    ("2024-01-01 10:00:00", "2024-01-01 10:05:00", "Gold", "Kerala", 2, 1, 357),
    ("2024-01-01 10:05:00", "2024-01-01 10:10:00", "Gold", "Kerala", 1, 0, 300),
    ("2024-01-01 10:00:00", "2024-01-01 10:05:00", "Silver", "Jammu & Kashmir", 0, 1, 400),
    ("2024-01-01 18:00:00", "2024-01-01 18:05:00", "Silver", "Jammu & Kashmir", 0, 1, 500),
    ("2024-01-01 10:00:00", "2024-01-01 10:05:00", None, "Delhi", 1, 0, None),
}


def test_five_minute_report(spark):
    report = reports.spend_report(decode_transactions(topic_rows(spark, CASE)))
    assert report.columns == reports.REPORT_COLUMNS
    assert {tuple(r) for r in report.collect()} == EXPECTED


def test_hourly_state_spend_counts_transactions(spark):
    hourly = reports.hourly_state_spend(decode_transactions(topic_rows(spark, CASE)))
    rows = {(r["window_start"], r["State"]): r for r in hourly.collect()}
    kerala = rows[(dt.datetime(2024, 1, 1, 10), "Kerala")]
    assert (kerala["transactions"], kerala["totalMale"], kerala["totalFemale"], kerala["Amount"]) == (5, 3, 1, 657)


def test_distinct_cards_per_state_day_is_exact(spark):
    # Made-up card numbers for the test.
    rows = [message(card_no=c, gender=g, state="S", txn_datetime="2024-01-01 10:00:00", amount=1)
            for c, g in [("a", "M"), ("a", "M"), ("b", "F"), ("c", "M"), ("c", "F"), (None, "M")]]
    out = reports.distinct_cards_per_state_day(decode_transactions(topic_rows(spark, rows))).first()
    assert (out["transactions"], out["cards"], out["male_cards"], out["female_cards"]) == (6, 3, 2, 2)


def test_hot_card_daily_spend(spark):
    hot = [message(card_no="hot", txn_datetime=f"2024-01-0{1 + i % 2} 10:00:00", amount=i) for i in range(200)]
    cold = [message(card_no="cold", txn_datetime="2024-01-01 10:00:00", amount=None)]
    out = {(r["card_no"], r["day"]): r for r in
           reports.card_daily_spend(decode_transactions(topic_rows(spark, hot + cold))).collect()}
    day1 = out[("hot", dt.date(2024, 1, 1))]
    assert day1["transactions"] == 100 and day1["Amount"] == sum(range(0, 200, 2)) and day1["max_amount"] == 198
    cold_row = out[("cold", dt.date(2024, 1, 1))]
    assert cold_row["Amount"] is None and cold_row["max_amount"] is None


def test_approximate_distinct_cards_stay_close_and_capped(spark):
    rows = [message(card_no=f"c{i % 500}", card_type="Gold", state="S",
                    txn_datetime="2024-01-01 10:00:00", amount=1) for i in range(2000)]
    rows += [message(card_no="solo", card_type="Gold", state="T", txn_datetime="2024-01-01 10:00:00", amount=1)]
    out = {r["State"]: r for r in reports.distinct_cards_per_window(decode_transactions(topic_rows(spark, rows))).collect()}
    assert out["S"]["transactions"] == 2000 and abs(out["S"]["cards"] - 500) <= 25
    assert out["T"]["cards"] == 1


def test_feed_reconciliation_shows_lost_and_extra_messages(spark):
    from cardpulse.operators.feed import feed_window_totals
    raw_rows = decode_transactions(topic_rows(spark, [txn("M", "Gold", "K", "2024-01-01 10:00:00", 10),
                                                      txn("F", "Gold", "K", "2024-01-01 10:01:00", 5),
                                                      txn("F", "Gold", "L", "2024-01-01 10:01:00", 7)]))
    raw = (raw_rows.groupBy(reports.tumbling_window(raw_rows.txn_datetime, "5 minutes").alias("w"),
                            raw_rows.state.alias("State"), raw_rows.expense_type.alias("Expense_type"))
           .agg({"*": "count", "amount": "sum"})
           .selectExpr("w.start AS window_start", "State", "Expense_type", "`count(1)` AS transactions",
                       "CAST(`sum(amount)` AS BIGINT) AS Revenue"))
    feed = topic_rows(spark, ['{"Datetime":"2024-01-01T10:00:00.000Z","State":"K","Revenue":10,"Expense_type":"Fuel"}',
                              '{"Datetime":"2024-01-01T10:02:00.000Z","State":"M","Revenue":1,"Expense_type":"Fuel"}'],
                      topic="txn-enriched")
    out = {r["State"]: r for r in reports.feed_reconciliation(raw, feed_window_totals(feed)).collect()}
    assert (out["K"]["transaction_gap"], out["K"]["revenue_gap"]) == (-1, -5)
    assert (out["L"]["feed_transactions"], out["L"]["transaction_gap"]) == (0, -1)
    assert (out["M"]["raw_transactions"], out["M"]["transaction_gap"], out["M"]["revenue_gap"]) == (0, 1, 1)


def test_velocity_alerts_across_midnight(spark):
    times = ["2024-01-01 23:52:00", "2024-01-01 23:58:00", "2024-01-02 00:01:00", "2024-01-02 00:01:00",
             "2024-01-02 00:20:00"]
    # Made-up card numbers for the test.
    values = [message(card_no="hot", txn_datetime=t, amount=100) for t in times]
    values += [message(card_no="calm", txn_datetime="2024-01-02 00:01:00", amount=1)]
    out = reports.velocity_alerts(decode_transactions(topic_rows(spark, values)), max_transactions=2,
                                  max_amount=10_000).collect()
    assert [(r["card_no"], r["span_end"], r["transactions"], r["Amount"]) for r in out] == [
        ("hot", dt.datetime(2024, 1, 2, 0, 1), 4, 400)]


def test_distinct_cards_stay_within_the_error_bound(spark, many_tables):
    rows = decode_transactions(read_table(spark, many_tables, "txn_topic", spread=True), ["card_no", "card_type", "state", "txn_datetime"])
    group = ["window_start", "Card_type", "State"]
    timed = rows.where("txn_datetime is not null and card_no is not null").withColumn("window_start", F.window("txn_datetime", "5 minutes")["start"])
    exact = {tuple(r)[:3]: r["n"] for r in timed.groupBy(*group).agg(F.countDistinct("card_no").alias("n")).collect()}
    found = {tuple(r)[:3]: r["cards"] for r in reports.distinct_cards_per_window(rows).collect()}
    assert found.keys() == exact.keys()
    errors = sorted(abs(found[k] - n) / n for k, n in exact.items())
    assert errors[-1] <= 0.15 and errors[int(0.95 * len(errors))] <= 0.05
