"""One card carries a third of all messages: results still equal a brute-force computation."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from cardpulse.operators import reports
from cardpulse.operators.decode import decode_transactions

from helpers import message, topic_rows

HOLDER = dict(age="30", gender="M", card_type="Gold", city="C", state="S")


def build(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Made-up card numbers for the test; every third message uses the hot card.
        card = "hot" if i % 3 == 0 else f"c{rnd.randrange(200)}"
        day = 1 + rnd.randrange(3)
        rows.append(dict(card_no=card, **HOLDER, txn_datetime=f"2024-01-0{day} 1{rnd.randrange(10)}:00:00",
                         amount=rnd.randrange(1, 1000), expense_type="Fuel"))
    values = [message(**r) for r in rows]
    # Stored copies of a few records, all of the hot card.
    copies = topic_rows(spark, values[:30])
    return rows, topic_rows(spark, values).unionByName(copies)


def test_daily_spend_and_distinct_cards_with_a_hot_card(spark):
    rows, topic = build(spark)
    decoded = decode_transactions(topic)
    spend = {(r["card_no"], r["day"]): (r["transactions"], r["Amount"], r["max_amount"])
             for r in reports.card_daily_spend(decoded).collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        key = (r["card_no"], dt.date.fromisoformat(r["txn_datetime"][:10]))
        expected[key][0] += 1
        expected[key][1] += r["amount"]
        expected[key][2] = max(expected[key][2], r["amount"])
    assert spend == {k: tuple(v) for k, v in expected.items()}
    per_day = {r["day"]: r["cards"] for r in reports.distinct_cards_per_state_day(decoded).collect()}
    cards_by_day = defaultdict(set)
    for r in rows:
        cards_by_day[dt.date.fromisoformat(r["txn_datetime"][:10])].add(r["card_no"])
    assert per_day == {d: len(c) for d, c in cards_by_day.items()}
