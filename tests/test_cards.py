"""Card details over time, the totals cube and card sketches against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cardpulse.operators import summaries, versions
from cardpulse.plans import cards as jobs

from rowcompare import assert_same_rows, duck_for

CASES = {
    "card_details_at_transaction": (jobs.card_details_at_transaction, jobs.DETAILS_AT_TRANSACTION_SQL),
    "spend_cube": (jobs.spend_cube, jobs.SPEND_CUBE_SQL),
    "card_history_build": (jobs.card_history_build, jobs.CARD_HISTORY_SQL),
}
DETAILS = "card_no string, age int, gender string, card_type string, city string, state string"


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, folder, spark, request):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), duck_for(path), sql)


def test_details_in_force_equal_brute_force_with_ties_and_a_hot_card(spark):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1)
    numbers = ["hot"] * 5 + ["a", "b", "c", "new"]

    def moment():
        return start + dt.timedelta(seconds=rng.randrange(6000))

    changes = [(i, moment(), rng.choice(numbers), i, None, "Gold", "C", None) for i in range(150)]
    changes += [(1000 + i, t, c, 1000 + i, "F", "Gold", "C", None) for i, (_, t, c, *_) in enumerate(changes[:40])]
    used = [(i, rng.choice([*numbers, "idle", "unclear", "unknown"]), moment()) for i in range(900)]
    used += [(900 + i, c, t) for i, (_, t, c, *_) in enumerate(changes)]
    issued = [(c, 0, "M", "Gold", None, "S") for c in ("hot", "a", "b", "c", "idle", "idle")] + [
        ("unclear", 1, "M", "Gold", "C", "S"), ("unclear", None, "M", "Gold", "C", "S")]
    found = versions.details_at_transaction(
        spark.createDataFrame(used, "id int, card_no string, txn_datetime timestamp"), spark.createDataFrame(issued, DETAILS),
        spark.createDataFrame(changes + changes[:9], f"change_id long, changed_at timestamp, {DETAILS}"), bucket="7 minutes")
    expected = {}
    for i, card, time in used:
        earlier = [(t, n, age) for n, t, c, age, *_ in changes if c == card and t <= time]
        expected[i] = (max(earlier)[2], max(earlier)[0]) if earlier else (0 if card in ("hot", "a", "b", "c", "idle") else None, None)
    assert {r.id: (r.age, r.changed_at) for r in found.collect()} == expected


def card_use(spark, n=6000):
    """Made-up use of cards in two states over four days, with a hot card, null cards and null states."""
    rng = random.Random(8)
    rows = [(rng.choice([None, "hot", "hot", "hot", f"c{int(rng.expovariate(0.01))}", f"c{i % 1500}"]), rng.choice(["S", "T", None]),
             dt.datetime(2024, 1, rng.randrange(1, 5), 12) if i % 50 else None, rng.choice(["M1", None])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "card_no string, state string, txn_datetime timestamp, merchant string")


def test_stored_days_answer_any_span(spark):
    rows, table = card_use(spark)
    days = [(dt.date(2024, 1, a), dt.date(2024, 1, b)) for a in range(1, 5) for b in range(a, 6)]
    found = summaries.distinct_cards_in_spans(summaries.card_day_summaries(table), spark.createDataFrame(days, "first_day date, last_day date"))
    expected = defaultdict(list)
    for card, state, time, _ in rows:
        for first, last in days:
            if time and first <= time.date() <= last:
                expected[first, last, state].append(card)
    got = {(r.first_day, r.last_day, r.State): r for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, used in expected.items():
        exact = len(set(used) - {None})
        assert got[key].transactions == len(used) and abs(got[key].cards - exact) <= max(1, 0.05 * exact)


def test_spans_of_the_job(spark, small_tables):
    found = jobs.distinct_cards_any_range(spark, small_tables, [("2000-01-01", "2100-01-01")]).collect()
    by_day = jobs.distinct_cards_any_range(spark, small_tables).collect()
    last = max(r.last_day for r in by_day)
    assert {(r.State, r.transactions, r.cards) for r in found} == {(r.State, r.transactions, r.cards) for r in by_day if r.last_day == last}


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_frequent_cards_keep_the_error_bound(spark, share):
    rows, table = card_use(spark, 20_000)
    counts = {m: Counter(c for c, _, _, n in rows if n == m and c) for m in ("M1", None)}
    found = {(r.merchant, r.card_no): r for r in summaries.frequent_cards(table.repartition(7), share).collect()}
    for merchant, used in counts.items():
        total = used.total()
        for card, n in used.items():
            row = found.get((merchant, card))
            assert row or n < share * total
            assert not row or (n >= 0.9 * share * total and abs(row.transactions - n) <= 0.1 * share * total
                               and row.merchant_transactions == total)
