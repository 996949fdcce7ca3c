"""Statements and the ranking of cards against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardpulse.operators.statements import revenue_ranking, statement_lines
from cardpulse.plans import statements as jobs

from rowcompare import assert_same_rows, duck_for

CASES = {
    "card_statement_lines": (jobs.card_statement_lines, jobs.STATEMENT_LINES_SQL),
    "card_revenue_ranking": (jobs.card_revenue_ranking, jobs.REVENUE_RANKING_SQL),
}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, folder, spark, request):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("bucket", ["7 minutes", "1 day"])
def test_statement_of_a_busy_card_equals_brute_force(spark, bucket):
    rng, start = random.Random(3), dt.datetime(2024, 1, 30)
    rows = [(rng.randrange(3), i, rng.choice(["hot", "hot", "hot", "b"]), start + dt.timedelta(minutes=rng.randrange(6000)),
             rng.randrange(-500, 2**31 - 1)) for i in range(3000)]
    found = statement_lines(spark.createDataFrame(
        rows, "partition int, offset long, card_no string, txn_datetime timestamp, amount int"), bucket)
    expected, so_far = set(), {}
    for partition, offset, card, time, amount in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        line, spent = so_far.get((card, time.month), (0, 0))
        so_far[card, time.month] = line + 1, spent + amount
        expected.add((partition, offset, dt.date(2024, time.month, 1), line + 1, spent + amount))
    assert {(r.partition, r.offset, r.month, r.line, r.month_to_date) for r in found.collect()} == expected


@pytest.mark.parametrize("amounts", [
    [random.Random(4).choice([0, 7, -3, 2**40, -2**35, i * i, -i]) for i in range(900)], [5, -5, 0], [0], []])
@pytest.mark.parametrize("digit_bits", [3, 16])
def test_ranking_equals_brute_force(spark, amounts, digit_bits):
    totals = spark.createDataFrame([(f"c{i}", 1, a) for i, a in enumerate(amounts)], "card_no string, transactions long, Amount long")
    everything = sum(amounts)
    for row in revenue_ranking(totals, digit_bits).collect():
        amount = amounts[int(row.card_no[1:])]
        assert row.rank == 1 + sum(a > amount for a in amounts)
        assert row.leading_share == (sum(a for a in amounts if a >= amount) / everything if everything else None)
    assert revenue_ranking(totals, digit_bits).count() == len(amounts)
