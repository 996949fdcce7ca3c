"""Analyst jobs and table upkeep against reference SQL and brute force."""

from __future__ import annotations

import hashlib
import hmac
import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from cardpulse.functions.schemas import CARD_FIELDS
from cardpulse.operators.behaviour import spend_segments
from cardpulse.operators.holders import settle_cards
from cardpulse.plans import analysis, upkeep
from cardpulse.plans.transactions import decoded

from rowcompare import assert_same_rows, duck_for

CASES = {
    "traffic_spikes": (analysis.traffic_spikes, analysis.TRAFFIC_SPIKES_SQL),
    "transaction_history_build": (upkeep.transaction_history_build, upkeep.TRANSACTION_HISTORY_SQL),
    "card_table_repair": (upkeep.card_table_repair, upkeep.SETTLED_CARDS_SQL),
}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, folder, spark, request):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), duck_for(path), sql)


def test_history_resumes_without_loss_or_repeats(spark, small_tables, tmp_path):
    first = upkeep.transaction_history_build(spark, small_tables, str(tmp_path)).count()
    again = upkeep.transaction_history_build(spark, small_tables, str(tmp_path))
    assert again.count() == first
    table = spark.read.parquet(f"{tmp_path}/history")
    records = spark.read.parquet(f"{small_tables}/txn_topic.parquet").select("partition", "offset").distinct().count()
    assert table.count() == records + spark.read.parquet(f"{small_tables}/txn_log.parquet").count()
    assert table.where("outcome = 'valid' AND raw IS NOT NULL").count() == 0


def test_latest_message_settles_a_card(spark, tmp_path):
    cards = [("1", 30, "M", "Gold", "A", None), ("1", 31, "M", "Gold", "A", None), ("2", 40, "F", "Gold", "A", "X"),
             ("2", 41, "F", "Gold", "A", "X"), ("3", None, None, None, None, None), ("3", None, None, None, None, None)]
    t = dt.datetime(2024, 1, 1)
    messages = [("1", "31", "M", "Gold", "A", None, t, 0, 5), ("1", "30", "M", "Gold", "A", None, t, 0, 6),
                ("2", "42", "F", "Gold", "A", "X", t, 0, 7)]
    settled, unsettled = settle_cards(
        spark.createDataFrame(cards, "card_no string, age int, gender string, card_type string, city string, state string"),
        spark.createDataFrame(messages, ", ".join(f"{c} string" for c in CARD_FIELDS) + ", timestamp timestamp, partition int, offset long"))
    assert sorted((r.card_no, r.age) for r in settled.collect()) == [("1", 30), ("3", None)]
    assert sorted((r.card_no, r.age) for r in unsettled.collect()) == [("2", 40), ("2", 41)]


def test_quantiles_stay_within_the_rank_error(spark, tables):
    groups = defaultdict(list)
    for r in decoded(spark, tables, ["expense_type", "amount", "txn_datetime"]).collect():
        if r.txn_datetime is not None and r.amount is not None:
            groups[r.expense_type, r.txn_datetime.date()].append(r.amount)
    found = analysis.category_amount_quantiles(spark, tables).collect()
    assert len(found) == len(groups)
    for r in found:
        amounts = np.array(groups[r.Expense_type, r.day])
        assert r.transactions == len(amounts)
        for q, value in ((0.5, r.median_amount), (0.95, r.p95_amount)):
            assert value in amounts and (amounts < value).mean() <= q + 0.01 and (amounts <= value).mean() >= q - 0.01


def test_segments_are_settled_groups_of_profiles(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.dirichlet([30 if i == j else 1 for j in range(4)], 50) for i in range(4)])
    profiles = spark.createDataFrame([(str(i), p.tolist()) for i, p in enumerate(points)], "card_no string, profile array<double>")
    segment = np.array([r.segment for r in sorted(spend_segments(profiles).collect(), key=lambda r: int(r.card_no))])
    assert sorted(np.bincount(segment)) == [50] * 4 and all(len(set(segment[a:a + 50])) == 1 for a in range(0, 200, 50))
    assert spend_segments(profiles.limit(0)).count() == 0


def test_segments_cover_every_spending_card(spark, tables):
    spent = {r.card_no for r in decoded(spark, tables, ["card_no", "expense_type", "amount"]).collect()
             if r.card_no is not None and (r.amount or 0) > 0 and r.expense_type is not None}
    found = analysis.card_spend_segments(spark, tables).collect()
    assert {r.card_no for r in found} == spent and len(found) == len(spent) and {r.segment for r in found} == {0, 1, 2, 3}


def test_export_hides_card_numbers_and_rare_holders(spark, small_tables):
    secret = b"made up for this test"
    rows = {(r.partition, r.offset): r for r in decoded(spark, small_tables).collect()}
    out = analysis.analyst_export(spark, small_tables, secret, k=3).collect()
    assert len(out) == len(rows)

    def details(r):
        age = int(r.age) // 10 * 10 if r.age and r.age.isdigit() and len(r.age) <= 3 else None
        return age, r.gender, r.card_type, r.state

    holders = defaultdict(set)
    for r in rows.values():
        holders[details(r)] |= {r.card_no} - {None}
    for r in out:
        source = rows[r.partition, r.offset]
        token = source.card_no and hmac.new(secret, source.card_no.encode(), hashlib.sha256).hexdigest()
        assert r.card_token == token and r.amount == source.amount
        shown = details(source) if len(holders[details(source)]) >= 3 else (None,) * 4
        assert (r.age_from, r.gender, r.card_type, r.state) == shown
