"""Plan properties the jobs rely on at scale, checked with explain()."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cardpulse.plans import feed, quality, transactions


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


TOPIC_JOBS = {
    "window_report": transactions.window_report,
    "windowed_spend": transactions.windowed_spend,
    "hourly_state_spend": transactions.hourly_state_spend,
    "lateness_profile": transactions.lateness_profile,
    "distinct_cards_per_window": transactions.distinct_cards_per_window,
    "tier_mix_per_state_day": transactions.tier_mix_per_state_day,
    "late_revisions": transactions.late_revisions,
    "card_activity_gaps": transactions.card_activity_gaps,
    "card_velocity_alerts": transactions.card_velocity_alerts,
    "state_day_summary": transactions.state_day_summary,
    "expense_mix_per_tier": transactions.expense_mix_per_tier,
    "merchant_hour_profile": transactions.merchant_hour_profile,
    "feed_report_reconciliation": transactions.feed_report_reconciliation,
    "keyed_json_encode": transactions.keyed_json_encode,
    "merchant_payment_totals": transactions.merchant_payment_totals,
    "amount_range_check": quality.amount_range_check,
    "message_card_mismatch": quality.message_card_mismatch,
    "dynamic_json_decode": feed.dynamic_json_decode,
    "card_daily_spend": transactions.card_daily_spend,
    "distinct_cards_per_state_day": transactions.distinct_cards_per_state_day,
    "state_expense_totals": transactions.state_expense_totals,
    "transaction_json_encode": transactions.transaction_json_encode,
    "feed_consistency_check": quality.feed_consistency_check,
    "feed_window_totals": feed.feed_window_totals,
}


@pytest.mark.parametrize("name", sorted(TOPIC_JOBS))
def test_no_sort_based_dedupe_and_pruned_scan(name, spark, small_tables):
    plan = formatted_plan(TOPIC_JOBS[name](spark, small_tables))
    assert "SortAggregate" not in plan
    schemas = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "value:binary" in s]
    assert schemas and all(len(s.split(",")) <= 4 for s in schemas)


@pytest.mark.parametrize("name", sorted(TOPIC_JOBS))
def test_messages_are_not_parsed_in_a_pushed_down_filter(name, spark, small_tables):
    plan = formatted_plan(TOPIC_JOBS[name](spark, small_tables))
    filters = re.findall(r"\(\d+\) Filter.*?\nCondition : ([^\n]*)", plan, re.S)
    assert not any("from_json" in f or "parse_json" in f for f in filters)


def test_report_aggregates_combine_before_the_shuffle(spark, small_tables):
    plan = formatted_plan(transactions.window_report(spark, small_tables))
    assert "partial_sum" in plan
