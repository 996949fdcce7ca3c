"""Every job that has reference SQL returns exactly the SQL's rows on the sf0.01 tables."""

from __future__ import annotations

import pytest
from cardpulse.plans import quality as qa
from cardpulse.plans import transactions as tx

from rowcompare import assert_same_rows, duck_for

CASES = {
    "json_decode": (tx.json_decode, tx.JSON_DECODE_SQL),
    "conform_columns": (tx.conformed_columns, tx.CONFORMED_COLUMNS_SQL),
    "event_time": (tx.event_time, tx.EVENT_TIME_SQL),
    "gender_flags": (tx.gender_flags, tx.GENDER_FLAGS_SQL),
    "tier_flags": (tx.tier_flags, tx.TIER_FLAGS_SQL),
    "output_names": (tx.output_names, tx.OUTPUT_NAMES_SQL),
    "window_report": (tx.window_report, tx.FIVE_MINUTE_SPEND_REPORT_SQL),
    "windowed_spend": (tx.windowed_spend, tx.WINDOWED_SPEND_SQL),
    "hourly_state_spend": (tx.hourly_state_spend, tx.HOURLY_STATE_SPEND_SQL),
    "state_expense_totals": (tx.state_expense_totals, tx.STATE_EXPENSE_TOTALS_SQL),
    "merchant_payment_totals": (tx.merchant_payment_totals, tx.MERCHANT_PAYMENT_TOTALS_SQL),
    "card_daily_spend": (tx.card_daily_spend, tx.CARD_DAILY_SPEND_SQL),
    "distinct_cards_per_state_day": (tx.distinct_cards_per_state_day, tx.DISTINCT_CARDS_PER_STATE_DAY_SQL),
    "lateness_profile": (tx.lateness_profile, tx.LATENESS_PROFILE_SQL),
    "tier_mix_per_state_day": (tx.tier_mix_per_state_day, tx.TIER_MIX_SQL),
    "late_revisions": (tx.late_revisions, tx.LATE_REVISIONS_SQL),
    "card_activity_gaps": (tx.card_activity_gaps, tx.CARD_ACTIVITY_SQL),
    "card_velocity_alerts": (tx.card_velocity_alerts, tx.CARD_VELOCITY_ALERTS_SQL),
    "state_day_summary": (tx.state_day_summary, tx.STATE_DAY_SUMMARY_SQL),
    "expense_mix_per_tier": (tx.expense_mix_per_tier, tx.EXPENSE_MIX_SQL),
    "merchant_hour_profile": (tx.merchant_hour_profile, tx.MERCHANT_HOUR_PROFILE_SQL),
    "keyed_json_encode": (tx.keyed_json_encode, tx.KEYED_FEED_MESSAGES_SQL),
    "wrapped_json_decode": (tx.wrapped_json_decode, tx.UNWRAPPED_TABLE_FIELDS_SQL),
    "topic_replay_decode": (tx.topic_replay_decode, tx.UNWRAPPED_TABLE_FIELDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, spark, tables, duck):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), duck, sql)


QUALITY_CASES = {
    "unique_key_gate": (qa.unique_key_gate, qa.UNIQUE_KEY_GATE_SQL),
    "card_duplicates_report": (qa.card_duplicates_report, qa.CARD_DUPLICATES_SQL),
    "card_city_mismatch": (qa.card_city_mismatch, qa.CARD_CITY_MISMATCH_SQL),
    "expense_range_parse": (qa.expense_range_parse, qa.EXPENSE_RANGES_SQL),
    "amount_range_check": (qa.amount_range_check, qa.AMOUNT_RANGE_CHECK_SQL),
    "message_card_mismatch": (qa.message_card_mismatch, qa.MESSAGE_CARD_MISMATCH_SQL),
    "topic_offset_gaps": (qa.topic_offset_gaps, qa.TOPIC_OFFSET_GAPS_SQL),
    "retry_suspects": (qa.retry_suspects, qa.RETRY_SUSPECTS_SQL),
    "card_check_digit": (qa.card_check_digit, qa.CARD_CHECK_DIGIT_SQL),
    "card_luhn_audit": (qa.card_luhn_audit, qa.CARD_LUHN_AUDIT_SQL),
    "decode_quarantine": (qa.decode_quarantine, qa.DECODE_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(QUALITY_CASES))
def test_audit_matches_reference_sql(name, spark, tables, duck):
    job, sql = QUALITY_CASES[name]
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return duck_for(odd_tables)


ZONED_CASES = ["lateness_profile", "late_revisions", "retry_suspects", "topic_replay", "feed_window_totals",
               "window_report", "card_daily_spend"]
