"""Feed losses are reported once their window closes, and corrected by late messages."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from cardpulse.operators.decode import decode_transactions
from cardpulse.operators.enrich import feed_messages
from cardpulse.sources.topics import read_topic_stream
from cardpulse.streaming import jobs, losses

from helpers import message, topic_rows

NOON = dt.datetime(2024, 1, 1, 12)


def test_a_withheld_message_is_reported_when_its_window_closes(spark, tmp_path):
    raw, feed, sent = str(tmp_path / "raw"), str(tmp_path / "feed"), [0]

    def arrive(minute, withheld=(), late=()):
        """Two made-up transactions of that minute; the feed gets its messages but for those withheld."""
        at = NOON + dt.timedelta(minutes=minute)
        values = [message(card_no="c", amount=minute * 10 + i, txn_datetime=str(at)) for i in range(2)]
        rows = topic_rows(spark, values, start_offset=sent[0], broker_time=at)
        rows.write.mode("append").parquet(raw)
        kept = [v for i, v in enumerate(values) if i not in withheld] + list(late)
        messages = feed_messages(decode_transactions(topic_rows(spark, kept))).collect()
        topic_rows(spark, [m.value for m in messages], keys=[m.key.encode() for m in messages], start_offset=sent[0],
                   broker_time=at).write.mode("append").parquet(feed)
        sent[0] += 10
        jobs.run_until_done(losses.start_feed_loss_alerts(
            read_topic_stream(spark, "raw", path=raw), read_topic_stream(spark, "feed", path=feed), str(tmp_path / "alerts"),
            str(tmp_path / "ck"), available_now=True))
        return values

    def reported(close_all=False):
        rows = losses.reported_losses(spark, str(tmp_path / "alerts"), str(tmp_path / "ck"), close_all)
        return sorted(((r.window_start - NOON).seconds // 60, r.messages, r.missing) for r in rows.collect())

    first = arrive(1, withheld=[1])
    assert reported() == [] and reported(close_all=True) == [(0, 2, 1)]
    arrive(14, withheld=[0, 1])
    assert reported() == []
    arrive(16)
    assert reported() == [(0, 2, 1)]
    arrive(17, late=first[1:])
    assert reported() == [] and reported(close_all=True) == [(10, 2, 2)]
    arrive(40)
    assert reported() == [(10, 2, 2)]


def test_matched_messages_are_stored_as_one_row_per_window(spark, tmp_path):
    raw, feed, counts = str(tmp_path / "raw"), str(tmp_path / "feed"), str(tmp_path / "ck-counts")

    def arrive(first, times, withheld):
        """Made-up transactions of one card; the feed lacks the first ``withheld`` of them."""
        values = [message(card_no="c", amount=i % 20, txn_datetime=time) for i, time in enumerate(times)]
        topic_rows(spark, values, start_offset=first).write.mode("append").parquet(raw)
        sent = feed_messages(decode_transactions(topic_rows(spark, values))).collect()[withheld:]
        topic_rows(spark, [m.value for m in sent], keys=[m.key.encode() for m in sent], start_offset=first).write.mode("append").parquet(feed)
        jobs.run_until_done(losses.start_feed_loss_alerts(
            read_topic_stream(spark, "raw", path=raw), read_topic_stream(spark, "feed", path=feed), str(tmp_path / "alerts"),
            str(tmp_path / "ck"), available_now=True))
        rows = losses.reported_losses(spark, str(tmp_path / "alerts"), str(tmp_path / "ck"), close_all=True).collect()
        return [(r.window_start, r.messages, r.missing) for r in rows]

    # The last time has a year that the feed's text can't give back, so it belongs to no window.
    assert arrive(0, [str(NOON)] * 20 + ["+10000-01-01 00:00:00"], withheld=1) == [(NOON, 20, 1)]
    assert spark.read.parquet(counts).where("window_start IS NOT NULL").count() == 2
    # The same messages again: one was matched before and is missing now.
    assert arrive(100, [str(NOON)] * 2, withheld=2) == [(NOON, 22, 3)]


def test_messages_are_compared_by_a_short_digest_and_kept_as_text(spark):
    """Made-up records: one message called for twice and fed once, one without a card, one that is no JSON."""
    values = [message(card_no="c", amount=1, txn_datetime=str(NOON))] * 2 + [message(txn_datetime=str(NOON)), "no message"]
    wanted = topic_rows(spark, values)
    sent = feed_messages(decode_transactions(wanted)).collect()[1:]
    feed = topic_rows(spark, [m.value for m in sent], keys=[m.key and m.key.encode() for m in sent])
    sides = losses.message_sides(wanted, feed)
    assert {len(r.message) for r in sides.collect()} == {32}
    rows = losses.message_counts(sides).collect()
    assert sorted((str(r.window_start), r.wanted, r.fed) for r in rows) == [(str(NOON), 1, 1), (str(NOON), 2, 1), ("None", 1, 1)]
    different = [r.message for r in rows if r.wanted != r.fed]
    key_and_value = json.dumps({"key": "c", "value": sent[0].value}, separators=(",", ":"))
    assert different == [hashlib.sha256(key_and_value.encode()).hexdigest()]
