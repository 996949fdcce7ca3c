"""Card sessions and test-charge alerts: any order and split of arrival gives the batch result."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardpulse.operators.decode import decode_transactions
from cardpulse.operators import bursts
from cardpulse.plans import streams

from helpers import message, topic_rows
from rowcompare import assert_same_rows, duck_for

CASES = {
    "card_sessions": (streams.stream_card_sessions, streams.CARD_SESSIONS_SQL),
    "test_charge_alerts": (streams.stream_test_charges, streams.TEST_CHARGES_SQL),
}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, folder, spark, request):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, path), duck_for(path), sql)


def test_any_arrival_gives_the_same_sessions_and_alerts(spark, tmp_path):
    """Made-up transactions of few cards in random order, a file per trigger; the second run resumes."""
    rng, start = random.Random(3), dt.datetime(2024, 1, 1, 9)
    values = [message(card_no=rng.choice(["hot", "hot", "a", "b"]), amount=rng.choice([1, 500, 501, 10_000, 20_000, None]),
                      txn_datetime=str(start + dt.timedelta(seconds=300 * rng.randrange(80) + rng.randrange(2)))) for _ in range(160)]
    table = str(tmp_path / "txn_topic.parquet")

    def arrive(a, b):
        for i in range(a, b, 40):
            topic_rows(spark, values[i:i + 40], start_offset=i).coalesce(1).write.mode("append").parquet(table)

    everything = decode_transactions(topic_rows(spark, values))
    for job, batch in ((streams.stream_card_sessions, bursts.card_sessions(everything)),
                       (streams.stream_test_charges, bursts.test_charge_alerts(everything))):
        if job is streams.stream_card_sessions:
            arrive(0, 80)
            job(spark, str(tmp_path), out_dir=str(tmp_path / job.__name__), max_per_trigger=1)
            arrive(80, 160)
        found = job(spark, str(tmp_path), out_dir=str(tmp_path / job.__name__), max_per_trigger=1)
        expected = sorted(map(tuple, batch.select(found.columns).collect()))
        assert expected and sorted(map(tuple, found.collect())) == expected


def test_alerts_read_the_charges_twice_and_count_tests_of_the_slot_before(spark, tmp_path):
    """Made-up charges around a full hour: a repeated one, and some without card or amount."""
    hour = dt.datetime(2024, 1, 1, 10)
    rows = [("a", -60, 5), ("a", -60, 5), ("a", 0, 10_000), ("a", 0, 10_000), ("a", 540, 20_000), ("a", 541, 20_000),
            ("b", -30, 10_000), ("b", -60, 1), (None, -60, 5), (None, 0, 10_000), ("a", -10, None)]
    spark.createDataFrame([(0, i, card, hour + dt.timedelta(seconds=s), amount) for i, (card, s, amount) in enumerate(rows)],
                          "partition int, offset bigint, card_no string, txn_datetime timestamp, amount int").write.parquet(str(tmp_path / "c"))
    charges = spark.read.parquet(str(tmp_path / "c"))

    def found(**options):
        return sorted((r.offset, r.test_charges, (r.last_test - hour).total_seconds())
                      for r in bursts.test_charge_alerts(charges, **options).collect())

    assert found() == [(2, 2, -60), (3, 2, -60), (4, 2, -60), (6, 1, -60)]
    assert found(due=F.col("txn_datetime") >= hour) == [(2, 2, -60), (3, 2, -60), (4, 2, -60)]
    plan = bursts.test_charge_alerts(charges)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_a_late_test_charge_reaches_back_one_slot_and_no_further(spark, tmp_path):
    """Made-up charges of one card, a file per trigger; the late one changes alerts in its own hour and the next."""
    table, hour = str(tmp_path / "txn_topic.parquet"), dt.datetime(2024, 1, 1, 10)
    triggers = [[(-3590, 20_000), (-3700, 5), (-200, 5), (-100, 20_000), (100, 20_000)], [(-300, 7)], []]
    for i, charges in enumerate(triggers):
        values = [message(card_no="c", amount=amount, txn_datetime=str(hour + dt.timedelta(seconds=s))) for s, amount in charges]
        topic_rows(spark, [*values, "no message"], start_offset=10 * i).coalesce(1).write.mode("append").parquet(table)
    out = str(tmp_path / "out")
    alerts = streams.stream_test_charges(spark, str(tmp_path), out_dir=out, max_per_trigger=1)
    assert sorted((r.offset, r.test_charges) for r in alerts.collect()) == [(0, 1), (3, 2), (4, 2)]
