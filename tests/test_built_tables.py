"""What jobs leave in the tables that they build."""

from __future__ import annotations
from cardpulse.plans import quality


def test_clean_records_keep_their_raw_value(spark, small_tables, tmp_path):
    quality.decode_quarantine(spark, small_tables, f"{tmp_path}/judged")
    clean = spark.read.parquet(f"{tmp_path}/judged").where("outcome = 'clean'").select("partition", "offset", "value")
    records = spark.read.parquet(f"{small_tables}/txn_topic.parquet").select("partition", "offset", "value").distinct()
    assert 0 < clean.count() == clean.join(records, ["partition", "offset", "value"]).count()
