"""Builders of small topic tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from cardpulse.functions.schemas import TOPIC_RECORD_SCHEMA

BROKER_TIME = dt.datetime(2024, 1, 1, 12, 0, 0)


def message(**fields) -> bytes:
    """A transaction message encoded the way the producer writes it."""
    return json.dumps(fields).encode("utf-8")


def topic_rows(spark, values, topic="txn-raw", partition=0, start_offset=0, keys=None, broker_time=BROKER_TIME):
    """A topic table holding ``values`` (bytes, text or None) at consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, str):
            v = v.encode("utf-8")
        key = keys[i] if keys else None
        rows.append((key, v, topic, partition, start_offset + i, broker_time, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
