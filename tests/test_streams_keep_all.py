"""Streams over folders of files, late centuries and ended runs; exact CSV round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tripwire.sources import topics


def test_orders_are_parsed_once(spark):
    # Made-up messages: a good one, a truncated one and a tombstone.
    values = [b'{"orderId":"o1","userId":" 7 ","orderTime":"2026-03-01T10:00:00.000Z","amount":1.5}', b'{"orderId":', None]
    records = spark.createDataFrame([(b"7", v, "user_orders", 0, i) for i, v in enumerate(values)],
                                    "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp())
    decoded = topics.decode_orders(records)
    assert [(r.order_id, r.user_id) for r in decoded[0].collect()] == [("o1", 7)]
    assert {r.reason for r in decoded[1].collect()} == {"malformed or truncated json", "null value"}
