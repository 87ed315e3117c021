"""JDBC paths against an embedded in-memory Derby database (no server)."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import functions as F
from tripwire.streaming.detectors import publish_to_jdbc

DRIVER = ("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")


def _db():
    return f"jdbc:derby:memory:tw{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_publish_skips_replayed_batches(spark):
    url = _db()
    publish = publish_to_jdbc(url, "ABNORMAL_BEHAVIOR", {"driver": DRIVER[1]}, batch_size=500)
    batch = spark.range(1200).select(F.col("id").alias("user_id"), F.lit(3).alias("total_orders"))
    publish(batch, 0)
    publish(batch, 0)
    publish(batch.limit(10), 1)
    out = spark.read.format("jdbc").options(url=url, dbtable="ABNORMAL_BEHAVIOR",
                                            driver=DRIVER[1]).load()
    assert out.count() == 1210
