"""Streams that keep events by blocks of windows: few state rows, the same windows as in batch."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tripwire.plans import windows
from tripwire.streaming import detectors


def test_activity_windows_at_the_end_of_input_are_emitted(spark, tmp_path):
    # Made-up rows of two users; the last three lie behind the watermark's reach.
    times = ["10:00:00", "10:04:59", "10:29:59.999999", "10:31:00", "12:00:00", "12:05:00", "12:05:00"]
    rows = [(i + 1, str(7 + i % 2 * (i < 4)), f"2026-03-01 {t}", "1.5", "2.0") for i, t in enumerate(times)]
    spark.createDataFrame(rows, "row_id long, user_id string, swim_time string, amount string, depth string").withColumn(
        "inserted_at", F.current_timestamp()).write.parquet(str(tmp_path / "activity_rows.parquet"))
    want = windows.abnormal_activity(spark, str(tmp_path))
    got = detectors.stream_abnormal_activity(spark, str(tmp_path), folder=str(tmp_path / "run"))
    assert want.count() > 0
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)
