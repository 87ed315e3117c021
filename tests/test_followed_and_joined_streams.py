"""Streams that follow a table, join each other, hold windows open and drop late rows; numbered lines."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tripwire.operators import state as S
from tripwire.plans import windows
from tripwire.sources.lines import numbered_lines
from tripwire.streaming import detectors


def order_records(spark, times, first_offset=0):
    """Made-up order messages of user 7, one for each time of day."""
    rows = [(b"7", json.dumps({"orderId": f"o{first_offset + i}", "userId": "7", "orderTime": f"2026-03-01T{t}:00.000Z",
                               "amount": 1.5, "currency": "EUR"}).encode(), "user_orders", 0, first_offset + i, datetime(2026, 3, 1), 0)
            for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestamp_type int")


def test_abnormal_activity_follows_the_table(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/activity_rows.parquet")
    table = str(tmp_path / "tables" / "activity_rows.parquet")
    cut = raw.agg(F.percentile_approx("row_id", 0.5)).first()[0]
    raw.where(F.col("row_id") <= cut).write.parquet(table)
    detectors.stream_abnormal_activity(spark, str(tmp_path / "tables"), folder=str(tmp_path / "run"), last=False)
    raw.where(F.col("row_id") > cut).write.mode("append").parquet(table)
    got = detectors.stream_abnormal_activity(spark, str(tmp_path / "tables"), folder=str(tmp_path / "run"))
    key = ["user_id", "windows_start"]
    want = windows.abnormal_activity(spark, odd).select(*key, F.col("total_orders").alias("most"))
    assert got.count() == got.select(*key).distinct().count() > 0
    assert got.join(want, key).where("total_orders <= most").count() == got.count()


@pytest.mark.parametrize("split", ["16b", "7b", "1m"])
def test_lines_are_numbered_across_splits(spark, tmp_path, split):
    texts = {"a.txt": "﻿head\r\n\nlong " + "x" * 60 + "\n  two parts \nlast", "b.txt": "one\ntwo\n", "c.txt": "﻿\n", "d.txt": ""}
    folder = tmp_path / "texts"
    folder.mkdir()
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1b"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = numbered_lines(spark, str(folder)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for name, text in texts.items():
        want = (text[:-1] if text.endswith("\n") else text).split("\n") if text else []
        assert [r.line for r in sorted(rows, key=lambda r: r.line_no) if r.file_path.endswith(name)] == want
        assert sorted(r.line_no for r in rows if r.file_path.endswith(name)) == list(range(1, len(want) + 1))


@pytest.mark.parametrize("limit", [2, 4])
def test_pairs_with_earlier_events_equal_a_plain_loop(spark, limit):
    # Made-up events of two keys with ties, gaps over 10 s and chunks of 2 s.
    seconds = [0, 1, 1, 2, 5, 9, 9, 20, 21, 40, 41, 43, 43, 43, 50]
    rows = [(k, s + k, i) for k in (0, 1) for i, s in enumerate(seconds)]
    events = spark.createDataFrame(rows, "k int, s int, i int").withColumn("t", F.timestamp_seconds("s"))
    got = S.previous_events(events, ["k"], "t", ["i"], ["i"], limit, 10_000, chunk_ms=2_000)
    want = []
    for k in (0, 1):
        episode = []
        for _, s, i in sorted(r for r in rows if r[0] == k):
            if episode and s - episode[-1][0] > 10:
                episode = []
            want += [(k, a, i) for _, a in episode[-(limit - 1):]]
            episode.append((s, i))
    assert sorted((r.k, r.a_i, r.i) for r in got.collect()) == sorted(want)


def test_greatest_value_of_earlier_times(spark):
    rows = [(t, (t * 7919) % 1000) for t in range(0, 400_000, 1_777)] + [(0, 999), (1_777, 5)]
    table = spark.createDataFrame(rows, "s long, v long").withColumn("t", F.timestamp_seconds("s"))
    got = {int(r.t.timestamp()): r.before for r in S.greatest_before(table, "t", "v").collect()}
    assert got == {t: max((v for s, v in rows if s < t), default=None) for t, _ in rows}
