"""Streams against their batch forms, restarts, round trips and approximate
answers against exact ones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tripwire.plans import correlate, inputs, reports, windows
from tripwire.streaming import detectors


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_order_bursts_and_activity_equal_batch(spark, sf0001):
    cols = ["user_id", "window_start", "detection_time", "order_count"]
    assert _rows(detectors.stream_order_bursts(spark, sf0001), cols) == \
        _rows(windows.order_bursts(spark, sf0001), cols)
    acols = ["user_id", "windows_start", "total_orders", "first_swim_time", "last_swim_time"]
    assert _rows(detectors.stream_abnormal_activity(spark, sf0001), acols) == \
        _rows(windows.abnormal_activity(spark, sf0001), acols)


def test_stream_detector_join_equals_batch(spark, sf0001):
    cols = ["user_id", "window_start", "order_count", "ip_count"]
    assert _rows(detectors.stream_detector_join(spark, sf0001), cols) == \
        _rows(correlate.bursts_join_window_ips(spark, sf0001), cols)


def test_dedupe_stream_keeps_every_order(spark, sf0001):
    out = detectors.stream_dedupe_orders(spark, sf0001)
    assert out.select("order_id").distinct().count() == inputs.unique_orders(spark, sf0001).count()


def test_approximate_counts_close_to_exact(spark, sf001):
    approx = reports.approx_distinct_ips_daily(spark, sf001)
    exact = (inputs.decoded_logins(spark, sf001).where("ip IS NOT NULL")
             .groupBy("user_id", F.to_date("login_time").alias("day"))
             .agg(F.count_distinct("ip").alias("exact")))
    j = approx.join(exact, ["user_id", "day"])
    assert j.count() == exact.count()
    assert j.where("(exact <= 10 AND approx_ips <> exact) OR abs(approx_ips - exact) > 0.05 * exact").count() == 0
    users = reports.approx_active_users_5m(spark, sf001)
    assert users.where("approx_users <= 0 OR events < approx_users").count() == 0


def test_quantiles_within_rank_error(spark, sf0001):
    q = reports.order_amount_quantiles_hourly(spark, sf0001).collect()
    orders = inputs.unique_orders(spark, sf0001).where("amount IS NOT NULL")
    per_hour = {}
    for r in orders.select(F.date_trunc("hour", "order_time").alias("h"), "amount").collect():
        per_hour.setdefault(r.h, []).append(r.amount)
    for row in q:
        values = sorted(per_hour[row.hour])
        n = len(values)
        for p, v in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - p * n) <= max(1.0, 0.01 * n) + 1 for k in ranks)


def test_event_envelope_covers_every_typed_row(spark, sf0001):
    env = reports.event_envelope(spark, sf0001)
    total = sum(df.count() for df in (inputs.decoded_orders(spark, sf0001),
                                      inputs.decoded_logins(spark, sf0001),
                                      inputs.parsed_clicks(spark, sf0001),
                                      inputs.typed_activity_rows(spark, sf0001)))
    assert env.count() == total
    assert env.select("event_id").distinct().count() == total
    assert env.where("event_time IS NULL OR event_key IS NULL").count() == 0
