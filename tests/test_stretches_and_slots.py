"""Detectors whose work must not grow with windows per event or with a user's whole
history, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tripwire.operators import windows as W
from tripwire.plans import windows

NINE = dt.datetime(2026, 3, 2, 9)


def at(minutes):
    return NINE + dt.timedelta(minutes=minutes)


def test_an_event_is_no_row_for_each_of_its_windows(spark):
    events = spark.createDataFrame([(1, at(0)), (1, at(1)), (1, at(700))], "user_id long, t timestamp")
    ranges = events.select("user_id", *W.start_range(F.col("t"), 86_400_000, 60_000))
    got = W.count_stretches(ranges, ["user_id"])
    assert sorted(r.event_count for r in got.collect()) == [1, 1, 2, 2, 3]
    assert got.select(F.sum((F.col("until") - F.col("first")) / 60_000_000 * F.col("event_count"))).first()[0] == 3 * 1440


def test_copies_of_an_order_at_other_times_count_once_per_window(spark):
    orders = spark.createDataFrame([(1, "a", at(0)), (1, "a", at(7)), (1, "a", at(50)), (1, "b", at(8))],
                                   "user_id long, order_id string, order_time timestamp")
    got = {r.window_start: r.order_count for r in windows.bursts(orders, min_orders=1).collect()}
    want = {r.window_start: r.order_count for r in windows.order_window_counts(orders).collect()}
    assert got == want and max(got.values()) == 2


def test_bursts_are_counted_by_user_and_day(spark):
    # Made-up orders on both sides of midnight; a slide of 7 minutes does not divide a day.
    minutes = [-20, -3, 0, 4, 11, 1438, 1441, 1445]
    midnight = dt.datetime(2026, 3, 2)
    orders = spark.createDataFrame([(1, f"o{i}", midnight + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)],
                                   "user_id long, order_id string, order_time timestamp")
    for slide in (5, 7):
        found = windows.bursts(orders, min_orders=3, slide_ms=slide * 60_000)
        first = int((midnight - dt.datetime(1970, 1, 1)).total_seconds()) // 60
        starts = [s for s in range((first - 60) // slide * slide, first + 1500, slide)]
        counts = {s: sum(s <= first + m < s + 30 for m in minutes) for s in starts}
        want = {dt.datetime(1970, 1, 1) + dt.timedelta(minutes=s): n for s, n in counts.items() if n >= 3}
        rows = found.collect()
        assert len(rows) == len(want) and {r.window_start: r.order_count for r in rows} == want
        assert re.search(r"windowspecdefinition\(user_id#\d+L, day#", found._jdf.queryExecution().optimizedPlan().toString())
