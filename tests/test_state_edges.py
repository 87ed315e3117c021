"""Keyed state on hand-built rows: window edges, exact timeouts, ties, nulls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripwire.operators import state as S
from tripwire.operators import windows as W

T0 = dt.datetime(2026, 3, 1)


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def test_uneven_sliding_window_edges(spark):
    # Size 300 s, slide 200 s, aligned to the epoch (T0 is a multiple of 200 s).
    times = [0, 99, 100, 199, 200, 299, 300, None]
    df = spark.createDataFrame([(1, at(s)) for s in times], "k int, t timestamp")
    out = W.window_counts(df, ["k"], "t", 300_000, 200_000)
    got = {((r.window_start - T0).total_seconds(), r.event_count) for r in out.collect()}
    assert got == {(-200.0, 2), (0.0, 6), (200.0, 3)}


def _state_rows(spark):
    # id, time, value: row 3 comes exactly at the timeout, row 4 ties with it,
    # row 5 one second past the next timeout, row 6 has no time.
    rows = [(1, 0, "A"), (2, 100, "A"), (3, 400, "B"), (4, 400, "C"), (5, 701, "A"), (6, None, "A")]
    return spark.createDataFrame([(1, i, at(t), v) for i, t, v in rows],
                                 "k int, id int, t timestamp, v string")


def test_episodes_break_only_above_the_gap(spark):
    out = S.with_episodes(_state_rows(spark), ["k"], "t", 300_000)
    assert {r.id: r.episode for r in out.collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}


def test_list_distinct_running_and_pairs(spark):
    df = _state_rows(spark)
    lists = {r.id: r["values"] for r in
             S.last_values(df, ["k"], "t", ["id"], "v", 2, 300_000, chunk_ms=100_000).collect()}
    assert lists == {1: ["A"], 2: ["A", "A"], 3: ["A", "B"], 4: ["B", "C"], 5: ["A"]}
    distinct = {r.id: r["values"] for r in
                S.first_distinct_values(df, ["k"], "t", ["id"], "v", 2, 300_000).collect()}
    assert distinct == {1: ["A"], 2: ["A"], 3: ["A", "B"], 4: ["A", "B"], 5: ["A"]}
    counts = {r.id: r.running_count for r in
              S.running_totals(df.withColumn("x", F.col("id")), ["k"], "t", ["id"], "x",
                               300_000, chunk_ms=100_000).collect()}
    assert counts == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1}
    pairs = {r.id: r.a_id for r in
             S.previous_event(df, ["k"], "t", ["id"], ["id"], 300_000, chunk_ms=100_000).collect()}
    assert pairs == {1: None, 2: 1, 3: 2, 4: 3, 5: None}


def test_sessions_close_after_the_gap(spark):
    out = S.sessions(_state_rows(spark), ["k"], "t", 300_000).orderBy("session_start").collect()
    assert [((r.session_start - T0).total_seconds(), (r.session_end - T0).total_seconds(), r.events)
            for r in out] == [(0.0, 700.0, 4), (701.0, 1001.0, 1)]


def test_null_values_add_nothing_to_list_state(spark):
    rows = [(1, 0, "A"), (2, 10, None), (3, 20, "B"), (4, 30, None)]
    df = spark.createDataFrame([(1, i, at(t), v) for i, t, v in rows],
                               "k int, id int, t timestamp, v string")
    got = {r.id: r["values"] for r in
           S.last_values(df, ["k"], "t", ["id"], "v", 5, 300_000, chunk_ms=15_000).collect()}
    assert got == {1: ["A"], 2: ["A"], 3: ["A", "B"], 4: ["A", "B"]}
