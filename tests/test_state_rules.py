"""State rules of several timeouts against a plain loop over the events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripwire.operators import state as S
from tripwire.plans.rule_docs import evaluate_state_rules

START = datetime(2026, 3, 1)
# Made-up seconds: ties, a gap equal to a timeout, times around the edges of ten minutes.
SECONDS = [0, 0, 1, 299, 599, 600, 601, 901, 1202, 1202, 3000, 4800, 4801, 6602, 90_000, 90_001]


def test_state_rules_equal_a_plain_loop(spark):
    events = [(u, f"s{u}", ["view", "click", None, "view", "search"][(i + u) % 5], START + timedelta(seconds=s + u))
              for u in (1, 2) for i, s in enumerate(SECONDS)]
    clicks = spark.createDataFrame([*events, (3, None, "view", START), (1, "s1", "view", None)],
                                   "user_id long, session_id string, action string, event_time timestamp")
    asked = [(key, distinct, gap, nth) for key in ("session_id", "user_id") for distinct in (False, True)
             for gap in (300, 1800) for nth in (1, 2, 4)]
    table = spark.createDataFrame([("r", i, k, d, g * 1000, n) for i, (k, d, g, n) in enumerate(asked)],
                                  "rule_name string, rule_index int, key_name string, distinct boolean, timeout_ms long, nth long")
    want = set()
    for i, (key, distinct, gap, nth) in enumerate(asked):
        for user in (1, 2, 3):
            mine = [(t, a) for u, _, a, t in sorted(events, key=lambda e: e[3]) if u == user]
            mine = [(START, "view")] if user == 3 and key == "user_id" else mine
            episodes = []
            for t, a in mine:
                if not episodes or (t - episodes[-1][-1][0]).total_seconds() > gap:
                    episodes.append([])
                episodes[-1].append((t, a))
            for e in episodes:
                times = sorted(min(t for t, b in e if b == a) for a in {a for _, a in e if a}) if distinct else [t for t, _ in e]
                if len(times) >= nth:
                    name = str(user) if key == "user_id" else f"s{user}"
                    want.add((i, name, user, e[0][0], e[-1][0], len(e), times[nth - 1]))
    got = evaluate_state_rules(clicks, table).drop("rule_name").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_timeouts_repeat_chunks_and_not_events(spark):
    # A made-up key with 5,000 events in two chunks, far apart.
    events = spark.range(5000).select(F.lit("k").alias("key"), (F.col("id") % 2).alias("chunk"),
                                      (F.col("id") % 2 * 3_600_000_000 + F.col("id")).alias("at"))
    parts = events.groupBy("key", "chunk").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    asked = spark.sql("SELECT array(named_struct('key', 'k', 'gap', 600000), named_struct('key', 'k', 'gap', 7200000)) AS gaps")
    rows = S.part_episodes(parts, ["key"], asked, "gap").collect()
    assert sorted((r.gap, r.chunk, r.episode) for r in rows) == [(600000, 0, 0), (600000, 1, 1), (7200000, 0, 0), (7200000, 1, 0)]


def test_clicks_are_read_once_for_both_kinds_of_rules(spark, tmp_path):
    # Made-up clicks and one rule of each kind.
    path = str(tmp_path / "clicks")
    spark.createDataFrame([(1, "s1", "view", START), (1, "s1", "click", START + timedelta(seconds=5))],
                          "user_id long, session_id string, action string, event_time timestamp").write.parquet(path)
    table = spark.createDataFrame([("r", i, "user_id", d, 300_000, 2) for i, d in enumerate((False, True))],
                                  "rule_name string, rule_index int, key_name string, distinct boolean, timeout_ms long, nth long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = evaluate_state_rules(spark.read.parquet(path), table)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1
        assert sorted((r.rule_index, r.events, r.met_at) for r in found.collect()) == [
            (i, 2, START + timedelta(seconds=5)) for i in (0, 1)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
