"""Detector joins: combining order bursts with login state and click sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import state as S
from tripwire.operators import windows as W
from tripwire.plans import inputs, state, windows

# Width of the time slots that turn an interval-overlap condition into an
# equi-join key; intervals are short compared with it.
SLOT_MS = 3_600_000


def _slots(start: Column, end: Column, width_ms: int = SLOT_MS) -> Column:
    """Every slot index that the half-open interval [start, end) touches."""
    w = F.lit(width_ms * 1000)
    first = F.floor(F.unix_micros(start) / w)
    last = F.floor((F.unix_micros(end) - 1) / w)
    return F.sequence(first.cast("bigint"), F.greatest(first, last).cast("bigint"))


def overlap_join(left: DataFrame, right: DataFrame, key: str, l_start: str, l_end: str,
                 r_start: str, r_end: str, width_ms: int = SLOT_MS) -> DataFrame:
    """Pairs of rows with equal ``key`` whose intervals overlap
    (``r_start < l_end`` and ``r_end > l_start``).

    Both sides are expanded into the time slots they touch and joined on
    (key, slot), so a key with many intervals is compared only slot by slot
    instead of all pairs; each pair is kept once, in the slot where the
    overlap begins.
    """
    lx = left.withColumn("_slot", F.explode(_slots(F.col(l_start), F.col(l_end), width_ms)))
    rx = right.withColumn("_slot", F.explode(_slots(F.col(r_start), F.col(r_end), width_ms)))
    joined = lx.join(rx, [key, "_slot"])
    begin = F.greatest(F.col(l_start), F.col(r_start))
    keep = ((F.col(r_start) < F.col(l_end)) & (F.col(r_end) > F.col(l_start)) &
            (F.col("_slot") == F.floor(F.unix_micros(begin) / F.lit(width_ms * 1000))))
    return joined.where(keep).drop("_slot")


def bursts_join_multi_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order bursts paired on the user with every multi-address login episode
    of that user, with no time condition (an equi-join of two detectors)."""
    b = windows.order_bursts(spark, tables_dir)
    m = state.multi_ip_users(spark, tables_dir)
    return b.join(m, "user_id").select("user_id", "detection_time", "order_count", "episode",
                                       "flagged_at", "ip_count")


def bursts_join_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order bursts paired with the same user's click sessions overlapping the
    burst window."""
    b = windows.order_bursts(spark, tables_dir)
    s = state.click_session_table(inputs.parsed_clicks(spark, tables_dir))
    out = overlap_join(b, s, "user_id", "window_start", "detection_time",
                       "session_start", "session_end")
    return out.select("user_id", "window_start", "detection_time", "order_count", "session_id",
                      "session_start", "session_end", F.col("clicks").alias("session_clicks"))


def window_addresses(logins: DataFrame, size_ms: int = windows.HALF_HOUR_MS,
                     slide_ms: int = windows.FIVE_MINUTES_MS) -> DataFrame:
    """Distinct non-null addresses per user and sliding window."""
    w = W.window_of(F.col("login_time"), size_ms, slide_ms)
    return (logins.where(F.col("ip").isNotNull())
            .groupBy("user_id", w.alias("_w")).agg(F.array_sort(F.collect_set("ip")).alias("ips"))
            .select("user_id", F.col("_w.start").alias("window_start"), "ips"))


def bursts_join_window_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order bursts joined on user and window with that window's distinct
    login addresses, kept at two or more: the stream-friendly fraud rule."""
    b = windows.order_bursts(spark, tables_dir)
    ips = window_addresses(inputs.decoded_logins(spark, tables_dir))
    return (b.join(ips, ["user_id", "window_start"])
            .withColumn("ip_count", F.size("ips")).where(F.col("ip_count") >= 2)
            .select("user_id", "window_start", "detection_time", "order_count", "ip_count", "ips"))


def click_composite_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click bursts (three or more clicks in 300 s windows sliding by 200 s)
    joined with the same user's sessions of two or more events overlapping
    the burst window."""
    clicks = inputs.parsed_clicks(spark, tables_dir)
    bursts = (W.window_counts(clicks.where(F.col("action") == "click"), ["user_id"], "event_time",
                              300_000, 200_000, count_name="click_count")
              .where(F.col("click_count") >= 3))
    sessions = (S.sessions(clicks, ["session_id"], "event_time", 300_000,
                           extra_aggs=[F.min("user_id").alias("user_id")])
                .where(F.col("events") >= 2).withColumnRenamed("events", "session_events"))
    out = overlap_join(bursts, sessions, "user_id", "window_start", "window_end",
                       "session_start", "session_end")
    return out.select("user_id", "window_start", "window_end", "click_count", "session_id",
                      "session_start", "session_end", "session_events")


# Reference SQL (DuckDB dialect) for the detector joins.
BURSTS_JOIN_MULTI_IP_SQL = f"""
SELECT b.user_id, b.detection_time, b.order_count, m.episode, m.flagged_at, m.ip_count
FROM ({windows.ORDER_BURSTS_SQL}) b JOIN ({state.MULTI_IP_USERS_SQL}) m ON m.user_id = b.user_id
"""

BURSTS_JOIN_SESSIONS_SQL = f"""
SELECT b.user_id, b.window_start, b.detection_time, b.order_count, s.session_id, s.session_start,
       s.session_end, s.clicks AS session_clicks
FROM ({windows.ORDER_BURSTS_SQL}) b JOIN ({state.CLICK_SESSIONS_SQL}) s
  ON s.user_id = b.user_id AND s.session_start < b.detection_time AND s.session_end > b.window_start
"""

BURSTS_JOIN_WINDOW_IPS_SQL = f"""
WITH ips AS (
  SELECT user_id, ws, list_sort(list(DISTINCT ip)) AS ips
  FROM ({windows.sliding_sql(inputs.DECODED_LOGINS_SQL, "login_time", 1_800_000_000, 300_000_000)})
  WHERE ip IS NOT NULL GROUP BY user_id, ws)
SELECT b.user_id, b.window_start, b.detection_time, b.order_count, len(i.ips)::INTEGER AS ip_count, i.ips
FROM ({windows.ORDER_BURSTS_SQL}) b JOIN ips i ON i.user_id = b.user_id AND i.ws = b.window_start
WHERE len(i.ips) >= 2
"""

CLICK_COMPOSITE_RULE_SQL = f"""
WITH w AS (
  SELECT user_id, ws AS window_start, ws + INTERVAL 300 SECOND AS window_end, count(*) AS click_count
  FROM ({windows.sliding_sql(inputs.PARSED_CLICKS_SQL, "event_time", 300_000_000, 200_000_000)})
  WHERE action = 'click' GROUP BY user_id, ws HAVING count(*) >= 3),
s AS (
  SELECT session_id, session_start, session_end, user_id, events AS session_events
  FROM ({state.CLICK_SESSIONS_SQL}) WHERE events >= 2)
SELECT w.user_id, w.window_start, w.window_end, w.click_count, s.session_id, s.session_start,
       s.session_end, s.session_events
FROM w JOIN s ON s.user_id = w.user_id AND s.session_start < w.window_end AND s.session_end > w.window_start
"""
