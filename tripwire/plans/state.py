"""State rules over logins, clicks and activity, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import state as S
from tripwire.plans import inputs

SEVEN_DAYS_MS = 7 * 24 * 3600 * 1000
SESSION_GAP_MS = 300_000
LOGIN_ORDER = ["partition", "offset"]
CLICK_ORDER = ["file_name", "line_no"]


def login_episodes(spark: SparkSession, tables_dir: str, gap_ms: int = SEVEN_DAYS_MS) -> DataFrame:
    """Each user's logins split into episodes that end after 7 idle days."""
    logins = inputs.decoded_logins(spark, tables_dir)
    summary = S.episode_summary(logins, ["user_id"], "login_time", gap_ms, value_col="ip")
    return summary.select("user_id", "episode", F.col("first_time").alias("first_login"),
                          F.col("last_time").alias("last_login"), "expires",
                          F.col("rows").alias("logins"),
                          F.col("distinct_values").alias("distinct_ips"))


def login_ip_list(spark: SparkSession, tables_dir: str, limit: int = 5,
                  gap_ms: int = SEVEN_DAYS_MS) -> DataFrame:
    """Bounded list state: after each login, the last five addresses of its episode."""
    logins = inputs.decoded_logins(spark, tables_dir)
    out = S.last_values(logins, ["user_id"], "login_time", LOGIN_ORDER, "ip", limit, gap_ms,
                        out_col="ips")
    return out.select("partition", "offset", "user_id", "login_time", "ips",
                      F.size("ips").alias("size"))


def login_distinct_ips(spark: SparkSession, tables_dir: str, limit: int = 5,
                       gap_ms: int = SEVEN_DAYS_MS) -> DataFrame:
    """Distinct-value state: after each login, the first five distinct addresses
    of its episode, sorted."""
    logins = inputs.decoded_logins(spark, tables_dir)
    out = S.first_distinct_values(logins, ["user_id"], "login_time", LOGIN_ORDER, "ip", limit,
                                  gap_ms, out_col="ips")
    return out.select("partition", "offset", "user_id", "login_time", "ips",
                      F.size("ips").alias("size"))


def multi_address_episodes(logins: DataFrame, min_ips: int = 2,
                           gap_ms: int = SEVEN_DAYS_MS) -> DataFrame:
    """Login episodes reaching ``min_ips`` distinct addresses, with the login at
    which the ``min_ips``-th address first appeared."""
    _, firsts = S.first_appearances(logins, ["user_id"], "login_time", LOGIN_ORDER, "ip", gap_ms)
    return (firsts.groupBy("user_id", "episode").agg(
                F.count(F.lit(1)).cast("int").alias("ip_count"),
                F.array_sort(F.collect_list("ip")).alias("ips"),
                F.slice(F.array_sort(F.collect_list("_first")), min_ips, 1).alias("_nth"))
            .where(F.col("ip_count") >= min_ips)
            .select("user_id", "episode", F.col("_nth")[0]["login_time"].alias("flagged_at"),
                    "ip_count", "ips"))


def multi_ip_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose login episode reaches two or more distinct addresses."""
    return multi_address_episodes(inputs.decoded_logins(spark, tables_dir))


def click_session_table(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Click sessions per session id, closing after ``gap_ms`` idle."""
    out = S.sessions(clicks, ["session_id"], "event_time", gap_ms, extra_aggs=[
        F.min("user_id").alias("user_id"),
        F.count_if(F.col("action") == "click").alias("clicks")])
    return out.select("session_id", "session_start", "session_end", "user_id", "events", "clicks")


def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session state: click events grouped into sessions closing after 300 idle seconds."""
    return click_session_table(inputs.parsed_clicks(spark, tables_dir))


def click_event_pairs(spark: SparkSession, tables_dir: str,
                      gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each click event paired with the previous event of its session when both
    belong to the same user."""
    clicks = inputs.parsed_clicks(spark, tables_dir)
    paired = S.previous_event(clicks, ["session_id"], "event_time", CLICK_ORDER,
                              ["file_name", "line_no", "action", "user_id", "event_time"],
                              gap_ms)
    return (paired.where(F.col("a_user_id") == F.col("user_id"))
            .select("session_id", "user_id", "a_file_name", "a_line_no", "a_action",
                    F.col("file_name").alias("b_file_name"),
                    F.col("line_no").alias("b_line_no"),
                    F.col("action").alias("b_action"),
                    ((F.unix_micros("event_time") - F.unix_micros("a_event_time")) / 1e6)
                    .alias("gap_seconds")))


def activity_running_totals(spark: SparkSession, tables_dir: str,
                            gap_ms: int = SEVEN_DAYS_MS) -> DataFrame:
    """Running state: per activity row, the user's running count and amount
    total, minimum and maximum within the current 7-day episode."""
    rows = inputs.typed_activity_rows(spark, tables_dir)
    out = S.running_totals(rows, ["user_id"], "swim_time", ["row_id"], "amount", gap_ms,
                           sum_type="decimal(20,3)")
    return out.select("row_id", "user_id", "swim_time", "running_count",
                      F.col("running_sum").alias("amount_sum"),
                      F.col("running_min").alias("amount_min"),
                      F.col("running_max").alias("amount_max"))


def _episodes_sql(source: str, key: str, time_col: str, ties: str, gap: str, name: str) -> str:
    """Rows of ``source`` with a 0-based episode index ``name`` and a row number ``rn``."""
    return f"""
SELECT *, sum(brk) OVER (PARTITION BY {key} ORDER BY {time_col}, {ties}
                         ROWS UNBOUNDED PRECEDING)::INTEGER AS {name}
FROM (SELECT *, CASE WHEN {time_col} - lag({time_col}) OVER (PARTITION BY {key} ORDER BY {time_col}, {ties})
                          > INTERVAL {gap} THEN 1 ELSE 0 END AS brk
      FROM ({source}))
"""


_LOGIN_EPISODES = _episodes_sql(inputs.DECODED_LOGINS_SQL, "user_id", "login_time",
                                '"partition", "offset"', "7 DAY", "episode")
_CLICK_SESSIONS = _episodes_sql(inputs.PARSED_CLICKS_SQL, "session_id", "event_time",
                                "file_name, line_no", "300 SECOND", "session")

# Reference SQL (DuckDB dialect) for the state queries.
LOGIN_EPISODES_SQL = f"""
SELECT user_id, episode, min(login_time) AS first_login, max(login_time) AS last_login,
       max(login_time) + INTERVAL 7 DAY AS expires, count(*) AS logins,
       count(DISTINCT ip) AS distinct_ips
FROM ({_LOGIN_EPISODES}) GROUP BY user_id, episode
"""

LOGIN_IP_LIST_SQL = f"""
SELECT "partition", "offset", user_id, login_time, ips, len(ips) AS size
FROM (SELECT *, list_filter(list(ip) OVER (PARTITION BY user_id, episode
                   ORDER BY login_time, "partition", "offset" ROWS UNBOUNDED PRECEDING),
                   lambda x: x IS NOT NULL) AS seen
      FROM ({_LOGIN_EPISODES})),
     LATERAL (SELECT seen[greatest(len(seen) - 4, 1):] AS ips)
"""

_LOGIN_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY user_id, episode ORDER BY login_time, "partition", "offset") AS rn
FROM ({_LOGIN_EPISODES})
"""

_IP_FIRSTS = f"""
SELECT user_id, episode, ip, min(rn) AS first_rn,
       row_number() OVER (PARTITION BY user_id, episode ORDER BY min(rn)) AS ip_rank
FROM ({_LOGIN_RANKED}) WHERE ip IS NOT NULL GROUP BY user_id, episode, ip
"""

LOGIN_DISTINCT_IPS_SQL = f"""
SELECT l."partition", l."offset", l.user_id, l.login_time,
       coalesce(list_sort(list(f.ip) FILTER (WHERE f.ip IS NOT NULL)), []) AS ips,
       count(f.ip)::INTEGER AS size
FROM ({_LOGIN_RANKED}) l
LEFT JOIN ({_IP_FIRSTS}) f
  ON f.user_id = l.user_id AND f.episode = l.episode AND f.ip_rank <= 5 AND f.first_rn <= l.rn
GROUP BY l."partition", l."offset", l.user_id, l.login_time
"""

MULTI_IP_USERS_SQL = f"""
SELECT f.user_id, f.episode, min(l.login_time) FILTER (WHERE f.ip_rank = 2 AND l.rn = f.first_rn) AS flagged_at,
       count(DISTINCT f.ip)::INTEGER AS ip_count, list_sort(list(DISTINCT f.ip)) AS ips
FROM ({_IP_FIRSTS}) f JOIN ({_LOGIN_RANKED}) l
  ON l.user_id = f.user_id AND l.episode = f.episode AND l.rn = f.first_rn
GROUP BY f.user_id, f.episode HAVING count(DISTINCT f.ip) >= 2
"""

CLICK_SESSIONS_SQL = f"""
SELECT session_id, min(event_time) AS session_start, max(event_time) + INTERVAL 300 SECOND AS session_end,
       min(user_id) AS user_id, count(*) AS events, count(*) FILTER (WHERE action = 'click') AS clicks
FROM ({_CLICK_SESSIONS}) GROUP BY session_id, session
"""

CLICK_EVENT_PAIRS_SQL = f"""
SELECT session_id, user_id, a.file_name AS a_file_name, a.line_no AS a_line_no, a.action AS a_action,
       file_name AS b_file_name, line_no AS b_line_no, action AS b_action,
       (epoch_us(event_time) - epoch_us(a.event_time)) / 1e6 AS gap_seconds
FROM (SELECT *, lag({{'file_name': file_name, 'line_no': line_no, 'action': action, 'user_id': user_id,
                     'event_time': event_time}})
                  OVER (PARTITION BY session_id, session ORDER BY event_time, file_name, line_no) AS a
      FROM ({_CLICK_SESSIONS}))
WHERE a IS NOT NULL AND a.user_id = user_id
"""

ACTIVITY_RUNNING_TOTALS_SQL = f"""
SELECT row_id, user_id, swim_time, count(*) OVER w AS running_count, sum(amount) OVER w AS amount_sum,
       min(amount) OVER w AS amount_min, max(amount) OVER w AS amount_max
FROM ({_episodes_sql(inputs.TYPED_ACTIVITY_SQL, "user_id", "swim_time", "row_id", "7 DAY", "episode")})
WINDOW w AS (PARTITION BY user_id, episode ORDER BY swim_time, row_id ROWS UNBOUNDED PRECEDING)
"""
