"""Reports over the raw and typed inputs: data quality, redelivery, lateness,
offsets, per-user profiles and approximate dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import windows as W
from tripwire.operators.state import greatest_before
from tripwire.plans import inputs
from tripwire.sources import activity, clicks, topics

# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8 %
# relative standard error; small sets stay exact in the sketch's list mode.
HLL_LG_K = 14


def _topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.order_records(spark, tables_dir).unionByName(
        inputs.login_records(spark, tables_dir))


def bounded_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics as one bounded batch, key and value exposed as text."""
    return topics.as_text(_topics(spark, tables_dir))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets, record counts, arrival range and nulls per topic partition."""
    return topics.offset_ranges(_topics(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records per topic repeat an earlier record's payload."""
    return topics.redelivery(_topics(spark, tables_dir))


def activity_double_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows inserted more than once with identical content."""
    return activity.double_inserts(inputs.activity_rows(spark, tables_dir))


def rejected_input_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: input rows, skipped rows, accepted rows and rejected rows.

    Each source is counted in one pass over its raw table: the acceptance
    test is the decoder's own, evaluated as a flag next to the raw count.
    """
    def counted(source: str, raw: DataFrame, accepted: DataFrame, skipped: Column | None):
        ok = accepted.agg(F.count(F.lit(1)).alias("accepted_rows"))
        total = raw.agg(F.count(F.lit(1)).alias("input_rows"),
                        (F.count_if(skipped) if skipped is not None else F.lit(0))
                        .cast("bigint").alias("skipped_rows"))
        return total.crossJoin(ok).select(F.lit(source).alias("source"), "input_rows",
                                          "skipped_rows", "accepted_rows")

    lines = inputs.click_lines(spark, tables_dir)
    parts = [
        counted(topics.ORDERS_TOPIC, inputs.order_records(spark, tables_dir),
                inputs.decoded_orders(spark, tables_dir), None),
        counted(topics.LOGINS_TOPIC, inputs.login_records(spark, tables_dir),
                inputs.decoded_logins(spark, tables_dir), None),
        counted("clicks", lines, clicks.parse_click_lines(lines).rows, clicks.skipped_lines(lines)),
        counted("activity", inputs.activity_rows(spark, tables_dir),
                inputs.typed_activity_rows(spark, tables_dir), None),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("rejected_rows",
                          F.col("input_rows") - F.col("skipped_rows") - F.col("accepted_rows"))


def _user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, kind, time) over all four typed sources."""
    orders = inputs.unique_orders(spark, tables_dir).select(
        "user_id", F.lit("orders").alias("kind"), F.col("order_time").alias("t"))
    logins = inputs.decoded_logins(spark, tables_dir).select(
        "user_id", F.lit("logins").alias("kind"), F.col("login_time").alias("t"))
    click = inputs.parsed_clicks(spark, tables_dir).select(
        "user_id", F.lit("clicks").alias("kind"), F.col("event_time").alias("t"))
    acts = inputs.typed_activity_rows(spark, tables_dir).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.lit("activities").alias("kind"),
        F.col("swim_time").alias("t"))
    return reduce(DataFrame.unionByName, [orders, logins, click, acts])


def user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity profile across orders, logins, clicks and activity."""
    ev = _user_events(spark, tables_dir)
    kinds = ["orders", "logins", "clicks", "activities"]
    return ev.groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds],
        F.min("t").alias("first_event"), F.max("t").alias("last_event"))


def top_users_by_orders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with most distinct orders (ties by smaller user id).

    Per-user totals are partial aggregates; the top ``n`` is taken per
    partition before one small final sort.
    """
    per_user = inputs.unique_orders(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_total"))
    top = per_user.orderBy(F.col("orders").desc(), F.col("user_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "orders", "amount_total")


def approx_distinct_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins and approximate distinct addresses per user and UTC day, from
    mergeable sketches (a day's sketches can be re-merged into weeks)."""
    logins = inputs.decoded_logins(spark, tables_dir).where(F.col("ip").isNotNull())
    return (logins.groupBy("user_id", F.to_date("login_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("logins"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("ip", HLL_LG_K))
                 .cast("double").alias("approx_ips")))


def approx_active_users_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and approximate distinct active users per 5-minute window over
    orders, logins and clicks."""
    ev = reduce(DataFrame.unionByName, [
        inputs.decoded_orders(spark, tables_dir).select("user_id", F.col("order_time").alias("t")),
        inputs.decoded_logins(spark, tables_dir).select("user_id", F.col("login_time").alias("t")),
        inputs.parsed_clicks(spark, tables_dir).select("user_id", F.col("event_time").alias("t"))])
    w = W.window_of(F.col("t"), 300_000)
    return (ev.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K))
                 .cast("double").alias("approx_users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "approx_users"))


def order_amount_quantiles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile order amount per UTC hour."""
    orders = inputs.unique_orders(spark, tables_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], 10000)
    return (orders.groupBy(F.date_trunc("hour", "order_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("hour", "orders", F.col("q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p95")))


def lateness(rows: DataFrame, source: str, event_col: str, arrival_col: str,
             delay_ms: int = 600_000, chunk_ms: int = 10_000) -> DataFrame:
    """Per arrival hour: rows, rows behind a watermark of ``delay_ms`` and the
    largest lag of a late row in whole seconds.

    A row is late when its event time is more than the delay before the
    greatest event time among rows that arrived strictly earlier: in the same
    chunk of arrival times, or in any chunk before.
    """
    r = rows.select(F.col(event_col).alias("t"), F.col(arrival_col).alias("a")) \
        .where(F.col("t").isNotNull() & F.col("a").isNotNull())
    r = r.withColumn("chunk", W.floor_time(F.col("a"), chunk_ms))
    in_chunk = Window.partitionBy("chunk").orderBy(F.unix_micros("a")).rangeBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("in_chunk", F.max("t").over(in_chunk)).join(greatest_before(r, "chunk", "t"), "chunk")
    lag_us = F.unix_micros(F.greatest("in_chunk", "before")) - F.unix_micros("t")
    late = F.coalesce(lag_us > F.lit(delay_ms * 1000), F.lit(False))
    return (r.groupBy(F.date_trunc("hour", "a").alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.coalesce(F.max(F.when(late, F.floor(lag_us / 1_000_000))), F.lit(0))
                 .cast("bigint").alias("max_lag_seconds"))
            .select(F.lit(source).alias("source"), "arrival_hour", "rows", "late_rows",
                    "max_lag_seconds"))


def late_rows_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source and arrival hour that a 10-minute watermark would drop."""
    return reduce(DataFrame.unionByName, [
        lateness(inputs.decoded_orders(spark, tables_dir), topics.ORDERS_TOPIC,
                 "order_time", "arrival_time"),
        lateness(inputs.decoded_logins(spark, tables_dir), topics.LOGINS_TOPIC,
                 "login_time", "arrival_time"),
        lateness(inputs.typed_activity_rows(spark, tables_dir), "activity",
                 "swim_time", "inserted_at")])


def event_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded order, login, click and activity row in one envelope:
    id, time, key, source and the remaining non-null columns as text."""
    def envelope(df: DataFrame, source: str, event_id: Column, time_col: str,
                 used: set[str]) -> DataFrame:
        rest = [c for c in df.columns if c not in used]
        fields = F.map_filter(
            F.create_map(*[x for c in rest for x in (F.lit(c), F.col(c).cast("string"))]),
            lambda k, v: v.isNotNull())
        return df.select(event_id.alias("event_id"), F.col(time_col).alias("event_time"),
                         F.col("user_id").cast("string").alias("event_key"),
                         F.lit(source).alias("source"), fields.alias("fields"))

    def topic_id(topic: str) -> Column:
        return F.format_string(f"{topic}:%d:%d", "partition", "offset")

    return reduce(DataFrame.unionByName, [
        envelope(inputs.decoded_orders(spark, tables_dir), topics.ORDERS_TOPIC,
                 topic_id(topics.ORDERS_TOPIC), "order_time",
                 {"partition", "offset", "order_time", "user_id"}),
        envelope(inputs.decoded_logins(spark, tables_dir), topics.LOGINS_TOPIC,
                 topic_id(topics.LOGINS_TOPIC), "login_time",
                 {"partition", "offset", "login_time", "user_id"}),
        envelope(inputs.parsed_clicks(spark, tables_dir), "clicks",
                 F.format_string("%s:%d", "file_name", "line_no"), "event_time",
                 {"file_name", "line_no", "event_time", "user_id"}),
        envelope(inputs.typed_activity_rows(spark, tables_dir), "activity",
                 F.format_string("activity:%d", "row_id"), "swim_time",
                 {"row_id", "swim_time", "user_id"})])


# Reference SQL (DuckDB dialect) for the reports.
_TOPICS = "SELECT * FROM order_messages UNION ALL SELECT * FROM login_messages"

BOUNDED_TOPIC_READ_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text,
       CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS "timestamp"
FROM ({_TOPICS})
"""

TOPIC_OFFSET_RANGES_SQL = f"""
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       CAST(timezone('UTC', min("timestamp")) AS TIMESTAMP) AS first_arrival,
       CAST(timezone('UTC', max("timestamp")) AS TIMESTAMP) AS last_arrival,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ({_TOPICS}) GROUP BY topic, "partition"
"""

REDELIVERY_REPORT_SQL = f"""
WITH v AS (SELECT topic, value, count(*) AS copies FROM ({_TOPICS}) GROUP BY topic, value)
SELECT topic, sum(copies)::BIGINT AS records, coalesce(sum(copies) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL) AS distinct_values,
       (sum(copies) - coalesce(sum(copies) FILTER (WHERE value IS NULL), 0)
        - count(*) FILTER (WHERE value IS NOT NULL))::BIGINT AS repeated_records,
       coalesce(max(copies) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS max_copies
FROM v GROUP BY topic
"""

ACTIVITY_DOUBLE_INSERTS_SQL = """
SELECT min(row_id) AS keep_row_id, count(*) AS copies, list_sort(list(row_id)) AS row_ids
FROM activity_rows GROUP BY user_id, swim_time, amount, depth HAVING count(*) >= 2
"""

REJECTED_INPUT_REPORT_SQL = f"""
SELECT 'user_orders' AS source, (SELECT count(*) FROM order_messages) AS input_rows, 0 AS skipped_rows,
       (SELECT count(*) FROM ({inputs.DECODED_ORDERS_SQL})) AS accepted_rows
UNION ALL
SELECT 'user_ip_logs', (SELECT count(*) FROM login_messages), 0,
       (SELECT count(*) FROM ({inputs.DECODED_LOGINS_SQL}))
UNION ALL
SELECT 'clicks', (SELECT count(*) FROM click_lines),
       (SELECT count(*) FROM (SELECT line_no, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\r$', '') AS l
                              FROM click_lines) WHERE line_no = 1 OR trim(l) = '' OR starts_with(l, '#')),
       (SELECT count(*) FROM ({inputs.PARSED_CLICKS_SQL}))
UNION ALL
SELECT 'activity', (SELECT count(*) FROM activity_rows), 0, (SELECT count(*) FROM ({inputs.TYPED_ACTIVITY_SQL}))
"""

REJECTED_INPUT_REPORT_SQL = f"""
SELECT *, input_rows - skipped_rows - accepted_rows AS rejected_rows FROM ({REJECTED_INPUT_REPORT_SQL})
"""

USER_EVENT_COUNTS_SQL = f"""
WITH e AS (
  SELECT user_id, 'o' AS k, order_time AS t FROM ({inputs.UNIQUE_ORDERS_SQL})
  UNION ALL SELECT user_id, 'l', login_time FROM ({inputs.DECODED_LOGINS_SQL})
  UNION ALL SELECT user_id, 'c', event_time FROM ({inputs.PARSED_CLICKS_SQL})
  UNION ALL SELECT user_id, 'a', swim_time FROM ({inputs.TYPED_ACTIVITY_SQL}))
SELECT user_id, count(*) FILTER (WHERE k = 'o') AS orders, count(*) FILTER (WHERE k = 'l') AS logins,
       count(*) FILTER (WHERE k = 'c') AS clicks, count(*) FILTER (WHERE k = 'a') AS activities,
       min(t) AS first_event, max(t) AS last_event
FROM e GROUP BY user_id
"""

TOP_USERS_BY_ORDERS_SQL = f"""
SELECT row_number() OVER (ORDER BY orders DESC, user_id)::INTEGER AS rank, user_id, orders, amount_total
FROM (SELECT user_id, count(*) AS orders, sum(amount) AS amount_total
      FROM ({inputs.UNIQUE_ORDERS_SQL}) GROUP BY user_id)
ORDER BY orders DESC, user_id LIMIT 10
"""

_LATE = """
SELECT '{source}' AS source, date_trunc('hour', a) AS arrival_hour, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(m) - epoch_us(t) > 600000000) AS late_rows,
       coalesce(max((epoch_us(m) - epoch_us(t)) // 1000000) FILTER (WHERE epoch_us(m) - epoch_us(t) > 600000000), 0) AS max_lag_seconds
FROM (SELECT t, a, max(t) OVER (ORDER BY epoch_us(a) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM (SELECT {event} AS t, {arrival} AS a FROM ({sql})))
GROUP BY arrival_hour
"""

LATE_ROWS_BY_HOUR_SQL = " UNION ALL ".join([
    _LATE.format(source="user_orders", event="order_time", arrival="arrival_time", sql=inputs.DECODED_ORDERS_SQL),
    _LATE.format(source="user_ip_logs", event="login_time", arrival="arrival_time", sql=inputs.DECODED_LOGINS_SQL),
    _LATE.format(source="activity", event="swim_time", arrival="inserted_at", sql=inputs.TYPED_ACTIVITY_SQL)])


def match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per detector, zero for detectors that found nothing: the fixed
    detectors plus every valid rule document of the rule table."""
    from tripwire.plans import fraud, rules, state, windows

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("matches")).select(
            F.lit(name).alias("rule_name"), "matches")

    fixed = [
        counted("fraud_alerts", fraud.fraud_alerts(spark, tables_dir)),
        counted("order_bursts", windows.order_bursts(spark, tables_dir)),
        counted("multi_ip_users", state.multi_ip_users(spark, tables_dir)),
        counted("abnormal_activity", windows.abnormal_activity(spark, tables_dir)),
        counted("click_window_rule", rules.click_window_rule(spark, tables_dir)),
    ]
    valid = (rules.rule_docs_validate(spark, tables_dir).where(F.col("status") == "valid")
             .select("rule_name").distinct())
    per_rule = (rules.rule_table_eval(spark, tables_dir).groupBy("rule_name")
                .agg(F.count(F.lit(1)).alias("matches")))
    table = (valid.join(per_rule, "rule_name", "left")
             .select("rule_name", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))
    return reduce(DataFrame.unionByName, fixed + [table])
