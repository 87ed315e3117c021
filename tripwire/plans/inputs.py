"""Typed inputs shared by every job: decoded topics, parsed clicks, typed
activity rows and deduplicated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import read_table, use_utc
from tripwire.sources import Decoded, activity, clicks, topics

ORDER_RECORDS = "order_messages"
LOGIN_RECORDS = "login_messages"
CLICK_LINES = "click_lines"
ACTIVITY_ROWS = "activity_rows"
RULE_DOCS = "rule_docs"


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ORDER_RECORDS)


def login_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, LOGIN_RECORDS)


def click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, CLICK_LINES)


def activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ACTIVITY_ROWS)


def read_rule_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, RULE_DOCS)


def decoded_orders_with_rejects(spark: SparkSession, tables_dir: str) -> Decoded:
    return topics.decode_orders(order_records(spark, tables_dir))


def decoded_logins_with_rejects(spark: SparkSession, tables_dir: str) -> Decoded:
    return topics.decode_logins(login_records(spark, tables_dir))


def parsed_clicks_with_rejects(spark: SparkSession, tables_dir: str) -> Decoded:
    return clicks.parse_click_lines(click_lines(spark, tables_dir))


def decoded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders decoded from their JSON payload; undecodable records left out."""
    return decoded_orders_with_rejects(spark, tables_dir).rows


def decoded_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins with a normalised address; undecodable records left out."""
    return decoded_logins_with_rejects(spark, tables_dir).rows


def parsed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events parsed from CSV lines under either header naming."""
    return parsed_clicks_with_rejects(spark, tables_dir).rows


def typed_activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows with typed columns; rows without a user or time dropped."""
    return activity.typed_activity(activity_rows(spark, tables_dir))


def first_delivery(orders: DataFrame) -> DataFrame:
    """One row per order id: the copy that arrived first (ties: smaller
    partition, then offset). ``min`` over a struct is a partial aggregate, so
    even an order id with a huge number of copies collapses map-side."""
    cols = [c for c in orders.columns]
    pick = F.min(F.struct("arrival_time", "partition", "offset",
                          *[c for c in cols if c not in ("arrival_time", "partition", "offset",
                                                         "order_id")]))
    return (orders.groupBy("order_id").agg(pick.alias("_c"))
            .select(*[F.col("order_id") if c == "order_id" else F.col(f"_c.{c}").alias(c)
                      for c in cols]))


def unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders with redeliveries removed: each order id appears once."""
    return first_delivery(decoded_orders(spark, tables_dir))


def unique_order_times(orders: DataFrame) -> DataFrame:
    """User and time of each order id, without the columns that detectors don't read."""
    return first_delivery(orders.select("partition", "offset", "order_id", "user_id", "order_time", "arrival_time"))


# Reference SQL (DuckDB dialect) for the typed inputs, over the raw tables
# registered under their own names. Later reference queries build on these.
DECODED_ORDERS_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival_time, try_cast(decode(value) AS JSON) AS j
  FROM order_messages WHERE value IS NOT NULL
), f AS (
  SELECT *, j->>'orderId' AS oid, json_type(j->'orderId') AS oidt, regexp_replace(j->>'userId', '^\s+|\s+$', '', 'g') AS uid,
         j->>'orderTime' AS ot, json_type(j->'orderTime') AS ott
  FROM raw WHERE json_type(j) = 'OBJECT'
), t AS (
  SELECT *, CASE
    WHEN ott IN ('UBIGINT', 'BIGINT') THEN make_timestamp(CAST(ot AS BIGINT) * 1000)
    WHEN regexp_full_match(ot, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN CAST(timezone('UTC', try_cast(ot AS TIMESTAMPTZ)) AS TIMESTAMP)
    WHEN regexp_full_match(ot, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(ot AS TIMESTAMP)
  END AS order_time FROM f
)
SELECT "partition", "offset", oid AS order_id, CAST(uid AS BIGINT) AS user_id, order_time,
       try_cast(trim(j->>'amount') AS DECIMAL(12,2)) AS amount, j->>'currency' AS currency,
       j->>'note' AS note, CAST(timezone('UTC', arrival_time) AS TIMESTAMP) AS arrival_time
FROM t
WHERE oidt = 'VARCHAR' AND oid <> '' AND regexp_full_match(uid, '[+-]?[0-9]+')
  AND try_cast(uid AS BIGINT) IS NOT NULL AND order_time IS NOT NULL
"""

DECODED_LOGINS_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival_time, try_cast(decode(value) AS JSON) AS j
  FROM login_messages WHERE value IS NOT NULL
), f AS (
  SELECT *, regexp_replace(j->>'userId', '^\s+|\s+$', '', 'g') AS uid, j->>'loginTime' AS lt,
         lower(regexp_replace(j->>'ip', '^\s+|\s+$', '', 'g')) AS ipn
  FROM raw WHERE json_type(j) = 'OBJECT'
)
SELECT "partition", "offset", CAST(uid AS BIGINT) AS user_id,
       CASE WHEN ipn <> '' AND ipn <> 'unknown' THEN ipn END AS ip,
       CAST(timezone('UTC', try_cast(lt AS TIMESTAMPTZ)) AS TIMESTAMP) AS login_time,
       j->>'userAgent' AS user_agent, CAST(timezone('UTC', arrival_time) AS TIMESTAMP) AS arrival_time
FROM f
WHERE regexp_full_match(uid, '[+-]?[0-9]+') AND try_cast(uid AS BIGINT) IS NOT NULL
  AND regexp_full_match(lt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
"""

_CSV_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'

PARSED_CLICKS_SQL = r"""
WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l
  FROM click_lines
), s AS (
  SELECT * FROM c WHERE line_no <> 1 AND trim(l) <> '' AND NOT starts_with(l, '#')
), p AS (
  SELECT file_name, line_no,
         list_transform([regexp_extract(l, '^<F>,<F>,<F>,<F>,<F>$', 1), regexp_extract(l, '^<F>,<F>,<F>,<F>,<F>$', 2),
                         regexp_extract(l, '^<F>,<F>,<F>,<F>,<F>$', 3), regexp_extract(l, '^<F>,<F>,<F>,<F>,<F>$', 4),
                         regexp_extract(l, '^<F>,<F>,<F>,<F>,<F>$', 5)],
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM s WHERE regexp_full_match(l, '<F>,<F>,<F>,<F>,<F>')
), t AS (
  SELECT file_name, line_no, f, regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS uid, f[4] AS ts,
         CASE WHEN regexp_full_match(f[4], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                THEN CAST(timezone('UTC', try_cast(f[4] AS TIMESTAMPTZ)) AS TIMESTAMP)
              WHEN regexp_full_match(f[4], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                THEN try_cast(f[4] AS TIMESTAMP) END AS event_time
  FROM p
)
SELECT file_name, line_no, CAST(uid AS BIGINT) AS user_id, f[2] AS session_id,
       lower(regexp_replace(f[3], '^\s+|\s+$', '', 'g')) AS action, event_time, f[5] AS page
FROM t
WHERE regexp_full_match(uid, '[+-]?[0-9]+') AND try_cast(uid AS BIGINT) IS NOT NULL
  AND event_time IS NOT NULL
""".replace("<F>", _CSV_FIELD)

TYPED_ACTIVITY_SQL = r"""
WITH t AS (
  SELECT row_id,
    CASE WHEN regexp_full_match(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN try_cast(regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(swim_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(replace(swim_time, 'T', ' ') AS TIMESTAMP) END AS swim_time,
    try_cast(trim(amount) AS DECIMAL(10,3)) AS amount,
    try_cast(trim(depth) AS DECIMAL(10,2)) AS depth,
    CAST(timezone('UTC', inserted_at) AS TIMESTAMP) AS inserted_at
  FROM activity_rows
)
SELECT * FROM t WHERE user_id IS NOT NULL AND swim_time IS NOT NULL
"""

UNIQUE_ORDERS_SQL = f"""
WITH d AS ({DECODED_ORDERS_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival_time, "partition", "offset") AS rn
  FROM d) WHERE rn = 1
"""
