"""Window rules over orders, clicks and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import windows as W
from tripwire.plans import inputs

HALF_HOUR_MS = 30 * 60 * 1000
FIVE_MINUTES_MS = 5 * 60 * 1000
DAY_MS = 24 * 3600 * 1000


def order_window_counts(orders: DataFrame, size_ms: int = HALF_HOUR_MS,
                        slide_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Distinct orders per user and sliding window, with first and last order time."""
    return W.window_counts(orders, ["user_id"], "order_time", size_ms, slide_ms,
                           distinct_col="order_id", count_name="order_count",
                           first_name="first_order_time", last_name="last_order_time")


def bursts(orders: DataFrame, min_orders: int = 3, size_ms: int = HALF_HOUR_MS,
           slide_ms: int = FIVE_MINUTES_MS, unique: bool = False) -> DataFrame:
    """Users with at least ``min_orders`` distinct orders in a sliding window;
    the detection time is the window end.

    The copies of an order may differ in time. Their windows are joined into ranges that
    don't overlap, so that each window counts the order once. ``unique`` says that each
    order id comes once; then no task gathers orders to look for copies. Windows are
    counted by user and day of their start, so that a task holds neither a user's whole
    history nor what a caller joins by user.
    """
    orders = orders.where("order_time IS NOT NULL AND order_id IS NOT NULL")
    held = W.start_range(F.col("order_time"), size_ms, slide_ms)
    if unique:
        ranges = orders.select("user_id", *held)
    else:
        copies = orders.groupBy("user_id", "order_id").agg(F.array_sort(F.collect_set(F.struct(*held))).alias("held"))
        apart = F.transform("held", lambda r, i: r.withField("first", F.greatest(
            r["first"], F.get(F.col("held"), i - 1)["until"])))
        ranges = copies.select("user_id", F.explode(apart).alias("r")).select("user_id", "r.first", "r.until")
    by_day = W.cut_ranges(ranges, -(-DAY_MS // slide_ms) * slide_ms, "day")
    start = F.col("_ws")
    return (W.count_stretches(by_day, ["user_id", "day"]).where(F.col("event_count") >= min_orders)
            .withColumn("_ws", W.starts_within(slide_ms))
            .select("user_id", F.timestamp_micros(start).alias("window_start"),
                    F.timestamp_micros(start + size_ms * 1000).alias("detection_time"),
                    F.col("event_count").alias("order_count")))


def sliding_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's distinct orders in every 30-minute window sliding by 5 minutes."""
    return order_window_counts(inputs.decoded_orders(spark, tables_dir))


def order_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with three or more distinct orders in a half-hour sliding window."""
    return bursts(inputs.decoded_orders(spark, tables_dir))


def tagged_orders(spark: SparkSession, tables_dir: str, width_ms: int = 300_000) -> DataFrame:
    """Every decoded order tagged with its tumbling window, without aggregating."""
    orders = inputs.decoded_orders(spark, tables_dir)
    return (W.tumbling_tag(orders, "order_time", width_ms)
            .select("partition", "offset", "user_id", "order_time", "window_start", "window_end"))


def uneven_slide_counts(spark: SparkSession, tables_dir: str, size_ms: int = 300_000,
                        slide_ms: int = 200_000) -> DataFrame:
    """Click events per user in 300 s windows sliding by 200 s (size not a
    multiple of the slide, so an event falls in one or two windows)."""
    return W.window_counts(inputs.parsed_clicks(spark, tables_dir), ["user_id"], "event_time",
                           size_ms, slide_ms)


def activity_bursts(activity: DataFrame, min_rows: int = 3, size_ms: int = HALF_HOUR_MS,
                    slide_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Users with at least ``min_rows`` activity rows in a sliding window, with
    the first and last activity time."""
    counts = W.window_counts(activity, ["user_id"], "swim_time", size_ms, slide_ms,
                             count_name="total_orders", first_name="first_swim_time",
                             last_name="last_swim_time", start="windows_start")
    return (counts.where(F.col("total_orders") >= min_rows)
            .select("user_id", "windows_start", "window_end", "total_orders",
                    "first_swim_time", "last_swim_time"))


def abnormal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with three or more activity rows in a sliding half-hour window."""
    return activity_bursts(inputs.typed_activity_rows(spark, tables_dir))


def sliding_sql(source: str, time_col: str, size_us: int, slide_us: int) -> str:
    """Rows of ``source`` repeated once per sliding window holding them (column ``ws``)."""
    n = -(-size_us // slide_us)
    return f"""
SELECT s.*, make_timestamp((epoch_us(s.{time_col}) // {slide_us} - r.i) * {slide_us}) AS ws
FROM ({source}) s, range({n}) r(i)
WHERE make_timestamp((epoch_us(s.{time_col}) // {slide_us} - r.i) * {slide_us}) + INTERVAL {size_us} MICROSECOND > s.{time_col}
"""


# Reference SQL (DuckDB dialect) for the window queries.
ORDER_WINDOW_COUNTS_SQL = f"""
SELECT user_id, ws AS window_start, ws + INTERVAL 30 MINUTE AS window_end,
       count(DISTINCT order_id) AS order_count, min(order_time) AS first_order_time,
       max(order_time) AS last_order_time
FROM ({sliding_sql(inputs.DECODED_ORDERS_SQL, "order_time", 1_800_000_000, 300_000_000)})
GROUP BY user_id, ws
"""

ORDER_BURSTS_SQL = f"""
SELECT user_id, window_start, window_end AS detection_time, order_count
FROM ({ORDER_WINDOW_COUNTS_SQL}) WHERE order_count >= 3
"""

TAGGED_ORDERS_SQL = f"""
SELECT "partition", "offset", user_id, order_time,
       make_timestamp(epoch_us(order_time) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(order_time) // 300000000 * 300000000 + 300000000) AS window_end
FROM ({inputs.DECODED_ORDERS_SQL})
"""

UNEVEN_SLIDE_COUNTS_SQL = f"""
SELECT user_id, ws AS window_start, ws + INTERVAL 300 SECOND AS window_end, count(*) AS event_count
FROM ({sliding_sql(inputs.PARSED_CLICKS_SQL, "event_time", 300_000_000, 200_000_000)})
GROUP BY user_id, ws
"""

ACTIVITY_BURSTS_SQL = f"""
SELECT user_id, ws AS windows_start, ws + INTERVAL 30 MINUTE AS window_end, count(*) AS total_orders,
       min(swim_time) AS first_swim_time, max(swim_time) AS last_swim_time
FROM ({sliding_sql(inputs.TYPED_ACTIVITY_SQL, "swim_time", 1_800_000_000, 300_000_000)})
GROUP BY user_id, ws HAVING count(*) >= 3
"""
