"""Streaming detectors and landing jobs.

The ``*_stream`` functions turn a stream of records into a stream of results
and work on any source: a Kafka subscription (``topics.stream_topics``) or
files of landed records. The functions taking ``(spark, tables_dir)`` replay
a landed table as a stream, run it to the end of its input through
checkpointed Parquet sinks, and return what the sink holds. With a ``folder``,
a run goes on where the one before it on that folder stopped; ``last=False``
leaves its windows open for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import windows as W
from tripwire.plans import inputs, rules
from tripwire.plans.windows import FIVE_MINUTES_MS, HALF_HOUR_MS
from tripwire.sources import activity as activity_source
from tripwire.sources import clicks, topics
from tripwire.sources.followed import follow_table
from tripwire.streaming.runner import StreamRun, real_events, table_stream

TEN_MINUTES = "10 minutes"
#: Least length of a block of window starts in the rule table's state.
BLOCK_MS = 3_600_000


def order_windows(orders: DataFrame, run: StreamRun | None = None,
                  min_orders: int = 3, delay: str = TEN_MINUTES) -> DataFrame:
    """Closed half-hour windows ``w`` that slide by 5 minutes and hold at least
    ``min_orders`` distinct orders of a user."""
    orders = orders.select("user_id", "order_id", "order_time")
    if run is not None:
        orders = run.with_end_marker(orders, "order_time")
    live = orders.withWatermark("order_time", delay).where(real_events("order_time"))
    w = W.window_of(F.col("order_time"), HALF_HOUR_MS, FIVE_MINUTES_MS)
    return (live.groupBy("user_id", w.alias("w"))
            .agg(F.size(F.collect_set("order_id")).cast("bigint").alias("order_count"))
            .where(F.col("order_count") >= min_orders))


def values_by_block(events: DataFrame, time_col: str, value_col: str, least: int, name: str,
                    run: StreamRun | None = None, delay: str = TEN_MINUTES) -> DataFrame:
    """Half-hour windows that slide by 5 minutes and hold at least ``least`` different values of a user.

    Those that start in the same half-hour, the ``block``, are in one row, in the array ``name``;
    each has its ``start`` and ``values``. The values are kept per user and block, twice each,
    and not once for each of the six windows that hold them.
    """
    events = events.select("user_id", value_col, time_col)
    if run is not None:
        events = run.with_end_marker(events, time_col)
    live = events.withWatermark(time_col, delay).where(real_events(time_col))
    # An hour holds all that belongs to the half-hour windows starting in its first half.
    block = W.window_of(F.col(time_col), 2 * HALF_HOUR_MS, HALF_HOUR_MS)
    slot = W.floor_time(F.col(time_col), FIVE_MINUTES_MS)
    held = (live.groupBy("user_id", block.alias("block"))
            .agg(F.collect_set(F.struct(slot.alias("at"), F.col(value_col).alias("value"))).alias("held"))
            .where(F.size("held") >= least))
    slide, size = (F.expr(f"INTERVAL {ms // 1000} SECOND") for ms in (FIVE_MINUTES_MS, HALF_HOUR_MS))
    starts = F.sequence(F.col("block.start"), F.col("block.start") + size - slide, slide)
    values = lambda s: F.array_distinct(F.transform(
        F.filter("held", lambda e: (e["at"] >= s) & (e["at"] < s + size)), lambda e: e["value"]))
    windows = F.transform(starts, lambda s: F.struct(s.alias("start"), values(s).alias("values")))
    return (held.select("user_id", "block", F.filter(windows, lambda w: F.size(w["values"]) >= least).alias(name))
            .where(F.size(name) > 0))


def order_bursts_stream(records: DataFrame, run: StreamRun | None = None,
                        min_orders: int = 3, delay: str = TEN_MINUTES) -> DataFrame:
    """Users with ``min_orders`` distinct orders in a 30-minute window sliding
    by 5 minutes, emitted once when the watermark passes the window."""
    return (order_windows(topics.decode_orders(records).rows, run, min_orders, delay)
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("detection_time"), "order_count"))


def stream_order_bursts(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                        files_per_batch: int | None = None) -> DataFrame:
    """Order bursts over the order topic read as a stream (10-minute watermark).

    A run with ``last=False`` leaves windows open; the next one on its ``folder`` goes on from there.
    """
    run = StreamRun(spark, "stream_order_bursts", folder)
    records = table_stream(spark, tables_dir, inputs.ORDER_RECORDS, files_per_batch)
    return run.advance(order_bursts_stream(records, run), "bursts", last)


def deduped_orders_stream(records: DataFrame, delay: str = TEN_MINUTES) -> DataFrame:
    """Decoded orders with redeliveries dropped on the fly; an order id is
    remembered only until the watermark passes its order time plus the delay."""
    orders = topics.decode_orders(records).rows
    return orders.withWatermark("order_time", delay).dropDuplicatesWithinWatermark(["order_id"])


def stream_dedupe_orders(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Redelivered orders dropped from the order stream with watermark-bounded state."""
    run = StreamRun(spark, "stream_dedupe_orders", folder)
    records = table_stream(spark, tables_dir, inputs.ORDER_RECORDS, files_per_batch)
    return run.run_once(deduped_orders_stream(records), "orders")


def click_counts_stream(lines: DataFrame, run: StreamRun | None = None,
                        width_ms: int = 300_000, delay: str = TEN_MINUTES) -> DataFrame:
    """Click events per action in tumbling windows, emitted once closed."""
    events = clicks.parse_click_lines(lines).rows.select("action", "event_time")
    if run is not None:
        events = run.with_end_marker(events, "event_time")
    live = events.withWatermark("event_time", delay).where(real_events("event_time"))
    w = W.window_of(F.col("event_time"), width_ms)
    return (live.groupBy("action", w.alias("w")).agg(F.count(F.lit(1)).alias("event_count"))
            .select("action", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "event_count"))


def stream_click_counts(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                        files_per_batch: int | None = None) -> DataFrame:
    """Click events per action in 5-minute tumbling windows, as a stream."""
    run = StreamRun(spark, "stream_click_counts", folder)
    lines = table_stream(spark, tables_dir, inputs.CLICK_LINES, files_per_batch)
    return run.advance(click_counts_stream(lines, run), "counts", last)


def click_sessions_stream(lines: DataFrame, run: StreamRun | None = None,
                          gap: str = "300 seconds", delay: str = TEN_MINUTES) -> DataFrame:
    """Click sessions per session id (Spark session windows), emitted once
    each session has closed behind the watermark."""
    events = clicks.parse_click_lines(lines).rows.select(
        "session_id", "user_id", "action", "event_time")
    if run is not None:
        events = run.with_end_marker(events, "event_time")
    live = events.withWatermark("event_time", delay).where(real_events("event_time"))
    s = F.session_window("event_time", gap)
    return (live.groupBy("session_id", s.alias("s"))
            .agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("action") == "click").alias("clicks"))
            .select("session_id", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "user_id", "events", "clicks"))


def stream_click_sessions(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                          files_per_batch: int | None = None) -> DataFrame:
    """Click sessions computed over the click lines read as a stream."""
    run = StreamRun(spark, "stream_click_sessions", folder)
    lines = table_stream(spark, tables_dir, inputs.CLICK_LINES, files_per_batch)
    return run.advance(click_sessions_stream(lines, run), "sessions", last)


def rule_table_stream(lines: DataFrame, rule_rows: DataFrame, delay_ms: int,
                      run: StreamRun | None = None) -> DataFrame:
    """Rule-table window counts over a click stream, each rule window emitted once.

    Event times are kept per user and block of window starts, once for all rules of the
    same event type, size and slide. A closed block gives the windows that reach a rule's
    minimum, so that no event is repeated for every window holding it. ``delay_ms`` is the
    largest watermark delay plus window size of the rules; the watermark, which is on the
    blocks, waits for the longest block besides. No event within any rule's own delay is dropped.
    """
    shape = ["event_type", "size_ms", "slide_ms"]
    length = F.greatest("size_ms", F.lit(BLOCK_MS))
    events = clicks.parse_click_lines(lines).rows.select("user_id", F.col("action").alias("event_type"), "event_time")
    blocks = W.starts_blocks(F.col("event_time"), F.col("size_ms"), F.col("slide_ms"), length)
    tagged = events.join(rule_rows.select(*shape).distinct(), "event_type").select(
        *shape, "user_id", F.unix_micros("event_time").alias("at"), F.explode(blocks).alias("block"))
    if run is not None:
        tagged = run.with_end_marker(tagged, "block")
    live = (tagged.withWatermark("block", f"{int(delay_ms) + max(int(delay_ms), BLOCK_MS)} milliseconds")
            .where(real_events("block")))
    held = live.groupBy(*shape, "user_id", "block").agg(F.collect_list("at").alias("times"))
    found = held.join(rule_rows, shape).select("rule_name", "rule_index", "user_id", "size_ms", F.explode(
        W.windows_in_block(F.col("block"), length, F.col("times"), F.col("size_ms"), F.col("slide_ms"),
                           F.col("min_count"))).alias("w"))
    return found.select("rule_name", "rule_index", "user_id", F.timestamp_micros("w.start").alias("window_start"),
                        F.timestamp_micros(F.col("w.start") + F.col("size_ms") * 1000).alias("window_end"),
                        F.size("w.times").cast("bigint").alias("event_count"))


def stream_rule_table_eval(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                           files_per_batch: int | None = None) -> DataFrame:
    """The active rule table evaluated continuously over the click stream."""
    rule_rows = rules.active_window_rules(inputs.read_rule_docs(spark, tables_dir), "click_lines")
    bound = rule_rows.agg(F.max(F.col("watermark_ms") + F.col("size_ms"))).first()[0] or 0
    run = StreamRun(spark, "stream_rule_table_eval", folder)
    lines = table_stream(spark, tables_dir, inputs.CLICK_LINES, files_per_batch)
    return run.advance(rule_table_stream(lines, rule_rows, bound, run), "rule_windows", last)


def bursts_with_ips_stream(orders: DataFrame, logins: DataFrame, run: StreamRun | None = None, min_orders: int = 3,
                           min_ips: int = 2, delay: str = TEN_MINUTES) -> DataFrame:
    """Windows in which a user has ``min_orders`` distinct orders and logs in from ``min_ips`` addresses.

    Both sides are windowed streams. They are joined by block of windows, and only blocks in
    which a window has enough orders, or enough addresses, reach the join.
    """
    b = values_by_block(orders, "order_time", "order_id", min_orders, "bursts", run, delay)
    ips = values_by_block(logins.where(F.col("ip").isNotNull()), "login_time", "ip", min_ips, "used", run, delay)
    # The order ids have been counted and needn't be kept until the logins come.
    b = b.withColumn("bursts", F.transform("bursts", lambda w: F.struct(
        w["start"].alias("start"), F.size(w["values"]).cast("bigint").alias("order_count"))))
    pairs = F.flatten(F.transform("bursts", lambda w: F.transform(
        F.filter("used", lambda u: u["start"] == w["start"]),
        lambda u: F.struct(w["start"].alias("start"), w["order_count"].alias("order_count"), u["values"].alias("ips")))))
    return (b.join(ips, ["user_id", "block"]).select("user_id", F.explode(pairs).alias("w"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    (F.col("w.start") + F.expr(f"INTERVAL {HALF_HOUR_MS // 1000} SECOND")).alias("detection_time"),
                    "w.order_count", F.size("w.ips").alias("ip_count"), F.array_sort("w.ips").alias("ips")))


def stream_detector_join(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                         files_per_batch: int | None = None) -> DataFrame:
    """Order bursts and per-window login addresses, each a windowed stream,
    joined on user and window; pairs with two or more addresses."""
    run = StreamRun(spark, "stream_detector_join", folder)
    orders = topics.decode_orders(table_stream(spark, tables_dir, inputs.ORDER_RECORDS, files_per_batch)).rows
    logins = topics.decode_logins(table_stream(spark, tables_dir, inputs.LOGIN_RECORDS, files_per_batch)).rows
    return run.advance(bursts_with_ips_stream(orders, logins, run), "bursts_with_ips", last)


def land_orders(records: DataFrame, run: StreamRun) -> tuple[DataFrame, DataFrame]:
    """Decoded orders with their UTC order date, and rejected records."""
    decoded = topics.decode_orders(records)
    return decoded.rows.withColumn("order_date", F.to_date("order_time")), decoded.rejects


def order_landing(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Land the order topic as Parquet partitioned by order date, each record
    exactly once across restarts; undecodable records go to a quarantine."""
    run = StreamRun(spark, "order_landing", folder)
    rows, rejects = land_orders(table_stream(spark, tables_dir, inputs.ORDER_RECORDS, files_per_batch), run)
    q1 = run.start(rows, "orders", partition_by=["order_date"])
    q2 = run.start(rejects, "quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return run.table("orders").select(*topics.ORDER_COLUMNS, "order_date")


def click_landing(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Land click lines as typed Parquet partitioned by event date, each line
    exactly once across restarts; unparsable lines go to a quarantine."""
    run = StreamRun(spark, "click_landing", folder)
    parsed = clicks.parse_click_lines(table_stream(spark, tables_dir, inputs.CLICK_LINES, files_per_batch))
    q1 = run.start(parsed.rows.withColumn("event_date", F.to_date("event_time")), "clicks",
                   partition_by=["event_date"])
    q2 = run.start(parsed.rejects, "quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return run.table("clicks").select(*clicks.CLICK_COLUMNS, "event_date")


def abnormal_activity_stream(rows: DataFrame, run: StreamRun | None = None,
                             min_rows: int = 3, delay: str = TEN_MINUTES) -> DataFrame:
    """Abnormal activity windows over a stream of raw activity rows, each emitted once after
    the watermark on the activity time passes it.

    Times are kept per user and half-hour, twice each, and not once for each of the six windows
    that hold them. A window is emitted with the others that start in the same half-hour.
    """
    typed = activity_source.typed_activity(rows).select("user_id", "swim_time")
    if run is not None:
        typed = run.with_end_marker(typed, "swim_time")
    live = typed.withWatermark("swim_time", delay).where(real_events("swim_time"))
    # A window of an hour holds all that belongs to the half-hour windows starting in its first half.
    both = W.window_of(F.col("swim_time"), 2 * HALF_HOUR_MS, HALF_HOUR_MS)
    held = live.groupBy("user_id", both.alias("b")).agg(F.collect_list(F.unix_micros("swim_time")).alias("times"))
    w = W.windows_in_block(F.col("b.start"), HALF_HOUR_MS, F.col("times"), HALF_HOUR_MS, FIVE_MINUTES_MS, min_rows)
    return (held.select("user_id", F.explode(w).alias("w"))
            .select("user_id", F.timestamp_micros("w.start").alias("windows_start"),
                    F.timestamp_micros(F.col("w.start") + HALF_HOUR_MS * 1000).alias("window_end"),
                    F.size("w.times").cast("bigint").alias("total_orders"),
                    F.timestamp_micros(F.array_min("w.times")).alias("first_swim_time"),
                    F.timestamp_micros(F.array_max("w.times")).alias("last_swim_time")))


def publish_to_jdbc(url: str, table: str, options: dict[str, str] | None = None,
                    batch_size: int = 500):
    """A ``foreachBatch`` function appending each micro-batch to a database
    table in batches of ``batch_size`` rows, read-committed, and recording the
    batch id in ``<table>_batches``; a replayed batch id is skipped, so a
    restart never writes a batch twice."""
    opts = dict(options or {})

    def publish(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        log = f"{table}_batches"
        try:
            done = (spark.read.format("jdbc").options(url=url, dbtable=log, **opts).load()
                    .where(F.col("batch_id") == batch_id).limit(1).count() > 0)
        except Exception:  # the log table does not exist before the first batch
            done = False
        if done:
            return
        (df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size),
                                         isolationLevel="READ_COMMITTED", **opts)
         .mode("append").save())
        (spark.createDataFrame([(int(batch_id),)], "batch_id bigint").write.format("jdbc")
         .options(url=url, dbtable=log, **opts).mode("append").save())

    return publish


def stream_abnormal_activity(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             last: bool = True) -> DataFrame:
    """Abnormal activity detected over the growing activity table, followed by its row id,
    and appended once per window to the table ``abnormal_behavior`` of the run.

    A later run on the same ``folder`` reads only the rows added since.
    """
    run = StreamRun(spark, "stream_abnormal_activity", folder)
    rows = follow_table(spark, f"{tables_dir.rstrip('/')}/{inputs.ACTIVITY_ROWS}.parquet", "row_id")
    return run.advance(abnormal_activity_stream(rows, run), "abnormal_behavior", last)
