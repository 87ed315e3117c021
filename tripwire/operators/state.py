"""Keyed state over event tables, in batch: episodes, sessions, bounded lists,
distinct values, running totals and event pairs.

State expires when a key goes idle: an *episode* is a run of one key's events
in which consecutive times are at most ``gap`` apart (an equal gap does not
break it). Within an episode, events are ordered by time and then by the
caller's tie-break columns.

No operator here runs a window function over a whole key or episode, because
one key may hold a large share of all rows. Instead:

* Episodes come from per-(key, bucket) minimum and maximum times, where a
  bucket is ``gap`` wide: no break can fall inside a bucket, so a window over
  each key's non-empty buckets (bounded by time span / gap, not by rows)
  finds every break.
* Running state is a two-level scan. Rows are cut into time *chunks* no
  wider than the gap, so a chunk never straddles two episodes. A window
  inside each chunk gives the in-chunk running value, a small per-chunk
  summary table gives the value carried in from earlier chunks, and a
  many-to-one join on (key, episode, chunk) combines them. Adaptive execution
  splits a skewed join partition or broadcasts a small summary at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 3_600_000


def _us(ms: int | Column) -> Column:
    return ms.cast("bigint") * 1000 if isinstance(ms, Column) else F.lit(int(ms) * 1000)


def _bucket(time: Column, width_ms: int | Column) -> Column:
    return F.floor(F.unix_micros(time) / _us(width_ms)).cast("bigint")


def _chunk_ms(gap_ms: int, chunk_ms: int | None) -> int:
    width = min(gap_ms, chunk_ms or DEFAULT_CHUNK_MS)
    if width <= 0:
        raise ValueError("gap and chunk widths must be positive")
    return width


def with_episodes(events: DataFrame, keys: list[str], time_col: str, gap_ms: int | str,
                  episode: str = "episode") -> DataFrame:
    """Add a 0-based ``episode`` index per key; a gap above ``gap_ms`` starts a new one.

    ``gap_ms`` may name one of ``keys``, when keys differ in their gap.
    Rows with a null key or time are dropped: they belong to no episode.
    """
    gap_ms = F.col(gap_ms) if isinstance(gap_ms, str) else gap_ms
    live = events.where(F.col(time_col).isNotNull())
    for k in keys:
        live = live.where(F.col(k).isNotNull())
    live = live.withColumn("_eb", _bucket(F.col(time_col), gap_ms))
    buckets = live.groupBy(*keys, "_eb").agg(F.min(time_col).alias("_bf"),
                                             F.max(time_col).alias("_bl"))
    by_key = Window.partitionBy(*keys).orderBy("_eb")
    gap = F.unix_micros(F.col("_bf")) - F.unix_micros(F.lag("_bl").over(by_key))
    breaks = F.when(gap > _us(gap_ms), 1).otherwise(0)
    numbered = (buckets.withColumn("_brk", breaks)
                .withColumn(episode, F.sum("_brk").over(
                    by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
                .select(*keys, "_eb", episode))
    return live.join(numbered, [*keys, "_eb"]).drop("_eb")


def episode_summary(events: DataFrame, keys: list[str], time_col: str, gap_ms: int,
                    value_col: str | None = None) -> DataFrame:
    """One row per key and episode: first and last time, expiry, row count and,
    with ``value_col``, the number of distinct non-null values."""
    ep = with_episodes(events, keys, time_col, gap_ms)
    aggs = [F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"),
            F.count(F.lit(1)).alias("rows")]
    if value_col:
        aggs.append(F.count_distinct(F.col(value_col)).alias("distinct_values"))
    out = ep.groupBy(*keys, "episode").agg(*aggs)
    return out.withColumn(
        "expires", F.timestamp_micros(F.unix_micros("last_time") + _us(gap_ms)))


def sessions(events: DataFrame, keys: list[str], time_col: str, gap_ms: int,
             extra_aggs: list[Column] | None = None) -> DataFrame:
    """Session windows: one row per key and session with its start, end (last
    event plus the gap, as Spark's ``session_window`` defines it) and count."""
    ep = with_episodes(events, keys, time_col, gap_ms, "session")
    aggs = [F.min(time_col).alias("session_start"),
            F.timestamp_micros(F.unix_micros(F.max(time_col)) + _us(gap_ms))
            .alias("session_end"),
            F.count(F.lit(1)).alias("events")]
    return ep.groupBy(*keys, "session").agg(*aggs, *(extra_aggs or []))


def _order(time_col: str, tie_cols: list[str]) -> list[Column]:
    return [F.col(time_col), *[F.col(c) for c in tie_cols]]


def _chunked(events: DataFrame, keys: list[str], time_col: str, tie_cols: list[str],
             gap_ms: int, chunk_ms: int | None) -> tuple[DataFrame, list[str], Window]:
    """Episodes plus a chunk index; returns rows, the scan partition columns
    and the in-chunk running window."""
    ep = with_episodes(events, keys, time_col, gap_ms)
    ep = ep.withColumn("_chunk", _bucket(F.col(time_col), _chunk_ms(gap_ms, chunk_ms)))
    part = [*keys, "episode", "_chunk"]
    running = (Window.partitionBy(*part).orderBy(*_order(time_col, tie_cols))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ep, part, running


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def running_totals(events: DataFrame, keys: list[str], time_col: str, tie_cols: list[str],
                   value_col: str, gap_ms: int, chunk_ms: int | None = None,
                   sum_type: str | None = None) -> DataFrame:
    """Per row: running count of rows and running sum, min and max of non-null
    ``value_col`` within the row's episode, up to and including the row."""
    ep, part, running = _chunked(events, keys, time_col, tie_cols, gap_ms, chunk_ms)
    v = F.col(value_col)
    rows = (ep.withColumn("_c_n", F.count(F.lit(1)).over(running))
            .withColumn("_c_sum", F.sum(v).over(running))
            .withColumn("_c_min", F.min(v).over(running))
            .withColumn("_c_max", F.max(v).over(running)))
    chunks = ep.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.sum(v).alias("_s"),
                                   F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    before = (Window.partitionBy(*keys, "episode").orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = chunks.select(*part,
                            F.sum("_n").over(before).alias("_p_n"),
                            F.sum("_s").over(before).alias("_p_sum"),
                            F.min("_lo").over(before).alias("_p_min"),
                            F.max("_hi").over(before).alias("_p_max"))
    out = rows.join(carried, part)
    total = F.when(F.col("_p_sum").isNull(), F.col("_c_sum")) \
        .when(F.col("_c_sum").isNull(), F.col("_p_sum")) \
        .otherwise(F.col("_c_sum") + F.col("_p_sum"))
    if sum_type:
        total = total.cast(sum_type)
    out = (out.withColumn("running_count", (F.col("_c_n") + F.coalesce("_p_n", F.lit(0)))
                          .cast("bigint"))
           .withColumn("running_sum", total)
           .withColumn("running_min", F.least("_c_min", "_p_min"))
           .withColumn("running_max", F.greatest("_c_max", "_p_max")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def last_values(events: DataFrame, keys: list[str], time_col: str, tie_cols: list[str],
                value_col: str, limit: int, gap_ms: int, chunk_ms: int | None = None,
                out_col: str = "values") -> DataFrame:
    """Bounded list state: per row, the last ``limit`` non-null values of the
    episode up to and including the row, oldest first; repeats are kept."""
    ep, part, running = _chunked(events, keys, time_col, tie_cols, gap_ms, chunk_ms)
    v = F.col(value_col)
    # Number the non-null values inside the chunk; a range frame over that
    # number holds exactly the last `limit` of them (null rows add nothing).
    ep = ep.withColumn("_nn", F.count(v).over(running))
    by_nn = Window.partitionBy(*part).orderBy("_nn").rangeBetween(-(limit - 1), 0)
    rows = ep.withColumn("_c_list", F.collect_list(v).over(by_nn))
    order = F.struct(*_order(time_col, tie_cols))
    chunk_tail = (rows.where(v.isNotNull()).groupBy(*part)
                  .agg(F.max_by("_c_list", order).alias("_tail")))
    all_chunks = ep.select(*part).distinct()
    by_chunk = Window.partitionBy(*keys, "episode").orderBy("_chunk")
    # State after each chunk that has values: last `limit` over the previous
    # `limit` such chunks (each holds at least one value).
    after = chunk_tail.withColumn(
        "_after", _last_n(F.flatten(F.collect_list("_tail").over(
            by_chunk.rowsBetween(-(limit - 1), Window.currentRow))), limit))
    carried = (all_chunks.join(after.select(*part, "_after"), part, "left")
               .withColumn("_before", F.last("_after", ignorenulls=True).over(
                   by_chunk.rowsBetween(Window.unboundedPreceding, -1)))
               .select(*part, "_before"))
    out = rows.join(carried, part)
    merged = F.concat(F.coalesce("_before", F.array().cast("array<string>")), "_c_list")
    out = out.withColumn(out_col, _last_n(merged, limit))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def part_episodes(parts: DataFrame, keys: list[str], asked: DataFrame, gap: str, episode: str = "episode") -> DataFrame:
    """Events summed up by chunk, once for each gap asked of their key, with the ``episode`` they lie in.

    A part has a ``chunk`` and the ``first`` and ``last`` time (microseconds) of some of its
    events. Chunks are no longer than any gap, so that episodes only end between them.
    ``asked`` is one row with ``gaps``: an array of the first key, the ``gap`` in
    milliseconds and other columns, which are added to the rows.
    """
    ordered = Window.partitionBy(*keys).orderBy("chunk", "first").rowsBetween(Window.unboundedPreceding, -1)
    by_gap = Window.partitionBy(*keys, gap).orderBy("chunk", "first").rowsBetween(Window.unboundedPreceding, 0)
    added = [f.name for f in asked.schema["gaps"].dataType.elementType if f.name != keys[0]]
    return (parts.withColumn("_idle", F.col("first") - F.max("last").over(ordered)).crossJoin(asked.select("gaps"))
            .withColumn("_g", F.explode(F.filter("gaps", lambda g: g[keys[0]] == F.col(keys[0]))))
            .select(*parts.columns, "_idle", *[F.col("_g")[c].alias(c) for c in added])
            .withColumn(episode, F.count_if(F.col("_idle") > _us(F.col(gap))).over(by_gap)).drop("_idle"))


def nth_event_times(chunks: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
    """``chunks`` joined with ``wanted`` where they hold the ``nth`` event, with ``reached``, its time.

    A chunk has its ``times``, their number ``n`` and ``end``, the number of events up to
    its end. Only the times of the chunk that holds the event are sorted.
    """
    place = F.col("nth") - (F.col("end") - F.col("n"))
    return (chunks.join(wanted, on).where((place >= 1) & (place <= F.col("n")))
            .withColumn("reached", F.get(F.array_sort("times"), (place - 1).cast("int"))))


def first_appearances(events: DataFrame, keys: list[str], time_col: str,
                      tie_cols: list[str], value_col: str, gap_ms: int,
                      top: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows with episodes, and per (key, episode, value) the first appearance
    of each non-null value with its rank ``_rank`` (1 = first value seen).

    With ``top``, only the first ``top`` values are kept; Spark applies that
    limit per group before the shuffle (window group limit).
    """
    ep = with_episodes(events, keys, time_col, gap_ms)
    order = F.struct(*_order(time_col, tie_cols)).alias("_first")
    firsts = (ep.where(F.col(value_col).isNotNull())
              .groupBy(*keys, "episode", value_col).agg(F.min(order).alias("_first")))
    if top is not None:
        rank = F.row_number().over(Window.partitionBy(*keys, "episode").orderBy("_first"))
        firsts = firsts.withColumn("_rank", rank).where(F.col("_rank") <= top)
    return ep, firsts


def first_distinct_values(events: DataFrame, keys: list[str], time_col: str,
                          tie_cols: list[str], value_col: str, limit: int, gap_ms: int,
                          out_col: str = "values") -> DataFrame:
    """Distinct-value state: per row, the first ``limit`` distinct non-null
    values to appear in the episode up to and including the row, sorted."""
    ep, firsts = first_appearances(events, keys, time_col, tie_cols, value_col, gap_ms, limit)
    per_episode = firsts.groupBy(*keys, "episode").agg(
        F.collect_list(F.struct("_first", F.col(value_col).alias("v"))).alias("_seen"))
    out = ep.join(per_episode, [*keys, "episode"], "left")
    me = F.struct(*_order(time_col, tie_cols))
    seen = F.coalesce("_seen", F.array().cast(per_episode.schema["_seen"].dataType))
    out = out.withColumn(out_col, F.array_sort(F.transform(
        F.filter(seen, lambda x: x["_first"] <= me), lambda x: x["v"])))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def previous_event(events: DataFrame, keys: list[str], time_col: str, tie_cols: list[str],
                   carry: list[str], gap_ms: int, chunk_ms: int | None = None,
                   prefix: str = "a_") -> DataFrame:
    """Pair each row with the previous row of its episode (the state of limit
    2): adds ``prefix``-named copies of ``carry`` columns, null for the first."""
    ep, part, running = _chunked(events, keys, time_col, tie_cols, gap_ms, chunk_ms)
    in_chunk = Window.partitionBy(*part).orderBy(*_order(time_col, tie_cols))
    packed = F.struct(*[F.col(c) for c in carry])
    rows = ep.withColumn("_prev", F.lag(packed).over(in_chunk))
    order = F.struct(*_order(time_col, tie_cols))
    tails = ep.groupBy(*part).agg(F.max_by(packed, order).alias("_tail"))
    by_chunk = Window.partitionBy(*keys, "episode").orderBy("_chunk")
    carried = tails.select(*part, F.lag("_tail").over(by_chunk).alias("_before"))
    out = rows.join(carried, part).withColumn("_p", F.coalesce("_prev", "_before"))
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_p")[c])
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def previous_events(events: DataFrame, keys: list[str], time_col: str, tie_cols: list[str], carry: list[str],
                    limit: int, gap_ms: int, chunk_ms: int | None = None, prefix: str = "a_") -> DataFrame:
    """Pair each row with each of the ``limit - 1`` rows before it in its episode.

    One row per pair, with ``prefix``-named copies of the earlier row's ``carry``
    columns; a row that is the first of its episode gives none. Only the last
    ``limit - 1`` records of a time chunk are carried on to later ones.
    """
    if limit < 2:
        raise ValueError("a pair needs a limit of at least 2")
    ep, part, _ = _chunked(events, keys, time_col, tie_cols, gap_ms, chunk_ms)
    in_chunk = Window.partitionBy(*part).orderBy(*_order(time_col, tie_cols))
    record = F.struct(*[F.col(c) for c in carry])
    rows = (ep.withColumn("_c_list", F.collect_list(record).over(in_chunk.rowsBetween(1 - limit, -1)))
            .withColumn("_c_tail", F.collect_list(record).over(in_chunk.rowsBetween(2 - limit, 0)))
            .withColumn("_c_next", F.lead(F.lit(1)).over(in_chunk)))
    by_chunk = Window.partitionBy(*keys, "episode").orderBy("_chunk")
    # Every chunk has a record at least, so that as many chunks hold enough of them.
    before = F.flatten(F.collect_list("_c_tail").over(by_chunk.rowsBetween(1 - limit, -1)))
    carried = rows.where("_c_next IS NULL").select(*part, _last_n(before, limit - 1).alias("_before"))
    held = _last_n(F.concat("_before", "_c_list"), limit - 1)
    out = rows.join(carried, part).withColumn("_p", F.explode(held))
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_p")[c])
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def greatest_before(rows: DataFrame, time_col: str, value_col: str,
                    widths_ms: tuple[int, ...] = (600_000, 86_400_000)) -> DataFrame:
    """For each distinct ``time_col``, the greatest ``value_col`` of all rows with an earlier time, as ``before``.

    The maximum is carried over the times of each ten minutes, then over the ten
    minutes of each day, then over the days, so that no task scans more than one such
    stretch. ``before`` is null for the first time.
    """
    at = rows.groupBy(F.col(time_col)).agg(F.max(value_col).alias("_v")).withColumn("_at", F.unix_micros(time_col))
    level, levels = at.select("_at", "_v"), []
    for width in (*widths_ms, None):
        stretch = F.lit(0) if width is None else F.floor(F.col("_at") / (width * 1000)) * (width * 1000)
        level = level.withColumn("_in", stretch.cast("bigint"))
        earlier = Window.partitionBy("_in").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        levels.append(level.select("_at", "_in", F.max("_v").over(earlier).alias("_b")))
        level = level.groupBy("_in").agg(F.max("_v").alias("_v")).withColumnRenamed("_in", "_at")
    found = levels.pop()
    while levels:
        wider = found.select(F.col("_at").alias("_in"), F.col("_b").alias("_w"))
        lower = levels.pop()
        found = lower.join(wider, "_in").select("_at", F.greatest("_b", "_w").alias("_b"))
    return found.select(F.timestamp_micros("_at").alias(time_col), F.col("_b").alias("before"))
