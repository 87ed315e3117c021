"""Time windows aligned to the Unix epoch, half-open ``[start, end)``.

Fixed-width windows use Spark's ``window`` expression, which expands each
event into the ceil(size / slide) windows that can hold it and keeps those
that do; it runs inside whole-stage code generation and also works on
streams. Widths that vary per row (rule tables) use ``sliding_windows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def duration(ms: int) -> str:
    """A Spark interval string for a width in milliseconds."""
    return f"{int(ms)} milliseconds"


def window_of(time: Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Spark window struct (start, end) for fixed size and slide; tumbling if no slide."""
    if slide_ms is None or slide_ms == size_ms:
        return F.window(time, duration(size_ms))
    if slide_ms <= 0 or slide_ms > size_ms:
        raise ValueError(f"slide {slide_ms} ms must lie in (0, size {size_ms} ms]")
    return F.window(time, duration(size_ms), duration(slide_ms))


def floor_time(time: Column, width_ms: int | Column) -> Column:
    """``time`` rounded down to a multiple of ``width_ms`` since the epoch."""
    width_us = (F.lit(width_ms) if isinstance(width_ms, int) else width_ms).cast("bigint") * 1000
    us = F.unix_micros(time)
    return F.timestamp_micros(us - F.pmod(us, width_us))


def tumbling_tag(events: DataFrame, time_col: str, width_ms: int,
                 start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Tag every row with the tumbling window holding ``time_col``; no aggregation."""
    w = F.window(F.col(time_col), duration(width_ms))
    return events.withColumn(start, w.start).withColumn(end, w.end)


def sliding_windows(time: Column, size_ms: Column, slide_ms: Column) -> Column:
    """Array of window starts (as timestamps) of every ``[s, s + size)`` window,
    ``s`` a multiple of ``slide_ms``, that holds ``time``; widths may vary per row.

    The starts are the multiples of the slide in ``(time - size, time]``.
    """
    us = F.unix_micros(time)
    size_us = size_ms.cast("bigint") * 1000
    slide_us = slide_ms.cast("bigint") * 1000
    last = us - F.pmod(us, slide_us)
    # First multiple of the slide strictly greater than time - size.
    low = us - size_us
    first = low - F.pmod(low, slide_us) + slide_us
    return F.transform(F.sequence(first, last, slide_us), lambda s: F.timestamp_micros(s))


def start_range(time: Column, size_ms: int | Column, slide_ms: int | Column) -> list[Column]:
    """``first`` and ``until``: the windows holding ``time`` start at the multiples of
    the slide from ``first`` to before ``until`` (microseconds); widths may vary per row."""
    us = F.unix_micros(time)
    size_us, slide_us = ((F.lit(w) if isinstance(w, int) else w).cast("bigint") * 1000 for w in (size_ms, slide_ms))
    low = us - size_us
    return [(low - F.pmod(low, slide_us) + slide_us).alias("first"), (us - F.pmod(us, slide_us) + slide_us).alias("until")]


def cut_ranges(ranges: DataFrame, length_ms: int, block: str) -> DataFrame:
    """``ranges`` of window starts cut where a ``block`` of ``length_ms``, a multiple of the slide, ends."""
    length = F.lit(length_ms).cast("bigint") * 1000
    first, until = F.col("first"), F.col("until")
    blocks = F.sequence(first - F.pmod(first, length), until - 1 - F.pmod(until - 1, length), length)
    return (ranges.where(first < until).withColumn(block, F.explode(blocks))
            .withColumns({"first": F.greatest(first, F.col(block)), "until": F.least(until, F.col(block) + length)}))


def count_stretches(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches of window starts (``first`` to before ``until``) with the same ``event_count``.

    ``ranges`` has ``keys`` and, per event, the starts of the windows that hold it. A
    window's count only changes where such a range begins or ends, so the events are
    summed up to these changes instead of being repeated for every window. A key has at
    most one change per slide, however many events it has.
    """
    change = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")),
                               F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))))
    changes = (ranges.select(*keys, change.alias("c")).groupBy(*keys, F.col("c.at").alias("first"))
               .agg(F.sum("c.n").alias("_n")).where("_n != 0"))
    by_start = Window.partitionBy(*keys).orderBy("first")
    return (changes.withColumn("event_count", F.sum("_n").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("until", F.lead("first").over(by_start)).where("event_count > 0")
            .select(*keys, "first", "until", "event_count"))


def starts_within(slide_ms: int | Column) -> Column:
    """One row per window start of a stretch, in microseconds."""
    slide_us = (F.lit(slide_ms) if isinstance(slide_ms, int) else slide_ms).cast("bigint") * 1000
    return F.explode(F.sequence(F.col("first"), F.col("until") - slide_us, slide_us))


def starts_blocks(time: Column, size_ms: Column, slide_ms: Column, length_ms: Column) -> Column:
    """Array of the blocks (as timestamps) in which the windows holding ``time`` start.

    Blocks are ``length_ms`` long. With a length of at least the size there are one or two
    of them, however many windows hold the time.
    """
    first, until = start_range(time, size_ms, slide_ms)
    last, length = until - slide_ms.cast("bigint") * 1000, length_ms.cast("bigint") * 1000
    blocks = F.sequence(first - F.pmod(first, length), last - F.pmod(last, length), length)
    return F.transform(blocks, lambda b: F.timestamp_micros(b))


def windows_in_block(block: Column, length_ms: int | Column, times: Column, size_ms: int | Column,
                     slide_ms: int | Column, min_count: int | Column) -> Column:
    """Array of the windows that start in a block and hold at least ``min_count`` of ``times``.

    ``times`` are microseconds. A window has its ``start`` and the times that it holds.
    """
    length, size, slide = ((F.lit(w) if isinstance(w, int) else w).cast("bigint") * 1000
                           for w in (length_ms, size_ms, slide_ms))
    low = F.greatest(F.unix_micros(block), F.array_min(times) - size + 1)
    high = F.least(F.unix_micros(block) + length - 1, F.array_max(times))
    first, last = low + F.pmod(-low, slide), high - F.pmod(high, slide)
    starts = F.when((F.size(times) >= min_count) & (first <= last), F.sequence(first, last, slide))
    windows = F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.filter(times, lambda t: (t >= s) & (t < s + size)).alias("times")))
    return F.filter(windows, lambda w: F.size(w["times"]) >= min_count)


def window_counts(events: DataFrame, keys: list[str], time_col: str, size_ms: int,
                  slide_ms: int | None = None, distinct_col: str | None = None,
                  count_name: str = "event_count", first_name: str | None = None,
                  last_name: str | None = None, start: str = "window_start",
                  end: str = "window_end") -> DataFrame:
    """Per key and window: the row count (or distinct count of ``distinct_col``)
    and optionally the first and last event time.

    The aggregation is partial per input partition before the shuffle on
    (keys, window), so a hot key costs one row per partition and window.
    """
    w = window_of(F.col(time_col), size_ms, slide_ms)
    count = F.count_distinct(F.col(distinct_col)) if distinct_col else F.count(F.lit(1))
    aggs = [count.alias(count_name)]
    if first_name:
        aggs.append(F.min(time_col).alias(first_name))
    if last_name:
        aggs.append(F.max(time_col).alias(last_name))
    out = events.where(F.col(time_col).isNotNull()).groupBy(*keys, w.alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias(start), F.col("_w.end").alias(end),
                      *[a for a in out.columns if a not in keys and a != "_w"])
