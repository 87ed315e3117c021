"""Keyed state over streams: address lists, running totals and fraud alerts.

Each job has two steps in one streaming query. Events are first summed up per user
and five-minute slot, which Spark does partly before the shuffle, so that a heavy
user's events are spread over tasks. A slot is passed on once the watermark has
closed it. The few rows per user and slot then update the user's state in time
order. State, timers and progress live in the query's checkpoint; a stopped job
that is started again on its folder goes on where it was.

A user's state is cleared when the user has been idle for longer than the gap. An
event-time timer removes what idle users leave behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tripwire.operators.windows import duration
from tripwire.plans import fraud, inputs
from tripwire.plans.state import SEVEN_DAYS_MS
from tripwire.plans.windows import FIVE_MINUTES_MS, HALF_HOUR_MS
from tripwire.sources import activity, topics
from tripwire.streaming.detectors import TEN_MINUTES, order_windows
from tripwire.streaming.runner import StreamRun, real_events, table_stream

_TOTALS = "running_count bigint, amount_sum decimal(20,3), amount_min decimal(10,3), amount_max decimal(10,3)"


class IdleState(StatefulProcessor):
    """State per user that ends after ``gap_ms`` without events.

    Rows hold ``slot_end`` and, for slots of events, ``first_at`` and ``last_at``, all
    in microseconds. Subclasses keep their state in ``self.value`` while rows are
    processed, so that the store is read and written once per user and micro-batch.
    """

    def __init__(self, gap_ms: int):
        self.gap = gap_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last_at = handle.getValueState("last_at", "at bigint")
        self.open(handle)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        held = self.last_at.get()
        last = held[0] if held else None
        known = last is not None
        self.value = self.load() if known else self.empty()
        for row in sorted(rows, key=lambda r: (r.slot_end, r.first_at is None, r.first_at)):
            if row.first_at is not None:
                if last is not None and row.first_at - last > self.gap:
                    self.value = self.empty()
                last = row.last_at if last is None else max(last, row.last_at)
            yield from self.step(key[0], row, last)
        # New state that this batch's timers would clear again is not stored at all.
        if last is not None and (known or self._expiry(last) >= timerValues.getCurrentWatermarkInMs()):
            self.last_at.update((last,))
            self.store()
            if not known:
                self.handle.registerTimer(self._expiry(last))

    def _expiry(self, last: int) -> int:
        """When, in milliseconds, no slot that is still open can continue the state."""
        return (last + self.gap) // 1000 + FIVE_MINUTES_MS

    def handleInitialState(self, key: Any, initialState: Row, timerValues: Any) -> None:
        self.value = self.given(initialState)
        self.last_at.update((initialState.last_at,))
        self.store()
        self.handle.registerTimer(self._expiry(initialState.last_at))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        if self.last_at.exists():
            expiry = self._expiry(self.last_at.get()[0])
            if expiry > expiredTimerInfo.getExpiryTimeInMs():
                self.handle.registerTimer(expiry)
            else:
                self.last_at.clear()
                self.value = self.empty()
                self.store()
        yield from ()

    def close(self) -> None:
        pass


class LastAddresses(IdleState):
    """A list of the last ``limit`` addresses, repeats included."""

    def __init__(self, gap_ms: int, limit: int):
        super().__init__(gap_ms)
        self.limit = limit

    def open(self, handle):
        self.ips = handle.getListState("ips", "ip string")

    def empty(self):
        return []

    def given(self, row):
        return list(row.ips)

    def load(self):
        return [held[0] for held in self.ips.get()]

    def store(self):
        self.ips.clear()
        if self.value:
            self.ips.put([(ip,) for ip in self.value])

    def step(self, user, row, last):
        self.value = (self.value + list(row.ips))[-self.limit:]
        yield Row(user_id=user, slot_end=row.slot_end, last_at=row.last_at, ips=self.value)


class DistinctAddresses(IdleState):
    """A map from each address to its first use; with ``limit``, of the first so many."""

    def __init__(self, gap_ms: int, limit: int | None = None):
        super().__init__(gap_ms)
        self.limit = limit

    def open(self, handle):
        self.ips = handle.getMapState("ips", "ip string", "first_at bigint")

    def empty(self):
        return {}

    def given(self, row):
        return dict.fromkeys(row.ips, row.last_at)

    def load(self):
        self.stored = {ip[0]: at[0] for ip, at in self.ips.iterator()}
        return dict(self.stored)

    def store(self):
        stored = getattr(self, "stored", {})
        self.stored = {}
        if stored.keys() - self.value.keys() or not self.value:
            self.ips.clear()
            stored = {}
        for ip in self.value.keys() - stored.keys():
            self.ips.updateValue((ip,), (self.value[ip],))

    def add(self, row):
        if row.ip is not None and row.ip not in self.value and (self.limit is None or len(self.value) < self.limit):
            self.value[row.ip] = row.first_at

    def step(self, user, row, last):
        self.add(row)
        yield Row(user_id=user, slot_end=row.slot_end, last_at=last, ips=sorted(self.value))


class FraudAlerts(DistinctAddresses):
    """Order windows that close while the user's state holds at least ``min_ips`` addresses."""

    def __init__(self, gap_ms: int, min_ips: int):
        super().__init__(gap_ms)
        self.min_ips = min_ips

    def step(self, user, row, last):
        self.add(row)
        if row.order_count and last is not None and row.slot_end - last <= self.gap and len(self.value) >= self.min_ips:
            yield Row(user_id=user, slot_end=row.slot_end, order_count=row.order_count, ips=sorted(self.value))


class RunningTotals(IdleState):
    """Count, sum, minimum and maximum so far."""

    def open(self, handle):
        self.totals = handle.getValueState("totals", _TOTALS)

    def empty(self):
        return (0, None, None, None)

    def given(self, row):
        return (row.running_count, row.amount_sum, row.amount_min, row.amount_max)

    def load(self):
        return tuple(self.totals.get())

    def store(self):
        if self.value[0]:
            self.totals.update(self.value)
        else:
            self.totals.clear()

    def step(self, user, row, last):
        def both(of, one, other):
            return other if one is None else one if other is None else of(one, other)

        n, total, low, high = self.value
        self.value = (n + row.n, both(lambda a, b: a + b, total, row.total), both(min, low, row.low), both(max, high, row.high))
        yield Row(user_id=user, slot_end=row.slot_end, last_at=row.last_at, running_count=self.value[0],
                  amount_sum=self.value[1], amount_min=self.value[2], amount_max=self.value[3])


def _live(events: DataFrame, time_col: str, run: StreamRun | None, delay: str) -> DataFrame:
    if run is not None:
        events = run.with_end_marker(events, time_col)
    return events.withWatermark(time_col, delay).where(real_events(time_col))


def _slots(events: DataFrame, time_col: str, keys: list[str], *aggs: Column) -> DataFrame:
    """Events summed up per ``keys`` and five-minute slot. ``closes`` carries the watermark on."""
    time = F.unix_micros(time_col)
    return (events.groupBy(*keys, F.window(time_col, duration(FIVE_MINUTES_MS)).alias("w"))
            .agg(F.min(time).alias("first_at"), F.max(time).alias("last_at"), *aggs)
            .withColumns({"closes": F.window_time("w"), "slot_end": F.unix_micros("w.end")}).drop("w"))


def _with_state(slots: DataFrame, processor: IdleState, columns: str, initial: DataFrame | None = None) -> DataFrame:
    """The rows that ``processor`` returns, with times as timestamps."""
    start = None if initial is None else initial.groupBy("user_id")
    kind = slots.schema["user_id"].dataType.simpleString()
    out = slots.groupBy("user_id").transformWithState(
        processor, f"user_id {kind}, slot_end bigint, {columns}", "Append", "EventTime", start)
    return out.select(*[F.timestamp_micros(c).alias(c) if c in ("slot_end", "last_at") else F.col(c) for c in out.columns])


def address_lists(logins: DataFrame, run: StreamRun | None = None, limit: int = 5, gap_ms: int = SEVEN_DAYS_MS,
                  initial: DataFrame | None = None, delay: str = TEN_MINUTES) -> DataFrame:
    """After each slot with logins, the user's last ``limit`` addresses, oldest first.

    ``initial`` holds the state to go on from: ``user_id``, ``last_at`` (microseconds
    of the last login) and ``ips``. The logins of one user and slot are held together.
    """
    order = F.struct("login_time", "partition", "offset", "ip")
    latest = F.slice(F.sort_array(F.collect_list(F.when(F.col("ip").isNotNull(), order)), asc=False), 1, limit)
    slots = _slots(_live(logins, "login_time", run, delay), "login_time", ["user_id"],
                   F.reverse(F.transform(latest, lambda e: e["ip"])).alias("ips"))
    return _with_state(slots, LastAddresses(gap_ms, limit), "last_at bigint, ips array<string>", initial)


def distinct_addresses(logins: DataFrame, run: StreamRun | None = None, limit: int | None = 5, gap_ms: int = SEVEN_DAYS_MS,
                       initial: DataFrame | None = None, delay: str = TEN_MINUTES) -> DataFrame:
    """After each slot with logins, the first ``limit`` different addresses of the user, sorted; ``initial`` as above."""
    slots = _slots(_live(logins, "login_time", run, delay), "login_time", ["user_id", "ip"])
    out = _with_state(slots, DistinctAddresses(gap_ms, limit), "last_at bigint, ips array<string>", initial)
    return out


def activity_totals(rows: DataFrame, run: StreamRun | None = None, gap_ms: int = SEVEN_DAYS_MS,
                    initial: DataFrame | None = None, delay: str = TEN_MINUTES) -> DataFrame:
    """After each slot with activity, the user's running count and amounts.

    ``initial`` holds the totals to go on from, as ``latest_totals`` takes them from a
    batch result.
    """
    slots = _slots(_live(rows, "swim_time", run, delay), "swim_time", ["user_id"], F.count("*").alias("n"),
                   F.sum("amount").cast("decimal(20,3)").alias("total"), F.min("amount").alias("low"), F.max("amount").alias("high"))
    return _with_state(slots, RunningTotals(gap_ms), f"last_at bigint, {_TOTALS}", initial)


def latest_totals(totals: DataFrame) -> DataFrame:
    """Each user's last row of a batch result of running totals, as initial state of a stream."""
    values = ["running_count", "amount_sum", "amount_min", "amount_max"]
    last = totals.groupBy("user_id").agg(
        F.max(F.unix_micros("swim_time")).alias("last_at"),
        F.max_by(F.struct(*values), F.struct("swim_time", "row_id")).alias("l"))
    return last.select("user_id", "last_at", "l.*")


def alerts(orders: DataFrame, logins: DataFrame, run: StreamRun | None = None, min_orders: int = 3, min_ips: int = 2,
           gap_ms: int = SEVEN_DAYS_MS, delay: str = TEN_MINUTES) -> DataFrame:
    """Fraud alerts over decoded orders and logins, each once when its window closes.

    Slots end where windows end, so that the state at a detection holds exactly the
    logins before it.
    """
    none = F.lit(None)
    bursts = order_windows(orders, run, min_orders, delay).select(
        "user_id", F.window_time("w").alias("closes"), F.unix_micros("w.end").alias("slot_end"),
        none.cast("bigint").alias("first_at"), none.cast("bigint").alias("last_at"), none.cast("string").alias("ip"), "order_count")
    used = _slots(_live(logins.where("ip IS NOT NULL").select("user_id", "ip", "login_time"), "login_time", run, delay),
                  "login_time", ["user_id", "ip"])
    found = _with_state(bursts.unionByName(used.withColumn("order_count", F.lit(0).cast("bigint"))),
                        FraudAlerts(gap_ms, min_ips), "order_count bigint, ips array<string>")
    return (found.select("user_id", (F.col("slot_end") - F.expr(f"INTERVAL {HALF_HOUR_MS // 1000} SECOND")).alias("window_start"),
                         F.col("slot_end").alias("detection_time"), "order_count", F.size("ips").alias("ip_count"),
                         F.col("ips").alias("ip_addresses"))
            .withColumn("alert_message", fraud.fraud_message()))


def _logins(spark: SparkSession, tables_dir: str, files: int | None) -> DataFrame:
    records = table_stream(spark, tables_dir, inputs.LOGIN_RECORDS, files)
    return topics.decode_logins(records).rows.select("user_id", "login_time", "partition", "offset", "ip")


def stream_login_ip_list(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                         files_per_batch: int | None = None, **options) -> DataFrame:
    """The user's last five addresses after each slot of the login stream."""
    run = StreamRun(spark, "stream_login_ip_list", folder)
    return run.advance(address_lists(_logins(spark, tables_dir, files_per_batch), run, **options), "lists", last, files_per_batch is None)


def stream_login_distinct_ips(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                              files_per_batch: int | None = None, **options) -> DataFrame:
    """The user's first five different addresses after each slot of the login stream.

    A slot gives a row for each address used in it; the last one holds them all.
    """
    run = StreamRun(spark, "stream_login_distinct_ips", folder)
    rows = run.advance(distinct_addresses(_logins(spark, tables_dir, files_per_batch), run, **options), "addresses", last, files_per_batch is None)
    latest = F.max_by(F.struct("last_at", "ips"), F.struct("last_at", F.size("ips"))).alias("l")
    return rows.groupBy("user_id", "slot_end").agg(latest).select("user_id", "slot_end", "l.*")


def stream_activity_running_totals(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                                   files_per_batch: int | None = None, **options) -> DataFrame:
    """Running count and amounts per user after each slot of the activity stream."""
    run = StreamRun(spark, "stream_activity_running_totals", folder)
    rows = activity.typed_activity(table_stream(spark, tables_dir, inputs.ACTIVITY_ROWS, files_per_batch))
    return run.advance(activity_totals(rows.select("user_id", "swim_time", "amount"), run, **options), "totals", last, files_per_batch is None)


def stream_fraud_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None, last: bool = True,
                        files_per_batch: int | None = None, **options) -> DataFrame:
    """Fraud alerts over both topics read as streams, each once when its window closes."""
    run = StreamRun(spark, "stream_fraud_alerts", folder)
    orders = topics.decode_orders(table_stream(spark, tables_dir, inputs.ORDER_RECORDS, files_per_batch)).rows
    found = alerts(orders, _logins(spark, tables_dir, files_per_batch), run, **options)
    return run.advance(found, "alerts", last, files_per_batch is None)
