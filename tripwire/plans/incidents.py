"""Cases for an analyst: incidents made of overlapping alerts, and orders that
follow a login from an address the user never used before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.plans import fraud, inputs
from tripwire.plans.windows import FIVE_MINUTES_MS, HALF_HOUR_MS


def merge_alerts(alerts: DataFrame, orders: DataFrame, size_ms: int = HALF_HOUR_MS,
                 slide_ms: int = FIVE_MINUTES_MS, episodes: DataFrame | None = None) -> DataFrame:
    """One row per user and run of overlapping alert windows, with its orders.

    Windows start at multiples of ``slide_ms`` and last ``size_ms``, so two
    overlap if their starts are less than ``size_ms`` apart. Orders are
    counted by user and slide first; an incident covers whole slides.

    With ``episodes`` (from ``fraud.address_state``), alerts name their login ``episode``
    instead of listing addresses. An episode only gains addresses, so that those at its
    last alert of an incident are looked up once.
    """
    by_start = Window.partitionBy("user_id").orderBy("window_start")
    apart = F.unix_micros("window_start") - F.unix_micros(F.lag("window_start").over(by_start)) >= size_ms * 1000
    runs = (alerts.where("user_id IS NOT NULL").withColumn("_new", F.when(apart, 1).otherwise(0))
            .withColumn("incident", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    bounds = [F.min("window_start").alias("window_start"), F.min("detection_time").alias("first_detection"),
              F.max("detection_time").alias("detection_time")]
    if episodes is None:
        parts = runs.withColumn("first_detection", F.col("detection_time")).withColumn("n", F.lit(1))
    else:
        parts = (runs.groupBy("user_id", "incident", "episode").agg(*bounds, F.count(F.lit(1)).alias("n"))
                 .join(episodes, ["user_id", "episode"]).withColumn("ip_addresses", fraud.seen_before("detection_time")))
    incidents = parts.groupBy("user_id", "incident").agg(
        F.min("window_start").alias("incident_start"), F.min("first_detection").alias("first_detection"),
        F.max("detection_time").alias("incident_end"), F.sum("n").alias("alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ip_addresses")))).alias("ip_addresses"))
    slide_us = slide_ms * 1000
    slot = F.floor(F.unix_micros("order_time") / slide_us)
    per_slot = orders.groupBy("user_id", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    covered = (runs.groupBy("user_id", "incident").agg(*bounds).select("user_id", "incident", F.explode(F.sequence(
        F.floor(F.unix_micros("window_start") / slide_us),
        F.floor(F.unix_micros("detection_time") / slide_us) - 1)).alias("slot")))
    counts = (covered.join(per_slot, ["user_id", "slot"]).groupBy("user_id", "incident")
              .agg(F.sum("n").alias("orders")))
    return (incidents.join(counts, ["user_id", "incident"])
            .select("user_id", "incident_start", "first_detection", "incident_end", "alerts", "orders",
                    F.size("ip_addresses").alias("ip_count"), "ip_addresses"))


def fraud_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's overlapping fraud alerts merged into one incident."""
    orders = inputs.unique_order_times(inputs.decoded_orders(spark, tables_dir))
    logins = inputs.decoded_logins(spark, tables_dir)
    alerts, _ = fraud.alerts_with_episode(orders, logins)
    return merge_alerts(alerts.select("user_id", "window_start", "detection_time", "episode"), orders,
                        episodes=fraud.address_state(logins)[1])


def orders_after_new_address(orders: DataFrame, logins: DataFrame, within_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Orders placed up to ``within_ms`` after a login from an address that is
    new for a user who had logged in before.

    Only the first login from each address matters, one row per user and
    address. It is joined on the slots of ``within_ms`` that it can reach, so
    a user's orders are not compared with all of the user's addresses.
    """
    firsts = (logins.where(F.col("ip").isNotNull()).groupBy("user_id", "ip")
              .agg(F.min(F.struct("login_time", "partition", "offset")).alias("login")))
    known = F.row_number().over(Window.partitionBy("user_id").orderBy("login")) - 1
    new = firsts.withColumn("known_ips", known.cast("bigint")).where(F.col("known_ips") > 0)
    width_us = within_ms * 1000
    slot = F.floor(F.unix_micros("login.login_time") / width_us)
    reach = new.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    since = F.unix_micros("order_time") - F.unix_micros("login.login_time")
    pairs = (orders.withColumn("slot", F.floor(F.unix_micros("order_time") / width_us))
             .join(reach, ["user_id", "slot"]).where(since.between(0, width_us)))
    order = ["order_id", "user_id", "order_time", "amount", "currency"]
    return (pairs.groupBy(*order).agg(F.max(F.struct("login", "ip", "known_ips")).alias("last"))
            .select(*order, "last.ip", "last.login.login_time", "last.known_ips"))


def new_address_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders within half an hour of the user's first login from a new address."""
    return orders_after_new_address(inputs.unique_orders(spark, tables_dir),
                                    inputs.decoded_logins(spark, tables_dir))


# Reference SQL (DuckDB dialect): incidents by a running maximum of window ends,
# new addresses by a search through all earlier logins.
FRAUD_INCIDENTS_SQL = f"""
WITH a AS MATERIALIZED ({fraud.FRAUD_ALERTS_BASE_SQL}),
b AS (SELECT *, CASE WHEN window_start < max(detection_time) OVER (
                            PARTITION BY user_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     THEN 0 ELSE 1 END AS brk FROM a),
i AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY window_start) AS incident FROM b),
s AS (SELECT user_id, min(window_start) AS incident_start, min(detection_time) AS first_detection,
             max(detection_time) AS incident_end, count(*) AS alerts,
             list_sort(list_distinct(flatten(list(ip_addresses)))) AS ip_addresses FROM i GROUP BY user_id, incident)
SELECT s.*, len(ip_addresses)::INTEGER AS ip_count,
       (SELECT count(*) FROM ({inputs.UNIQUE_ORDERS_SQL}) o WHERE o.user_id = s.user_id
          AND o.order_time >= s.incident_start AND o.order_time < s.incident_end) AS orders
FROM s
"""

NEW_ADDRESS_ORDERS_SQL = f"""
WITH l AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_time, "partition", "offset") AS rn
  FROM ({inputs.DECODED_LOGINS_SQL}) WHERE ip IS NOT NULL),
n AS (SELECT l.user_id, l.ip, l.login_time, l.rn, count(DISTINCT p.ip) AS known_ips
      FROM l JOIN l p ON p.user_id = l.user_id AND p.rn < l.rn
      GROUP BY l.user_id, l.ip, l.login_time, l.rn HAVING count(*) FILTER (WHERE p.ip = l.ip) = 0)
SELECT o.order_id, o.user_id, o.order_time, o.amount, o.currency, n.ip, n.login_time, n.known_ips
FROM ({inputs.UNIQUE_ORDERS_SQL}) o JOIN n ON n.user_id = o.user_id
  AND o.order_time >= n.login_time AND o.order_time <= n.login_time + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY n.rn DESC) = 1
"""
