"""Message-queue records: reading topics, decoding JSON payloads, offsets.

Records carry the columns a Kafka source delivers (key, value, topic,
partition, offset, timestamp, timestamp_type), whether they come straight
from ``spark.read.format("kafka")`` or from a landed copy of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.functions import parsing as P
from tripwire.sources import Decoded

ORDERS_TOPIC = "user_orders"
LOGINS_TOPIC = "user_ip_logs"

# Declared payload of topic user_orders. Fields are read as text and typed
# afterwards, because producers send numbers both bare and quoted. Where the
# JSON type decides what a value means, it is kept as a variant.
ORDER_PAYLOAD = T.StructType([
    T.StructField("orderId", T.VariantType()),
    T.StructField("userId", T.StringType()),
    T.StructField("orderTime", T.VariantType()),
    T.StructField("amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("note", T.StringType()),
])

# Declared payload of topic user_ip_logs.
LOGIN_PAYLOAD = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("loginTime", T.StringType()),
    T.StructField("userAgent", T.StringType()),
])

ORDER_COLUMNS = ["partition", "offset", "order_id", "user_id", "order_time", "amount",
                 "currency", "note", "arrival_time"]
LOGIN_COLUMNS = ["partition", "offset", "user_id", "ip", "login_time", "user_agent",
                 "arrival_time"]
REJECT_COLUMNS = ["topic", "partition", "offset", "reason"]


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: str,
                starting: str = "earliest", ending: str = "latest",
                **options: str) -> DataFrame:
    """Bounded batch read of comma-separated ``topics`` from a Kafka cluster."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting)
              .option("endingOffsets", ending))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def stream_topics(spark: SparkSession, bootstrap_servers: str, topics: str,
                  starting: str = "earliest", max_offsets_per_trigger: int | None = None,
                  **options: str) -> DataFrame:
    """Streaming subscription to comma-separated ``topics``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _payload(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_p``, the value read as one JSON object, null if it is anything else.

    Spark's parser stops at the end of the first object. Inside an enclosing
    object, text that follows it is a syntax error and leaves ``end`` unread.
    """
    enclosing = T.StructType([T.StructField("payload", schema), T.StructField("end", T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"payload":'), P.utf8(F.col("value")), F.lit(',"end":true}')), enclosing)
    return (records.withColumn("_e", parsed)
            .withColumn("_p", F.when(F.col("_e.end"), F.col("_e.payload"))))


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    out = None
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)) if out is None else \
            F.when(failed, F.lit(reason)).otherwise(out)
    return out


def decode_orders(records: DataFrame) -> Decoded:
    """Typed orders from ``user_orders`` records, plus rejected records.

    A record is accepted when its value is a JSON object with a non-empty
    orderId, a decimal-integer userId (string or number, whitespace allowed)
    and an orderTime in one of the producer's forms. Redeliveries stay
    separate rows; the record key plays no part. Each field is parsed once;
    the rejection reason is read off the typed columns.
    """
    p = _payload(records, ORDER_PAYLOAD)
    typed = p.select(
        "topic", "partition", "offset", "value",
        F.col("_p").isNull().alias("_malformed"),
        P.json_text(F.col("_p.orderId")).alias("order_id"),
        P.integer_text(F.col("_p.userId")).alias("user_id"),
        P.order_time(F.col("_p.orderTime")).alias("order_time"),
        P.decimal_text(F.col("_p.amount"), 12, 2).alias("amount"),
        F.col("_p.currency").alias("currency"),
        F.col("_p.note").alias("note"),
        F.col("timestamp").alias("arrival_time"))
    staged = P.parsed_once(typed).withColumn("reason", _first_failure(
        (F.col("value").isNull(), "null value"),
        (F.col("_malformed"), "malformed or truncated json"),
        (F.col("order_id").isNull() | (F.col("order_id") == ""), "orderId is not a non-empty string"),
        (F.col("user_id").isNull(), "userId is not an integer"),
        (F.col("order_time").isNull(), "orderTime does not parse")))
    return Decoded(staged.where(F.col("reason").isNull()).select(*ORDER_COLUMNS),
                   staged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))


def decode_logins(records: DataFrame) -> Decoded:
    """Typed logins from ``user_ip_logs`` records, plus rejected records.

    Accepted: a JSON object with a decimal-integer userId and an ISO-8601
    loginTime with `Z` or an offset. The address is trimmed and lower-cased;
    a missing, empty or `unknown` address becomes null and the row is kept.
    """
    p = _payload(records, LOGIN_PAYLOAD)
    typed = p.select(
        "topic", "partition", "offset", "value",
        F.col("_p").isNull().alias("_malformed"),
        P.integer_text(F.col("_p.userId")).alias("user_id"),
        P.ip_address(F.col("_p.ip")).alias("ip"),
        P.iso_instant(F.col("_p.loginTime")).alias("login_time"),
        F.col("_p.userAgent").alias("user_agent"),
        F.col("timestamp").alias("arrival_time"))
    staged = P.parsed_once(typed).withColumn("reason", _first_failure(
        (F.col("value").isNull(), "null value"),
        (F.col("_malformed"), "malformed or truncated json"),
        (F.col("user_id").isNull(), "userId is not an integer"),
        (F.col("login_time").isNull(), "loginTime does not parse")))
    return Decoded(staged.where(F.col("reason").isNull()).select(*LOGIN_COLUMNS),
                   staged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))


def as_text(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8 text and nothing dropped."""
    return records.select(
        "topic", "partition", "offset",
        P.utf8(F.col("key")).alias("key_text"),
        P.utf8(F.col("value")).alias("value_text"),
        "timestamp")


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, arrival range and nulls.

    One partial aggregation per input partition, then a tiny final merge.
    """
    return (records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values")))


def redelivery(records: DataFrame) -> DataFrame:
    """Per topic: records, null values, distinct values and redelivered copies.

    Values are compared byte for byte. The first aggregation collapses copies
    map-side, so even a value repeated in a third of all records costs one
    row per input partition in the shuffle.
    """
    per_value = (records.groupBy("topic", "value")
                 .agg(F.count(F.lit(1)).alias("copies")))
    report = per_value.groupBy("topic").agg(
        F.sum("copies").alias("records"),
        F.sum(F.when(F.col("value").isNull(), F.col("copies")).otherwise(0)).alias("null_values"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
        F.coalesce(F.max(F.when(F.col("value").isNotNull(), F.col("copies"))), F.lit(0))
        .alias("max_copies"))
    return report.select(
        "topic", F.col("records").cast("bigint").alias("records"),
        F.col("null_values").cast("bigint").alias("null_values"),
        "distinct_values",
        (F.col("records") - F.col("null_values") - F.col("distinct_values"))
        .cast("bigint").alias("repeated_records"),
        F.col("max_copies").cast("bigint").alias("max_copies"))
