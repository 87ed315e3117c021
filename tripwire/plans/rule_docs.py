"""Running uploaded rule documents: their state rules, and whole documents.

A document names window rules and state rules over the click log. The window
rules are evaluated by ``rules.evaluate_rule_table``; this module evaluates the
state rules, again all of them together, and finds the users who meet every
rule of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import state as S
from tripwire.plans import inputs, rules

STATE_KEYS = ("session_id", "user_id")
# A state rule without a condition asks for two entries.
DEFAULT_SIZE = 2
# Events are first summed up by chunks of this length, or of the shortest timeout.
CHUNK_MS = 600_000


def active_state_rules(docs: DataFrame) -> DataFrame:
    """One row per state rule of a valid document that reads the click log:
    name, index, key, type, timeout and the size ``nth`` that it asks for.

    Left out are rules with another key or a condition that is not
    ``size >= N``, and those that ask for more entries than their state holds.
    """
    valid = rules.parse_rule_docs(docs).where(F.col("status") == "valid")
    entries = valid.select("rule_name", F.posexplode("rule.stateRules").alias("rule_index", "s"))
    condition = F.regexp_replace(F.lower("s.condition"), r"\s+", "")
    size = F.when(F.col("s.condition").isNull(), F.lit(DEFAULT_SIZE)).otherwise(
        F.regexp_extract(condition, r"^size>=([+-]?\d+)$", 1).try_cast("bigint"))
    bounded = F.col("s.stateType").isin("list", "distinct")
    return (entries.where(F.col("s.source") == inputs.CLICK_LINES)
            .where(F.col("s.groupByKey").isin(*STATE_KEYS))
            .select("rule_name", "rule_index", F.col("s.groupByKey").alias("key_name"),
                    (F.col("s.stateType") == "distinct").alias("distinct"),
                    F.col("s.stateTimeoutMs").alias("timeout_ms"),
                    F.greatest(size, F.lit(1)).alias("nth"), size.alias("_size"),
                    F.when(bounded, F.col("s.stateSizeLimit")).alias("_limit"))
            .where(F.col("_size").isNotNull() & (F.col("_limit").isNull() | (F.col("_size") <= F.col("_limit"))))
            .drop("_size", "_limit"))


def evaluate_state_rules(clicks: DataFrame, state_rules: DataFrame) -> DataFrame:
    """The episodes in which each state rule's size is reached, and when.

    Events are summed up per key and short chunk of time before anything else. Only
    these sums are repeated for the different timeouts, and only the chunks in which a
    size can be reached meet the rules.
    """
    keys = ["key_name", "state_key"]
    scope = ["key_name", "timeout_ms", "distinct"]
    episode = Window.partitionBy(*keys, "timeout_ms", "episode")
    so_far = episode.orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)

    # One row: the keys in use and the length of a chunk in microseconds.
    used = state_rules.agg(F.collect_set("key_name").alias("names"),
                           (F.least(F.min("timeout_ms"), F.lit(CHUNK_MS)) * 1000).alias("width"))
    by_key = F.filter(F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("state_key"))
                                for k in STATE_KEYS]),
                      lambda k: k["state_key"].isNotNull() & F.array_contains("names", k["key_name"]))
    events = (clicks.where("event_time IS NOT NULL").crossJoin(used)
              .select(F.explode(by_key).alias("k"), "user_id", "action", F.unix_micros("event_time").alias("at"), "width")
              .select("k.*", "user_id", "action", "at", F.floor(F.col("at") / F.col("width")).alias("chunk")))
    # Both kinds of rules read the same columns of these sums, so Spark parses and shuffles the events once.
    by_chunk = events.groupBy(*keys, "chunk", "action").agg(F.collect_list("at").alias("times"), F.min("user_id").alias("user_id"))

    def parts(distinct: bool, summed: DataFrame) -> DataFrame:
        # One row: each key and timeout in use, with the sizes asked for.
        gaps = (state_rules.where(F.col("distinct") == distinct).groupBy("key_name", "timeout_ms")
                .agg(F.min("nth").alias("least"), F.max("nth").alias("most"))
                .agg(F.collect_list(F.struct("key_name", "timeout_ms", "least", "most")).alias("gaps")))
        summed = summed.withColumns({"first": F.array_min("times"), "last": F.array_max("times"), "n": F.size("times").cast("bigint")})
        return (S.part_episodes(summed.drop("times") if distinct else summed, keys, gaps, "timeout_ms")
                .withColumn("distinct", F.lit(distinct)))

    whole = {"first_event": F.min("first"), "last_event": F.max("last"), "events": F.sum("n"), "user_id": F.min("user_id")}
    all_times = by_chunk.groupBy(*keys, "chunk").agg(F.flatten(F.collect_list("times")).alias("times"), F.min("user_id").alias("user_id"))
    chunks = (parts(False, all_times).withColumn("end", F.sum("n").over(so_far))
              .withColumns({name: c.over(episode) for name, c in whole.items()})
              .where((F.col("end") >= F.col("least")) & (F.col("end") - F.col("n") < F.col("most"))))
    by_count = S.nth_event_times(chunks, state_rules, scope).withColumnRenamed("reached", "met_at")
    actions = (parts(True, by_chunk).groupBy(*keys, "timeout_ms", "distinct", "episode", "least", "action")
               .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
                    F.min("user_id").alias("user_id")))
    firsts = F.array_sort(F.collect_list(F.when(F.col("action").isNotNull(), F.col("first"))))
    by_action = (actions.groupBy(*keys, "timeout_ms", "distinct", "episode", "least")
                 .agg(firsts.alias("firsts"), *[c.alias(name) for name, c in whole.items()])
                 .where(F.size("firsts") >= F.col("least")).join(state_rules, scope)
                 .where(F.col("nth") <= F.size("firsts"))
                 .withColumn("met_at", F.get("firsts", (F.col("nth") - 1).cast("int"))))
    columns = ["rule_name", "rule_index", "state_key", "user_id", "first_event", "last_event", "events", "met_at"]
    return by_action.select(*columns).unionByName(by_count.select(*columns)).withColumns(
        {c: F.timestamp_micros(c) for c in ("first_event", "last_event", "met_at")})


def state_rule_table_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active state rule of the uploaded documents over the click log."""
    return evaluate_state_rules(inputs.parsed_clicks(spark, tables_dir),
                                active_state_rules(inputs.read_rule_docs(spark, tables_dir)))


def users_meeting_all(docs: DataFrame, window_matches: DataFrame, state_matches: DataFrame) -> DataFrame:
    """Per document, the users with a match of every window and state rule.

    Matches are counted by rule and user before they are combined. A rule that
    could not be evaluated has no matches, so its document gives no users.
    """
    join_key = F.trim(F.coalesce(F.col("rule.joinCondition"), F.lit("user_id")))
    documents = (rules.parse_rule_docs(docs).where((F.col("status") == "valid") & (join_key == "user_id"))
                 .select("rule_name", (F.greatest("window_rules", F.lit(0)) + F.greatest("state_rules", F.lit(0)))
                         .alias("parts")))
    matches = (window_matches.select("rule_name", "rule_index", "user_id", F.lit(True).alias("window"),
                                     F.col("window_end").alias("at"))
               .unionByName(state_matches.select("rule_name", "rule_index", "user_id",
                                                 F.lit(False).alias("window"), F.col("met_at").alias("at"))))
    per_rule = matches.groupBy("rule_name", "user_id", "window", "rule_index").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    per_user = per_rule.groupBy("rule_name", "user_id").agg(
        F.count(F.lit(1)).alias("met"),
        F.sum(F.when(F.col("window"), F.col("n")).otherwise(0)).alias("window_matches"),
        F.sum(F.when(F.col("window"), 0).otherwise(F.col("n"))).alias("state_matches"),
        F.min("first").alias("first_match"), F.max("last").alias("last_match"))
    return (per_user.join(documents, "rule_name").where(F.col("met") == F.col("parts"))
            .select("rule_name", "user_id", "window_matches", "state_matches", "first_match", "last_match"))


def rule_docs_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users who meet all window rules and all state rules of a document."""
    return users_meeting_all(inputs.read_rule_docs(spark, tables_dir),
                             rules.rule_table_eval(spark, tables_dir),
                             state_rule_table_eval(spark, tables_dir))


# Reference SQL (DuckDB dialect): every rule counts its own events one by one.
_STATE_RULES_SQL = f"""
SELECT rule_name, (i - 1)::INTEGER AS rule_index, x->>'groupByKey' AS key_name, x->>'stateType' AS state_type,
       CAST(x->>'stateSizeLimit' AS BIGINT) AS size_limit, CAST(x->>'stateTimeoutMs' AS BIGINT) * 1000 AS gap_us,
       CASE WHEN x->>'condition' IS NULL THEN 2 ELSE try_cast(regexp_extract(
         regexp_replace(lower(x->>'condition'), '\\s', '', 'g'), '^size>=([+-]?\\d+)$', 1) AS BIGINT) END AS n
FROM (SELECT rule_name, unnest(CAST(j->'stateRules' AS JSON[])) AS x, unnest(range(1, state_rules + 1)) AS i
      FROM ({rules.RULE_CHECKS_SQL}) WHERE status = 'valid' AND state_rules > 0)
WHERE x->>'source' = 'click_lines' AND x->>'groupByKey' IN ('session_id', 'user_id')
"""

STATE_RULE_TABLE_EVAL_SQL = f"""
WITH r AS MATERIALIZED (SELECT * FROM ({_STATE_RULES_SQL}) WHERE n IS NOT NULL),
c AS MATERIALIZED ({inputs.PARSED_CLICKS_SQL}),
e AS (SELECT r.*, CASE key_name WHEN 'user_id' THEN CAST(user_id AS VARCHAR) ELSE session_id END AS state_key,
             user_id, action, event_time, file_name, line_no FROM r, c),
g AS (SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER w > gap_us THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY rule_name, rule_index, state_key ORDER BY event_time, file_name, line_no)),
p AS (SELECT *, sum(brk) OVER (PARTITION BY rule_name, rule_index, state_key
                               ORDER BY event_time, file_name, line_no ROWS UNBOUNDED PRECEDING) AS ep FROM g),
f AS (SELECT *, row_number() OVER (PARTITION BY rule_name, rule_index, state_key, ep, action
                                   ORDER BY event_time, file_name, line_no) = 1 AS new_action FROM p),
z AS (SELECT *, CASE state_type WHEN 'distinct' THEN least(size_limit, count(*) FILTER (WHERE new_action) OVER w)
                                WHEN 'list' THEN least(size_limit, count(*) OVER w) ELSE count(*) OVER w END AS size
      FROM f WINDOW w AS (PARTITION BY rule_name, rule_index, state_key, ep
                          ORDER BY event_time, file_name, line_no ROWS UNBOUNDED PRECEDING))
SELECT rule_name, rule_index, state_key, min(user_id) AS user_id, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) AS events, min(event_time) FILTER (WHERE size >= n) AS met_at
FROM z GROUP BY rule_name, rule_index, state_key, ep HAVING count(*) FILTER (WHERE size >= n) > 0
"""

RULE_DOCS_EVAL_SQL = f"""
WITH d AS (SELECT rule_name, window_rules + state_rules AS parts FROM ({rules.RULE_CHECKS_SQL})
           WHERE status = 'valid' AND coalesce(trim(j->>'joinCondition'), 'user_id') = 'user_id'),
m AS (SELECT rule_name, 'w' || rule_index AS part, user_id, window_end AS met FROM ({rules.RULE_TABLE_EVAL_SQL})
      UNION ALL
      SELECT rule_name, 's' || rule_index, user_id, met_at FROM ({STATE_RULE_TABLE_EVAL_SQL}))
SELECT m.rule_name, m.user_id, count(*) FILTER (WHERE part LIKE 'w%') AS window_matches,
       count(*) FILTER (WHERE part LIKE 's%') AS state_matches, min(met) AS first_match, max(met) AS last_match
FROM m JOIN d USING (rule_name) GROUP BY m.rule_name, m.user_id, d.parts HAVING count(DISTINCT part) = d.parts
"""
