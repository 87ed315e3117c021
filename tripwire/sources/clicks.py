"""Click logs delivered as CSV files, one row per physical line.

Line 1 of each file is a header under one of two namings (``userID … event``
or ``user_id … event_time``) that mean the same columns, so parsing is by
position. Lines are parsed with Spark's CSV parser (``from_csv``), which
honours double-quoted fields containing commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions import parsing as P
from tripwire.sources import Decoded

CLICK_COLUMNS = ["file_name", "line_no", "user_id", "session_id", "action", "event_time", "page"]
REJECT_COLUMNS = ["file_name", "line_no", "reason"]

_FIELDS = "f_user string, f_session string, f_action string, f_time string, f_page string, _bad string"
# Parser options: quotes escaped by doubling, fields copied verbatim, and a
# null marker that never occurs so empty fields stay empty text.
_CSV_OPTIONS = {
    "columnNameOfCorruptRecord": "_bad",
    "mode": "PERMISSIVE",
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_click_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw click CSV files as (file_name, line_no, line), keeping every line.

    ``line_no`` is the 1-based physical line number within a file; files are
    read whole per task (``wholetext``) so numbering needs no global sort.
    """
    files = spark.read.option("wholetext", "true").text(path)
    parts = F.split(F.col("value"), "\n")
    # A final newline yields one empty trailing element, which is not a line.
    parts = F.when(F.element_at(parts, -1) == "",
                   F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (files.select(F.input_file_name().alias("file_name"),
                         F.posexplode(parts).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def _clean(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return.

    Few lines have one, so the patterns only run on lines with such a character.
    """
    text = F.when(line.startswith("\ufeff"), F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return F.when(text.contains("\r"), F.regexp_replace(text, "\r$", "")).otherwise(text)


def _skipped(clean: Column, line_no: Column) -> Column:
    return (line_no == 1) | ~clean.rlike(r"\S") | clean.startswith("#")


def skipped_lines(lines: DataFrame) -> Column:
    """True for header, blank and comment lines, which carry no event."""
    return _skipped(_clean(F.col("line")), F.col("line_no"))


def parse_click_lines(lines: DataFrame) -> Decoded:
    """Typed click events from raw lines, plus a quarantine of unparsable lines.

    Header, blank and ``#`` lines are skipped silently. A line is accepted
    when it has exactly five fields, an integer user and a time in either
    of the two formats the writers use; the action is trimmed and lower-cased.
    """
    clean = _clean(F.col("line"))
    staged = (lines
              .where(~_skipped(clean, F.col("line_no")))
              .select("file_name", "line_no",
                      F.from_csv(clean, _FIELDS, _CSV_OPTIONS).alias("c")))
    typed = staged.select(
        "file_name", "line_no", F.col("c._bad").alias("_bad"),
        P.integer_text(F.col("c.f_user")).alias("user_id"),
        F.coalesce(F.col("c.f_session"), F.lit("")).alias("session_id"),
        F.lower(P.strip(F.col("c.f_action"))).alias("action"),
        P.click_time(F.col("c.f_time")).alias("event_time"),
        F.coalesce(F.col("c.f_page"), F.lit("")).alias("page"))
    staged = P.parsed_once(typed).withColumn("reason", (
        F.when(F.col("_bad").isNotNull(), F.lit("wrong number of fields"))
        .when(F.col("user_id").isNull(), F.lit("user is not an integer"))
        .when(F.col("event_time").isNull(), F.lit("time does not parse"))))
    return Decoded(staged.where(F.col("reason").isNull()).select(*CLICK_COLUMNS),
                   staged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))
