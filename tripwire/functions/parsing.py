"""Parsing of dirty text into typed columns, all as JVM-side expressions.

Every helper returns null instead of failing on bad input, so one bad record
never stops a job; callers decide whether a null means "reject the row".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 with a `T` separator and a `Z` or `+hh:mm` offset; the fraction is optional.
ISO_ZONED = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Zone-less wall-clock text, read as UTC after a `Z` is appended.
SPACE_ZONED = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def integer_text(text: Column, type_name: str = "bigint") -> Column:
    """Decimal integer text (surrounding whitespace allowed) as an integer, else null."""
    trimmed = strip(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast(type_name))


def iso_instant(text: Column) -> Column:
    """ISO-8601 time with `Z` or an offset, as a UTC instant; else null."""
    return F.try_to_timestamp(text, F.lit(ISO_ZONED))


def utc_wall_clock(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss[.f…]` without zone, read as UTC; else null."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(SPACE_ZONED)))


def json_text(value: Column) -> Column:
    """The text of a JSON string; null for numbers, objects and all else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def order_time(value: Column) -> Column:
    """The order time forms a producer may send: ISO zoned or UTC wall clock
    as a JSON string, milliseconds since the Unix epoch as a JSON number."""
    text = json_text(value)
    millis = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    return F.coalesce(iso_instant(text), utc_wall_clock(text), F.timestamp_millis(millis))


def activity_time(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss[.ffffff]` with a space or `T`, UTC; zero dates give null."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"),
        F.try_to_timestamp(
            F.concat(F.regexp_replace(text, "T", " "), F.lit("Z")), F.lit(SPACE_ZONED)))


def click_time(text: Column) -> Column:
    """Click log times: `yyyy-MM-dd HH:mm:ss.SSS` (UTC) or ISO-8601 with `Z`."""
    iso_z = F.when(text.endswith("Z"), iso_instant(text))
    wall = F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(SPACE_ZONED)))
    return F.coalesce(iso_z, wall)


def decimal_text(text: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale`` places; null when missing,
    not a number or out of range."""
    return strip(text).try_cast(f"decimal({precision},{scale})")


def ip_address(text: Column) -> Column:
    """Trimmed, lower-cased address; null, empty and `unknown` become null."""
    norm = F.lower(strip(text))
    return F.when((norm != "") & (norm != "unknown"), norm)


def utf8(binary: Column) -> Column:
    """Bytes decoded as UTF-8 text; null stays null."""
    return binary.cast("string")


def parsed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a generator of one row each.

    Spark copies the expressions of a column into every filter on it that it
    pushes down, so parsing would run again for each. It does not push filters
    through a generator.
    """
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("_row")).select("_row.*")
