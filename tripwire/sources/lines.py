"""Text files of any size as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.session import run_folder


def numbered_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Every line of the text files at ``path`` with its 1-based ``line_no`` in its file.

    Returns ``file_path``, ``line_no``, ``line`` and the partition columns of ``path``,
    if it has any. Only a line feed ends a line: carriage returns and other marks stay.

    Large files are read in several splits, none of which knows how many lines come
    before it. So the lines are written once to ``folder`` (below the checkpoint
    folder by default) with their order inside their split, and the line counts of
    the splits before are added.
    """
    folder = folder or run_folder(spark, "lines")
    # The id rises by one from row to row of a split; where it starts doesn't matter.
    (spark.read.text(path, lineSep="\n")
     .select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("_size"),
             F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"))
     .write.parquet(folder))
    lines = spark.read.parquet(folder)
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    blocks = (lines.groupBy("file_path", "_block", "_size")
              .agg(F.min("_id").alias("_first"), F.count("*").alias("_n"), F.sum(F.octet_length("value") + 1).alias("_bytes"))
              .select("file_path", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                      (F.col("_size") - F.sum("_bytes").over(whole)).alias("_more")))
    # The reader drops a byte-order mark at the start of a file; the file is then longer than
    # its lines by three bytes, or by two if no line feed ends it.
    line_no = F.col("_id") + F.col("_shift") + 1
    marked = (line_no == 1) & F.col("_more").isin(2, 3)
    return (lines.join(blocks, ["file_path", "_block"])
            .select(*[c for c in lines.columns if c != "value" and not c.startswith("_")], line_no.alias("line_no"),
                    F.when(marked, F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value")).alias("line")))
