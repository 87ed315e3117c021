"""Token totals by source, language and tokenizer, kept up to date by changes.

Counting a corpus anew for every change would read all of it. Here each batch of
changes is counted alone, as signed differences: an insert adds, a delete takes
away, a revision does both. Totals are sums over the committed batches, of which
the latest delivery counts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.deliveries import Deliveries

#: How the rank files' publisher splits text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_changes(changes: DataFrame, rank_files: Sequence[str]) -> DataFrame:
    """Signed sums of a batch of changes by source, language and tokenizer.

    ``changes`` has two columns, ``before`` and ``after``, each a struct with
    ``text``, ``source`` and ``lang``. A null ``before`` is an insert, a null
    ``after`` a delete. The tokenizer's name is its file's name without its
    ending, so a new version of a vocabulary is counted beside the old one.

    A null text is a document without tokens; null sources and languages are
    groups of their own; each repeated row counts. No changes give no rows.
    """
    names = [os.path.basename(p).rsplit(".", 1)[0] for p in rank_files]

    @F.pandas_udf("array<long>")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = [_encoding(p).encode_ordinary for p in rank_files]
        for batch in texts:
            yield pd.Series([[len(e(t or "")) for e in encode] for t in batch], dtype=object)

    # Marked so that Spark counts after filters and joins on the changes, never before.
    counted = counted.asNondeterministic()
    side = lambda name, sign: changes.where(F.col(name).isNotNull()).select(
        F.lit(sign).alias("sign"), *[F.col(f"{name}.{c}").alias(c) for c in ("text", "source", "lang")])
    rows = side("before", -1).unionByName(side("after", 1)).withColumn("counts", counted("text"))
    each = rows.select("sign", "source", "lang", F.posexplode("counts").alias("k", "tokens")).withColumn(
        "tokenizer", F.get(F.array(*map(F.lit, names)), F.col("k")))
    return each.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


class TokenTotals:
    """Committed batches below ``folder``, which all machines share. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, rank_files: Sequence[str]):
        self._spark, self._done, self._files = spark, Deliveries(spark, folder), list(rank_files)

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch. Committing it again, after a failure or by mistake, replaces it and counts once.

        That holds for a batch that comes back without changes too. A commit that
        was stopped half-way leaves the totals as they were.
        """
        last = self._done.last()
        number = last.number + 1 if last else 0
        # A row without documents stands for the batch itself.
        mark = self._spark.range(1).select(*[F.lit(None).cast("string").alias(k) for k in KEYS],
                                           F.lit(0).alias("documents"), F.lit(0).alias("tokens"))
        rows = token_changes(changes, self._files).unionByName(mark)
        self._done.add(number, number, changes=rows.select("*", F.lit(batch).alias("batch"), F.lit(number).alias("number")))

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` of all batches by source, language and tokenizer.

        Groups whose documents have all gone are left out. There must be a commit.
        """
        rows = self._done.table("changes")
        latest = rows.groupBy("batch").agg(F.max("number").alias("number"))
        return (rows.join(latest, ["batch", "number"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0"))
