"""Near-duplicate documents by an inverted join over MinHash coordinates.

Every distinct text is posted under each (coordinate, value) pair of its
signature. Values that only one text has can match nothing, and two texts that
agree in at least ``MATCHES`` of ``COORDINATES`` values must share one of the
``COORDINATES - MATCHES + 1`` rarest values of each, so the frequent lists of
common passages are skipped. Nowhere are all pairs of a group of copies made:

1. Texts with the same shingles stand for each other from the start.
2. Each text meets the leader of each of its lists, the member whose values are
   the most common, which is the original of a group of edited copies.
3. Lists whose members now form one component are skipped. For the rest, the
   posting goes on to the last coordinate: every shingle of a text counts, with
   the exact prefix bound, so that no link between components is missed.

Signatures miss a pair at the threshold with probability below 1e-5. All links
are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.llm.shingles import mix, shingle_sets
from tripwire.llm.storage import saved
from tripwire.session import read_table

COORDINATES = 24
MATCHES = 10
_SEEDS = np.random.default_rng(11).integers(0, 2**64, (COORDINATES, 1), dtype=np.uint64)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of every row of ``docs(doc_id, text)``.

    Two texts are linked if they share at least ``percent`` per cent of the
    union of their ``width``-word shingles. Returns ``doc_id``, ``n_shingles``
    (distinct shingles), ``component_id`` (the smallest doc_id reachable by
    links, itself included) and ``kept`` (whether it is that one).

    A null, empty or blank text has no shingles and is linked with nothing; a
    text shorter than ``width`` words is one shingle. Repeated rows come back
    as often as they came. A row without doc_id forms no links, and its
    ``component_id`` is null and ``kept`` true. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = saved(docs.mapInPandas(
        lambda batches: _sketches(batches, width),
        "doc_id long, n_shingles long, digest long, signature array<long>"), "near-sketches")
    same = ["n_shingles", "digest", F.col("signature")[0].alias("least")]
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = saved(known.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "near-texts")
    copies = (known.select("doc_id", *same).join(first, ["n_shingles", "digest", "least"])
              .where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    texts = known.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    lists = saved(_coordinate_lists(texts), "near-lists")
    leaders = lists.groupBy("posting").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("minus_id"))).alias("top"))
    leaders = saved(leaders.select("posting", (-F.col("top.minus_id")).alias("leader")), "near-leaders")
    pairs = _unordered(lists.join(leaders, "posting").where("doc_id <> leader"), "doc_id", "leader")
    posted = lists.select("doc_id").distinct()
    sets = saved(docs.join(posted, "doc_id", "left_semi").mapInPandas(
        lambda batches: _sets(batches, width), "doc_id long, shingles array<long>"), "near-sets")
    links = saved(_confirmed(_colliding(pairs, texts), sets, percent), "near-links")

    found = connected_components(links)
    open_ids = _unsettled(lists, found)
    more = _confirmed(_exact_candidates(sets, open_ids, found, percent), sets, percent)
    groups = connected_components(copies.unionByName(links).unionByName(more))
    return (sketches.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def _sketches(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for s in shingle_sets(batch["text"], width):
            sizes.append(len(s))
            digests.append(int(s.sum(dtype=np.uint64).view(np.int64)))
            # Each coordinate ranks the shingles by another hash; its seed keeps its values apart.
            signatures.append(_least(s).view(np.int64) if len(s) else None)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests,
                            "signature": pd.Series(signatures, dtype=object)})


def _least(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash at each coordinate, in blocks that bound memory for long texts."""
    return np.min([mix(shingles[i:i + 65536] ^ _SEEDS).min(axis=1)
                   for i in range(0, len(shingles), 65536)], axis=0)


def _sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "shingles": pd.Series([s.view(np.int64) for s in shingle_sets(batch["text"], width)],
                                                  dtype=object)})


def _coordinate_lists(texts: DataFrame) -> DataFrame:
    """``(posting, doc_id, weight)``: each text under those of its rarest values that others share."""
    posts = texts.select("doc_id", F.explode("signature").alias("posting"))
    shared = saved(posts.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1"), "near-shared")
    ranked = (posts.join(shared, "posting").groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("n", "posting"))).alias("values"),
                   F.sum("n").alias("weight")))
    # Values that no other text has are the rarest and use up their share of the prefix.
    left = F.size("values") - F.lit(MATCHES - 1)
    return (ranked.where(left > 0)
            .select("doc_id", "weight", F.explode(F.slice("values", F.lit(1), left)).alias("value"))
            .select("value.posting", "doc_id", "weight"))


def _unordered(df: DataFrame, one: str, other: str) -> DataFrame:
    return df.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _colliding(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose signatures agree at ``MATCHES`` coordinates or more."""
    side = texts.select("doc_id", "signature")
    return (pairs.join(side.toDF("a", "sa"), "a").join(side.toDF("b", "sb"), "b")
            .where(F.size(F.array_intersect("sa", "sb")) >= MATCHES).select("a", "b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where((100 + percent) * common >= percent * (F.size("sa") + F.size("sb"))).select("a", "b")


def _unsettled(lists: DataFrame, found: DataFrame) -> DataFrame:
    """The texts in lists whose members are not all in one component."""
    named = (lists.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .select("posting", "doc_id", F.coalesce("component_id", "doc_id").alias("c")))
    split = named.groupBy("posting").agg(F.min("c").alias("x"), F.max("c").alias("y")).where("x < y")
    return lists.join(split, "posting", "left_semi").select("doc_id").distinct()


def _exact_candidates(sets: DataFrame, ids: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can still be similar, found on every shingle.

    Two texts of sizes m and n need ``percent / (100 + percent) * (m + n)``
    common shingles. So they share one of each text's rarest shingles, and what
    a text has alone bounds the size of its partners.
    """
    chosen = (sets.join(ids, "doc_id", "left_semi")
              .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("doc_id", F.coalesce("component_id", "doc_id").alias("c"),
                      F.size("shingles").alias("size"), "shingles"))
    posts = chosen.select("doc_id", "c", "size", F.explode("shingles").alias("posting"))
    shared = saved(posts.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1"), "near-shared")
    ranked = (posts.join(shared, "posting").groupBy("doc_id", "c", "size")
              .agg(F.array_sort(F.collect_list(F.struct("n", "posting"))).alias("values"))
              .withColumn("common", F.size("values")))
    left = F.expr(f"common - CAST(ceil({percent} * size / 100) AS INT) + 1")
    # ``rest`` counts a text's shingles from this one on in the order of rarity.
    lists = saved(ranked.where(left > 0)
                  .select("doc_id", "c", "size", "common", F.posexplode(F.slice("values", F.lit(1), left)).alias("k", "value"))
                  .select("value.posting", "doc_id", "c", "size", (F.col("common") - F.col("k")).alias("rest")),
                  "near-exact-lists")
    # Only texts outside a list's largest component look for partners in the whole list.
    main = (lists.groupBy("posting", "c").count().groupBy("posting")
            .agg(F.max(F.struct("count", "c")).alias("m"), F.count("*").alias("parts"))
            .where("parts > 1").select("posting", F.col("m.c").alias("main")))
    outside = lists.join(main, "posting").where("c <> main").drop("main")
    other = lists.toDF("posting", "doc_id2", "c2", "size2", "rest2")
    # At the first shingle that two texts share, enough of both must still follow.
    near = outside.join(other, (outside.posting == other.posting) & (outside.c != other.c2) & F.expr(
        f"{100 + percent} * least(rest, rest2) >= {percent} * (size + size2)"))
    return _unordered(near, "doc_id", "doc_id2")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, on four-word shingles at 80 per cent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
