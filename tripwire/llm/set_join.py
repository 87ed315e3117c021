"""Exact similarity join of documents as sets of word n-grams, by the relations between sets.

Two sets are linked if their Jaccard similarity reaches a threshold. Every shingle
is a list of the sets that hold it, and the join avoids reading lists in full:

1. A linked set misses few of its partner's shingles. So a set can have partners
   only if others hold nearly all of its shingles. Shingles below a fixed hash value,
   a quarter of all, decide that for most sets, without a look at the rest.
2. A set's answers follow from those of a highly similar one. Equal sets have the same
   answers. Each remaining set is compared with one leader, the set that leads most of
   its lists, and a linked set takes over the leader's component. From then on only
   holders outside that component count in step 1, which leaves few sets.
3. These look for partners in other components through an index of their rarest
   shingles. Its lists are cut into blocks by the size of the sets and by the position
   of the shingle in them. A block is skipped as a whole if too few shingles follow
   that position for any of its sets to be similar enough.

No step loses a link between components, and none makes all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.llm.shingles import shingle_sets
from tripwire.llm.storage import saved
from tripwire.session import read_table

#: Hash values below this one, a quarter of all, are the low shingles of step 1.
_LOW = np.uint64(2**62)


def joined_sets(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The component of every row of ``docs(doc_id, text)`` in the graph of similar sets.

    A set holds a text's distinct shingles of ``width`` words, or the whole text as
    one shingle if it has fewer. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links, itself included.

    A null, empty or blank text has no shingles and no links. Repeated rows come back
    as often as they came; rows with one doc_id are taken to have one text. A row
    without doc_id forms no links and has no component.
    An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = saved(docs.mapInArrow(lambda batches: _sketches(batches, width),
                                     "doc_id long, n_shingles long, total long, least long, low array<long>"), "join-sketches")
    same = ["n_shingles", "total", "least"]
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = saved(known.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "join-texts")
    copies = (known.select("doc_id", *same).join(first, same).where("doc_id <> first_id")
              .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    texts = known.dropDuplicates(["doc_id", *same]).join(
        first.select(F.col("first_id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")

    posts = texts.select("doc_id", F.explode("low").alias("posting"))
    alone = (posts.groupBy("posting").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
             .groupBy("doc_id").agg(F.count("*").alias("alone")))
    left = saved(texts.select("doc_id", "n_shingles").join(alone, "doc_id", "left")
                 .where(f"coalesce(alone, 0) <= {_spare('n_shingles', percent)}").select("doc_id"), "join-candidates")
    sets = saved(docs.join(left, "doc_id", "left_semi").mapInArrow(
        lambda batches: _sets(batches, width), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "join-sets")

    lists = saved(_low_lists(sets), "join-lists")
    links = saved(_confirmed(_leaders(lists, percent), sets, percent), "join-links")
    found = connected_components(links)
    still = _open(sets, lists, found, percent)
    more = _confirmed(_indexed_pairs(still, percent), sets, percent)
    groups = connected_components(copies.unionByName(links).unionByName(more))
    return (sketches.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _spare(size: str, percent: int) -> str:
    """How many of its shingles a set may hold that a linked set doesn't."""
    return f"({size} * {100 - percent} DIV 100)"


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(ends, values)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text").to_pylist(), width))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
            pa.array([int(s[0].view(np.int64)) if len(s) else None for s in sets], pa.int64()),
            _lists([s[:np.searchsorted(s, _LOW)] for s in sets])], ["doc_id", "n_shingles", "total", "least", "low"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(list(
            shingle_sets(batch.column("text").to_pylist(), width)))], ["doc_id", "shingles"])


def _low_lists(sets: DataFrame) -> DataFrame:
    """``(posting, doc_id, size, low, n)``: the low shingles that several sets hold; ``low`` is the set's number of them."""
    low = F.filter("shingles", lambda s: (s >= 0) & (s < F.lit(int(_LOW))))
    posts = sets.select("doc_id", F.size("shingles").alias("size"), F.size(low).alias("low"), F.explode(low).alias("posting"))
    shared = posts.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    return posts.join(shared, "posting")


def _leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Each set with the one that leads most of its lists.

    A list has a leader for each range of sizes: of the sets that consist, as nearly as
    any, of shingles at least about as common as the list's own, the one with the most
    company in such lists. Among edited copies, that is the one they were made from.
    """
    lists = lists.withColumn("class", F.floor(F.log2("n")).cast("int"))
    upwards = Window.partitionBy("doc_id").orderBy(F.desc("class"))
    # The next class down counts too, so that lists near a border have the same leader.
    below = F.when(F.lead("class").over(upwards) == F.col("class") - 1, F.lead("own").over(upwards))
    shares = (lists.groupBy("doc_id", "low", "class").agg(F.struct(F.count("*").alias("k"), F.sum("n").alias("n")).alias("own"))
              .withColumn("held", F.sum("own.k").over(upwards)).withColumn("below", below)
              .select("doc_id", "class", ((F.col("held") + F.coalesce("below.k", F.lit(0))) / F.col("low")).alias("share"),
                      (F.col("own.n") + F.coalesce("below.n", F.lit(0))).alias("company")))
    # Two overlapping divisions into ranges, so that similar sizes share at least one.
    step = F.log("size") / -float(np.log(percent / 100 - 0.01))
    ranged = lists.withColumn("range", F.explode(F.array(F.floor(step) * 2, F.floor(step + 0.5) * 2 + 1)))
    top = (ranged.join(shares, ["doc_id", "class"]).groupBy("posting", "range")
           .agg(F.max(F.struct("share", "company", (-F.col("size")).alias("small"), (-F.col("doc_id")).alias("minus_id"))).alias("top"))
           .select("posting", "range", (-F.col("top.minus_id")).alias("leader")))
    led = (ranged.join(top, ["posting", "range"]).where("doc_id <> leader")
           .groupBy("doc_id", "leader").agg(F.count("*").alias("n")))
    return (led.groupBy("doc_id").agg(F.max(F.struct("n", "leader")).alias("best"))
            .select(F.col("doc_id").alias("a"), F.col("best.leader").alias("b")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets are similar enough."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where((100 + percent) * common >= percent * (F.size("sa") + F.size("sb"))).select("a", "b")


def _open(sets: DataFrame, lists: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Sets that can still be linked with another component: others hold nearly all of their low shingles."""
    names = found.withColumnRenamed("id", "doc_id")
    named = lists.join(names, "doc_id", "left").withColumn("c", F.coalesce("component_id", "doc_id"))
    mixed = named.groupBy("posting").agg(F.min("c").alias("x"), F.max("c").alias("y")).where("x < y")
    held = lists.join(mixed, "posting", "left_semi").groupBy("doc_id").agg(F.count("*").alias("held"))
    low = F.size(F.filter("shingles", lambda s: (s >= 0) & (s < F.lit(int(_LOW)))))
    return saved(sets.join(held, "doc_id", "left").join(names, "doc_id", "left")
                 .select("doc_id", F.coalesce("component_id", "doc_id").alias("c"), F.size("shingles").alias("size"),
                         "shingles", (low - F.coalesce("held", F.lit(0))).alias("missing"))
                 .where(f"missing <= {_spare('size', percent)}").drop("missing"), "join-open")


def _indexed_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can be similar, from the blocks of an index of rare shingles.

    Sets of sizes m and n need ``percent / (100 + percent) * (m + n)`` common
    shingles. In order of rarity, the first common one lies among the first few
    of both, and ``rest``, the shared shingles from there on, must still suffice.
    """
    posts = sets.select("doc_id", "c", "size", F.explode("shingles").alias("posting"))
    shared = saved(posts.groupBy("posting").agg(F.count("*").alias("n"), F.min("c").alias("x"), F.max("c").alias("y"))
                   .where("n > 1"), "join-shared")
    ranked = (posts.join(shared, "posting").groupBy("doc_id", "c", "size")
              .agg(F.array_sort(F.collect_list(F.struct("n", "posting", (F.col("x") < F.col("y")).alias("mixed")))).alias("rare"))
              .withColumn("common", F.size("rare")))
    first = F.expr(f"common - CAST(ceil({percent} * size / 100) AS INT) + 1")
    lists = saved(ranked.where(first > 0)
                  .select("doc_id", "c", "size", "common", F.posexplode(F.slice("rare", F.lit(1), first)).alias("k", "at"))
                  .where("at.mixed").select(F.col("at.posting").alias("posting"), "doc_id", "c", "size",
                                            (F.col("common") - F.col("k")).alias("rest"))
                  .withColumn("size_band", F.floor(F.log2("size") * 16).cast("int"))
                  .withColumn("rest_band", F.floor(F.col("rest") * 64 / F.col("size")).cast("int")), "join-index")
    enough = f"{100 + percent} * least({{0}}, {{1}}) >= {percent} * ({{2}} + {{3}})"
    block = ["posting", "size_band", "rest_band"]
    blocks = lists.groupBy(*block).agg(F.max("rest").alias("most_rest"), F.min("size").alias("least_size"))
    # Only sets outside a list's largest component look for partners in the whole list.
    main = (lists.groupBy("posting", "c").agg(F.count("*").alias("n")).groupBy("posting")
            .agg(F.max(F.struct("n", "c")).alias("m"), F.count("*").alias("parts"))
            .where("parts > 1").select("posting", F.col("m.c").alias("main")))
    probes = (lists.drop("size_band", "rest_band").join(main, "posting").where("c <> main").drop("main")
              .toDF("posting", "a", "a_c", "a_size", "a_rest"))
    reached = probes.join(blocks, "posting").where(enough.format("a_rest", "most_rest", "a_size", "least_size"))
    pairs = (reached.join(lists, block).where("a_c <> c")
             .where(enough.format("a_rest", "rest", "a_size", "size")))
    return pairs.select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()


def document_set_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents joined on four-word shingles at 85 per cent."""
    return joined_sets(read_table(spark, tables_dir, "documents"), width=4, percent=85)
