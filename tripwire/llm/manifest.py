"""A content-addressed manifest: one digest for a whole dataset, and proofs for its rows.

Rows are leaves. Within each group they are ordered, and every eight neighbours
become one node, whose digest is that of its children's digests; the groups' top
nodes form a tree of their own in the same way. The manifest stores one record
from digest to children per node. A leaf's rank, written in base eight, says which
child to follow at each record from the root down; the children that aren't
followed are the leaf's proof. Leaves with the same way so far descend as one.

No group is sorted or held in one task: ranks come from a range partitioning and
the row counts of its partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.storage import saved

#: Children per node.
FANOUT = 8
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of the values' texts, each after its length in bytes; a null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@dataclass(frozen=True)
class Tree:
    """Leaves ``(name, rank, size, digest, row)``, records ``(digest, children)`` by
    level from the leaves up, and one top ``(name, digest)`` per tree."""

    leaves: DataFrame
    records: list[DataFrame]
    tops: DataFrame


@dataclass(frozen=True)
class Manifest:
    """The tree of each group, and the tree over their tops, whose top is the root."""

    groups: Tree
    whole: Tree


def write_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """The manifest of ``rows``, ordered by ``order`` in each ``group``; ``digest`` is a row's leaf.

    Groups are ordered by their text, null first. Rows with equal order are
    ordered by digest; repeated rows are leaves of their own. A null order comes
    first. Other columns, whatever their names, come back with the proofs. An
    empty table has no root and no proofs.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    groups = _tree(rows.select(name.alias("name"), F.col(order).alias("place"), F.col(digest).alias("digest"),
                               F.struct("*").alias("row")))
    whole = _tree(groups.tops.select(F.lit("").alias("name"), F.col("name").alias("place"), "digest",
                                     F.struct("name").alias("row")))
    return Manifest(groups, whole)


def _tree(leaves: DataFrame) -> Tree:
    """A tree per name over its leaves, which are ordered by ``place``."""
    ranked = saved(_ranked(leaves), "manifest-leaves")
    most = ranked.agg(F.max("size")).first()[0] or 0
    nodes, records, reach = ranked.select("name", "rank", "size", "digest"), [], 1
    tops = nodes.where("size = 1")
    while reach < most:
        children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        nodes = saved(nodes.where(F.col("size") > reach)
                      .groupBy("name", "size", F.expr(f"rank DIV {FANOUT}").alias("parent"))
                      .agg(children.alias("children"))
                      .select("name", F.col("parent").alias("rank"), "size", "children",
                              F.sha2(F.array_join("children", ""), 256).alias("digest")), "manifest-records")
        records.append(nodes.select("digest", "children").distinct())
        reach *= FANOUT
        tops = tops.unionByName(nodes.where(F.col("size") <= reach).select(*tops.columns))
    return Tree(ranked, records, tops.select("name", "size", "digest"))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``rank`` from 0 and the ``size`` of their tree."""
    order = ["name", "place", "digest"]
    # The number holds the partition in its upper bits and the row's place there in the lower 33.
    placed = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("number", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("number", 33)).drop("place"), "manifest-order")
    by_name = Window.partitionBy("name")
    earlier = by_name.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("name", "part").agg(F.min("number").alias("first"), F.count("*").alias("n"))
             .select("name", "part", F.sum("n").over(by_name).alias("size"),
                     (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return placed.join(parts, ["name", "part"]).select(
        "name", (F.col("number") + F.col("shift")).alias("rank"), "size", "digest", "row")


def with_proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The rows of ``leaves``, chosen from ``manifest.groups.leaves`` (all by default), with their proofs.

    Adds ``leaf``, ``subroot`` (the top of the row's group), ``root`` and ``path``:
    for each level from the leaf up, the digests to the left and to the right of
    the node, joined. Columns of the rows come back in the struct ``row``.
    """
    start = manifest.whole.tops.select("*", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    groups = _descend(manifest.whole, start, ["root"], manifest.whole.leaves)
    sizes = manifest.groups.tops.select("name", "size")
    tops = (groups.select(F.col("row.name").alias("name"), "digest", "root", "path", F.col("digest").alias("subroot"))
            .join(sizes, "name"))
    found = _descend(manifest.groups, tops, ["root", "subroot"], manifest.groups.leaves if leaves is None else leaves)
    return found.select("row", F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("path"))


def _descend(tree: Tree, tops: DataFrame, keep: list[str], leaves: DataFrame) -> DataFrame:
    """``leaves`` with the path from their tree's top down to them; ``keep`` names columns of ``tops``."""
    at = tops.withColumn("rank", F.lit(0).cast("long"))
    # Leaves under one parent travel together until the last record.
    asked = leaves.groupBy("name", F.expr(f"rank DIV {FANOUT}").alias("rank")).agg(F.collect_list(
        F.struct((F.col("rank") % FANOUT).cast("int").alias("child"), "digest", "row")).alias("asked"))
    ways = saved(asked, "manifest-requests") if len(tree.records) > 1 else asked
    for level in range(len(tree.records), 1, -1):
        here = at.join(tree.records[level - 1], "digest", "left")
        # Smaller trees start further down: until then they have no record here.
        here = here.select("name", "size", *keep, "path", "rank", "children", F.posexplode(
            F.coalesce("children", F.array("digest"))).alias("child", "digest"))
        wanted = ways.select("name", F.expr(f"rank DIV {FANOUT ** (level - 2)}").alias("rank")).distinct()
        at = (here.select("name", "size", *keep, "digest", (F.col("rank") * FANOUT + F.col("child")).alias("rank"),
                          _lengthened(F.col("child")).alias("path"))
              .join(wanted, ["name", "rank"], "left_semi"))
    if tree.records:
        at = at.join(tree.records[0], "digest", "left")
    else:
        at = at.withColumn("children", F.lit(None).cast("array<string>"))
    return (at.drop("digest").join(ways, ["name", "rank"])
            .select("name", *keep, "path", "children", F.explode("asked").alias("a"))
            .select("name", *keep, "a.digest", "a.row", _lengthened(F.col("a.child")).alias("path")))


def _lengthened(child: Column) -> Column:
    """The path and the other children of the record it has reached, if there is one."""
    left = F.array_join(F.slice("children", F.lit(1), child), "")
    right = F.array_join(F.slice("children", child + 2, F.lit(FANOUT)), "")
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", step))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings of ``path`` give; it differs if the row was changed."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)
