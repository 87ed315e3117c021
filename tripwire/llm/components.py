"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every vertex of ``edges(a, b)``: ``(id, component_id)``.

    ``component_id`` is the smallest id that can be reached, itself included.
    Each pass hooks every vertex to its smallest neighbour and contracts the
    edges. Vertices are compared by a hash of their ids, so that a long chain
    shrinks by a constant share per pass whatever its order, and the number of
    passes grows with the logarithm of the graph. Edges with a null end are
    ignored; self-loops and repeated edges are harmless.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    ends = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    names = saved(ends.select("id", F.xxhash64("id").alias("c")), "component-names")
    left = saved(edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
                 .where("a <> b").distinct(), "component-edges")
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = saved(both.groupBy("a").agg(F.min("b").alias("to")).where("to < a"), "component-hooks")
        names = saved(names.join(hook, names.c == hook.a, "left")
                      .select("id", F.coalesce("to", "c").alias("c")), "component-names")
        for end in ("a", "b"):
            moved = hook.select(F.col("a").alias("was"), "to")
            left = (left.join(moved, left[end] == moved.was, "left")
                    .withColumn(end, F.coalesce("to", end)).select("a", "b"))
        left = saved(left.where("a <> b").distinct(), "component-edges")
    smallest = names.groupBy("c").agg(F.min("id").alias("component_id"))
    return names.join(smallest, "c").select("id", "component_id")
