"""Best-fit packing of documents into training sequences of a fixed length.

Pieces are dealt by a hash, so that every partition gets all lengths, however the
documents are ordered; only ids and lengths move. Each partition packs its pieces
with best fit, longest first, and emits nearly full sequences at once. Underfull ones then travel as single items
up a tree: each node packs what its children left by best fit again. After best
fit, at most one sequence of a node is half empty or more, since two would have
been merged. So a parent can merge no more sequences than it has children, and
each node hands up only that many of its emptiest ones. This keeps every task
small, whatever the corpus, and costs no merge.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.storage import saved
from tripwire.llm.tokens import WordTokenizer, tokenizer_folder
from tripwire.session import read_table

#: Children per node of the tree, and the share of a sequence that may stay empty when it is emitted early.
FAN_IN = 32
NEARLY_FULL = 0.005

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = "node long, done boolean, fill long, pieces binary"
_ITEM = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i8"),
                  ("ids_crc32", "<u4")])


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by bin: each item, longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free, bin), sorted
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect.bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if free > lengths[i]:
            bisect.insort(room, (free - lengths[i], b))
    return bins


def _packed(node: int, fills: list[int], contents: list[np.ndarray], capacity: int, last: bool) -> pd.DataFrame:
    """One node's sequences; those not done go on to its parent."""
    groups = best_fit(fills, capacity)
    fill = np.array([sum(fills[i] for i in g) for g in groups], np.int64)
    pieces = [np.concatenate([contents[i] for i in g]).tobytes() for g in groups]
    done = np.full(len(groups), last)
    if not last:
        done |= fill >= capacity * (1 - NEARLY_FULL)
        waiting = np.flatnonzero(~done)
        done[waiting[np.argsort(fill[waiting], kind="stable")[FAN_IN:]]] = True
    return pd.DataFrame({"node": node, "done": done, "fill": fill, "pieces": pieces})


def _merger(capacity: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["fill", "pieces"])
        return _packed(int(group["parent"].iloc[0]), group["fill"].tolist(),
                       [np.frombuffer(p, _ITEM) for p in group["pieces"]], capacity, last)
    return merge


def pack_documents(docs: DataFrame, tokenize: Callable[[], Callable], capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Pack every row of ``docs(doc_id, text)`` into sequences of ``capacity`` tokens.

    ``tokenize()`` makes, on each worker, a function from texts to arrays of
    ids. Each document ends with ``end_id``, so an empty or null text is one
    token. Only a document longer than a sequence is cut, into full pieces and a
    last shorter one. Returns per piece ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of its
    little-endian 32-bit ids), ``sequence_id`` and ``offset``, its place there.

    Repeated rows and null ids are packed like any other row; an empty table
    gives an empty result, and other columns are ignored.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenize()
        for batch in batches:
            found = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                none = pd.isna(doc_id)
                found += [(0 if none else int(doc_id), none, k, k * capacity, len(part), zlib.crc32(part))
                          for k in range(-(-len(ids) // capacity))
                          for part in [ids[k * capacity:(k + 1) * capacity]]]
            yield pd.DataFrame(np.array(found, _ITEM))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        found = [np.rec.fromarrays([b[name].to_numpy() for name in _ITEM.names], dtype=_ITEM) for b in batches]
        items = np.concatenate(found).view(np.ndarray) if found else np.array([], _ITEM)
        if len(items):
            items.sort(order=["length", "doc_id", "piece"])
            yield _packed(TaskContext.get().partitionId(), items["length"].tolist(),
                          np.split(items, len(items))[:len(items)], capacity, False)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, f"{_PIECE}, no_id boolean")
    level = saved(pieces.repartition("doc_id", "piece", "ids_crc32").mapInPandas(first, _PACKED), "packing")
    result = level.where("done")
    nodes = (level.agg(F.max("node")).first()[0] or 0) + 1
    while nodes > 0:
        last, nodes = nodes <= FAN_IN, -(-nodes // FAN_IN) if nodes > FAN_IN else 0

        level = saved(level.where("NOT done").withColumn("parent", F.expr(f"node DIV {FAN_IN}"))
                      .groupBy("parent").applyInPandas(_merger(capacity, last), _PACKED), "packing")
        result = result.unionByName(level.where("done"))
    return result.select("pieces").mapInPandas(
        _placed, f"{_PIECE}, sequence_id long, offset long")


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per piece; a sequence is named by its partition and its place there."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for start in range(0, len(batch), 1000):
            held = [np.frombuffer(p, _ITEM) for p in batch["pieces"].iloc[start:start + 1000]]
            items = np.concatenate(held)
            offsets = [np.cumsum(x["length"]) - x["length"] for x in held]
            yield pd.DataFrame({
                "doc_id": pd.array(items["doc_id"], "Int64").copy() if not items["no_id"].any()
                else pd.array(np.where(items["no_id"], None, items["doc_id"].astype(object)), "Int64"),
                **{k: items[k] for k in ("piece", "start", "length")},
                "ids_crc32": items["ids_crc32"].astype("i8"),
                "sequence_id": number + np.repeat(np.arange(len(held)), [len(x) for x in held]),
                "offset": np.concatenate(offsets)})
            number += len(held)


def packed_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 ids of the lower-casing word tokenizer."""
    return pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer(folder))


def word_tokenizer(folder: str | None = None) -> Callable[[], Callable]:
    return lambda: _loaded_tokenizer(os.path.join(tokenizer_folder(folder), "word_bpe_49k.json"))


@cache
def _loaded_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker, so that words stay known between tasks."""
    return WordTokenizer(path)
