"""Which tokens of two tokenizers stand for the same bytes, counted over a corpus.

Both tokenizations of a text cover the same bytes. Where tokens of both end at the
same byte, the text is cut; the tokens between two cuts form a group and are linked.

Counting is external. Documents are aligned in blocks. A block's distinct pairs of
linked ids are dealt by their first id into sorted, compressed runs, one for each
radix. A task merges all runs of a radix through a heap, first id by first id, so
that a pair's count and the highest count of its first id are known as soon as the
merge has passed that id, and go straight back to the runs they came from. A pair
is sent once for each block, however many of its documents hold it, so that
frequent pairs load no task more than others. What a task holds grows with the
pairs of its radix: more shuffle partitions make it smaller.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.storage import saved
from tripwire.llm.tokens import tokenizer_folder
from tripwire.session import read_table

#: Texts are encoded together up to this many bytes, and a block ends after so many pairs or rows.
CHUNK_BYTES, BLOCK_PAIRS, BLOCK_ROWS = 1 << 21, 1 << 21, 1 << 16
#: Groups with more links than this are counted by their distinct ids.
WIDE_GROUP = 256
#: How byte-level BPE splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
# A row is a document (no radix), a run of its block (radix from 0) or the block's own record (radix -1).
_ALIGNED = ("block string, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
            "groups_sha256 string, radix int, data binary")
_ALIGNED_ARROW = pa.schema([("block", pa.string()), ("place", pa.int32()), ("doc_id", pa.int64()),
                            *[(c, pa.int64()) for c in _COUNTS], ("groups_sha256", pa.string()),
                            ("radix", pa.int32()), ("data", pa.binary())])
_LINKED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


class Tokenizers:
    """Byte-level BPE (side A) and a sentence-piece model (side B), with the bytes of their tokens."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.a = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.a_bytes = sorted(ranks, key=ranks.__getitem__)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        # The ids as text, followed by what separates them: inside a group, and at the end of its side.
        self.names = [f"{i}{end}".encode() for ids, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                      for i in range(ids) for end in ends]

    def both(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both sides for each text; none where a side doesn't give back a space and the text."""
        none = np.zeros(0, np.int64)
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = b" " + (text or "").encode()
            if not text or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
                yield none, none
                continue
            a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            yield (a, np.array(b, np.int64)) if self.a_lengths[a].sum() == len(whole) else (none, none)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i8")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive stretches of ``values`` that end before ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def _aligned_texts(tokenizers: Tokenizers, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], tuple]:
    """Counts and group digests of the texts, and their distinct pairs as (text, pair, times)."""
    ids = list(tokenizers.both(texts))
    a, b = (np.concatenate([pair[side] for pair in ids]) for side in (0, 1))
    a_ends, b_ends = (np.cumsum([len(pair[side]) for pair in ids]) for side in (0, 1))
    # Both sides cover the same bytes, so that one count of bytes serves all texts together.
    a_at, b_at = np.cumsum(tokenizers.a_lengths[a]), np.cumsum(tokenizers.b_lengths[b])
    size = int(a_at[-1]) + 1 if len(a_at) else 1
    in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
    in_a[a_at], in_b[b_at] = True, True
    a_cut, b_cut = in_b[a_at], in_a[b_at]
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    groups = int(a_cut.sum())
    a_n, b_n = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    a_first, b_first = np.cumsum(a_n) - a_n, np.cumsum(b_n) - b_n
    group_ends = np.concatenate([[0], np.cumsum(a_cut)])[a_ends]

    named = np.empty(len(a) + len(b), np.int64)
    named[np.arange(len(a)) + b_first[a_group]] = 2 * a + a_cut
    named[np.arange(len(b)) + (a_first + a_n)[b_group]] = 2 * (b + len(tokenizers.a_bytes)) + b_cut
    digests, start = [], 0
    for end in (a_ends + b_ends).tolist():
        written = b"".join(map(tokenizers.names.__getitem__, named[start:end].tolist()))
        digests.append(hashlib.sha256(written[:-1]).hexdigest() if end > start else "")
        start = end

    text_of = np.repeat(np.arange(len(texts)), np.diff(np.concatenate([[0], a_ends])))
    links = a_n * b_n
    times = np.where(links > WIDE_GROUP, 0, b_n)[a_group]
    first = np.repeat(np.arange(len(a)), times)
    second = np.arange(len(first)) - np.repeat(np.cumsum(times) - times, times) + b_first[a_group[first]]
    width = len(tokenizers.b_bytes)
    found = [(text_of[first], a[first] * width + b[second], np.ones(len(first), np.int64))]
    for g in np.flatnonzero(links > WIDE_GROUP).tolist():
        one, one_n = np.unique(a[a_first[g]:a_first[g] + a_n[g]], return_counts=True)
        other, other_n = np.unique(b[b_first[g]:b_first[g] + b_n[g]], return_counts=True)
        pairs = (one[:, None] * width + other).ravel()
        found.append((np.full(len(pairs), text_of[a_first[g]]), pairs, np.outer(one_n, other_n).ravel()))
    text, pair, n = (np.concatenate(part) for part in zip(*found))
    key = text * (len(tokenizers.a_bytes) * width) + pair
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    distinct = order[new]
    counts = [np.diff(ends, prepend=0) for ends in (a_ends, b_ends, group_ends)] + [_sums(links, group_ends)]
    return counts, digests, (text[distinct], pair[distinct],
                             np.add.reduceat(n[order], new) if len(new) else n)


def _align(batches: Iterator[pa.RecordBatch], folder: str, radixes: int) -> Iterator[pa.RecordBatch]:
    tokenizers = Tokenizers(folder)
    width = len(tokenizers.b_bytes)
    block, rows, pairs = uuid.uuid4().hex, 0, []

    def finished() -> pa.RecordBatch:
        """The runs of a block, and how its documents refer to them."""
        doc, pair, times = (np.concatenate(part) for part in zip(*pairs))
        known, where, n = np.unique(pair, return_inverse=True, return_counts=True)
        radix = known // width % radixes
        by_radix = np.argsort(radix, kind="stable")
        place = np.empty(len(known), np.int64)
        place[by_radix] = np.arange(len(known))
        found, ends = np.unique(radix[by_radix], return_index=True)
        runs = [_packed(np.concatenate([np.diff(known[part], prepend=0), n[part]]))
                for part in np.split(by_radix, ends[1:])] if len(known) else []
        own = _packed(np.concatenate([np.diff(doc, prepend=0), np.diff(place[where], prepend=0), times]))
        radix_of = [-1, *found.tolist()] if runs else [-1]
        empty = {c: [None] * len(radix_of) for c in ["place", "doc_id", *_COUNTS, "groups_sha256"]}
        return pa.RecordBatch.from_pydict({"block": [block] * len(radix_of), **empty, "radix": radix_of,
                                           "data": [own, *runs]}, _ALIGNED_ARROW)

    for batch in batches:
        texts, ids = batch.column("text"), batch.column("doc_id")
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            # At least one text, and no more than fit into the block.
            fits = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK_BYTES, "right"))
            end = min(max(start + 1, fits), start + BLOCK_ROWS)
            counts, digests, (doc, pair, times) = _aligned_texts(tokenizers, texts[start:end].to_pylist())
            n = end - start
            yield pa.RecordBatch.from_pydict({
                "block": [block] * n, "place": np.arange(rows, rows + n, dtype=np.int32), "doc_id": ids[start:end],
                **dict(zip(_COUNTS, counts)), "groups_sha256": digests, "radix": pa.nulls(n, pa.int32()),
                "data": pa.nulls(n, pa.binary())}, _ALIGNED_ARROW)
            pairs.append((doc + rows, pair, times))
            rows, start = rows + n, end
            if rows >= BLOCK_ROWS or sum(len(p[0]) for p in pairs) >= BLOCK_PAIRS:
                yield finished()
                block, rows, pairs = uuid.uuid4().hex, 0, []
    if rows:
        yield finished()


def _first_ids(run: int, data: bytes, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A run's pairs and their counts, one first id after another."""
    both = _unpacked(data)
    pairs, n = np.cumsum(both[:len(both) // 2]), both[len(both) // 2:]
    first = pairs // width
    starts = np.flatnonzero(np.diff(first, prepend=-1))
    ends = np.append(starts[1:], len(first)).tolist()
    for a, start, end in zip(first[starts].tolist(), starts.tolist(), ends):
        yield a, run, pairs[start:end], n[start:end]


def _merge(runs: pa.Table, width: int) -> pa.Table:
    """Twice the corpus-wide count of each pair of each run, plus one if no other pair of its first id has more."""
    answers: list[list[np.ndarray]] = [[] for _ in range(len(runs))]
    merged = heapq.merge(*[_first_ids(i, data.as_py(), width) for i, data in enumerate(runs.column("data"))],
                         key=itemgetter(0))
    for _, same in groupby(merged, key=itemgetter(0)):
        held = list(same)
        pairs, where = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, where, np.concatenate([h[3] for h in held]))
        answer = (2 * total + (total == total.max()))[where]
        at = 0
        for _, run, own, _ in held:
            answers[run].append(answer[at:at + len(own)])
            at += len(own)
    return pa.table({"block": runs.column("block"), "radix": runs.column("radix"),
                     "data": pa.array([_packed(np.concatenate(a)) for a in answers], pa.binary())})


def _credit(docs: pa.Table, records: pa.Table) -> pa.Table:
    """The documents of a block with what the corpus says about their links."""
    data = dict(zip(records.column("radix").to_pylist(), records.column("data").to_pylist()))
    doc, place, times = np.split(_unpacked(data.pop(-1)), 3)
    doc, place = np.cumsum(doc), np.cumsum(place)
    answers = np.concatenate([_unpacked(data[radix]) for radix in sorted(data)]) if data else place
    ends = np.searchsorted(doc, docs.column("place").to_numpy(), "right")
    starts = np.searchsorted(doc, docs.column("place").to_numpy(), "left")
    answer = answers[place]
    best, counts = (np.concatenate([[0], np.cumsum(x)]) for x in (times * (answer & 1), times * (answer >> 1)))
    columns = {name: docs.column(name) for name in ["doc_id", *_COUNTS]}
    return pa.table({**columns, "n_best": best[ends] - best[starts], "count_sum": counts[ends] - counts[starts],
                     "groups_sha256": docs.column("groups_sha256")})


def aligned(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the two tokenizations of each row of ``docs(doc_id, text)`` go together.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of groups and of
    links (pairs of tokens in one group); ``n_best``, the links whose pair of ids is
    linked in as many documents as any pair with that first id; ``count_sum``, the
    documents that hold a link's pair, summed over the links; and the digest of the
    groups, written ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a tokenizer doesn't give back byte for byte,
    has no tokens: zeros and an empty digest. Rows with the same or no ``doc_id``
    count as documents of their own. An empty table gives an empty result; other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = tokenizer_folder(folder)
    radixes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model")).get_piece_size()
    rows = saved(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _align(batches, folder, radixes), _ALIGNED), "alignment")
    runs = rows.where("radix >= 0").select("block", "radix", "data")
    answers = runs.groupBy("radix").applyInArrow(lambda held: _merge(held, width), "block string, radix int, data binary")
    records = rows.where("radix = -1").select("block", "radix", "data").unionByName(answers)
    documents = rows.where("radix IS NULL").drop("radix", "data")
    return documents.groupBy("block").cogroup(records.groupBy("block")).applyInArrow(_credit, _LINKED)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tokenizations of every document, and how common their links are among all documents."""
    return aligned(read_table(spark, tables_dir, "documents"))
