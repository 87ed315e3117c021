"""Byte-level BPE by speculation: guess with longest matches, verify, repair the rest.

For most words the greedy longest-match split is already what merging would
give. That is so exactly if every two neighbouring tokens are compatible: had
they been alone, no merge would have joined across their border. All new words
of a batch are split greedily, all their borders are tested together in numpy,
and only words with a failing border are merged step by step.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.tokens import tokenizer_folder
from tripwire.session import read_table

#: How the vocabulary's publisher splits text into words; white space is Unicode's.
_SPACE = r"\t-\r \x85\xa0  -     　"
_WORDS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Words that a worker remembers, words that are split together, and bytes from which merging uses a queue.
_KNOWN_WORDS = 300_000
_BLOCK_WORDS = 100_000
_LONG_WORD = 64
#: Rows that leave a worker together.
_ROWS = 500


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: raw(t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.id_of = {b: i for i, b in self.bytes_of.items() if i not in self.special.values()}
        self.longest = max(map(len, self.id_of))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, whole = (np.array([vocabulary[x] for x in column]) for column in
                              ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self._size = max(self.bytes_of) + 1
        self.merges = {key: (rank, made) for rank, (key, made) in
                       enumerate(zip((left * self._size + right).tolist(), whole.tolist()))}
        # For each token, when it is made and of what; single bytes are there from the start.
        self._made = np.full(self._size, -1)
        self._left = np.zeros(self._size, np.int64)
        self._right = np.zeros(self._size, np.int64)
        self._made[whole], self._left[whole], self._right[whole] = np.arange(len(whole)), left, right
        keys = left * self._size + right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._split_special = regex.compile(f"({special})").split if special else lambda text: [text]
        self._words = regex.compile(_WORDS).findall
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; strings of special tokens are those tokens, null is empty."""
        held: list[list[str]] = []
        words = 0
        for text in texts:
            held.append(self._split(text or ""))
            words += len(held[-1])
            if words > _BLOCK_WORDS:
                yield from self._encode(held)
                held, words = [], 0
        yield from self._encode(held)

    def _split(self, text: str) -> list[str]:
        parts = self._split_special(text)
        if len(parts) == 1:
            return self._words(text)
        return [w for part in parts for w in ([part] if part in self.special else self._words(part))]

    def _encode(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self._ids) > _KNOWN_WORDS:
            self._ids.clear()
        self._ids |= {s: np.array([i], "<i4").tobytes() for s, i in self.special.items()}
        if new := list(set(chain.from_iterable(texts)) - self._ids.keys()):
            self._learn(new)
        for words in texts:
            yield np.frombuffer(b"".join(map(self._ids.__getitem__, words)), "<i4")

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        guesses = [self._longest_matches(w) for w in raw]
        tokens = np.array([i for g in guesses for i in g])
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inside = owner[1:] == owner[:-1]
        borders = np.flatnonzero(inside)
        wrong = set(owner[borders[~self.compatible(tokens[borders], tokens[borders + 1])]].tolist())
        for k, word in enumerate(words):
            ids = self._merged(raw[k]) if k in wrong else guesses[k]
            self._ids[word] = np.array(ids, "<i4").tobytes()

    def _longest_matches(self, word: bytes) -> list[int]:
        found, at, known = [], 0, self.id_of
        while at < len(word):
            for end in range(min(len(word), at + self.longest), at, -1):
                if (token := known.get(word[at:end])) is not None:
                    found.append(token)
                    at = end
                    break
        return found

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When the pair merges; later than everything if it never does."""
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], self._size)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge joins each pair of neighbours across their border.

        Goes back in time: of the two tokens at the border, the one made last is
        undone, and the parts then at the border must not have merged before it
        was made. Of equal merges, the one further left comes first.
        """
        left, right = left.copy(), right.copy()
        fine = self._rank(left, right) == self._size
        active = np.flatnonzero(fine)
        while len(active):
            a, b = left[active], right[active]
            made_a, made_b = self._made[a], self._made[b]
            active = active[(made_a >= 0) | (made_b >= 0)]
            a, b = left[active], right[active]
            made_a, made_b = self._made[a], self._made[b]
            first = made_a > made_b
            left[active] = np.where(first, self._right[a], a)
            right[active] = np.where(first, b, self._left[b])
            joined = self._rank(left[active], right[active])
            clash = np.where(first, joined < made_a, joined <= made_b)
            fine[active[clash]] = False
            active = active[~clash]
        return fine

    def _merged(self, word: bytes) -> list[int]:
        """Exact merging: always the earliest merge, and of equal ones the leftmost."""
        ids = [self.id_of[word[i:i + 1]] for i in range(len(word))]
        if len(ids) > _LONG_WORD:
            return self._merged_long(ids)
        never, size, merges = (self._size, 0), self._size, self.merges
        found = [merges.get(a * size + b, never) for a, b in pairwise(ids)]
        while found and (best := min(found))[0] < size:
            i = found.index(best)
            ids[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merges.get(ids[i - 1] * size + ids[i], never)
            if i < len(found):
                found[i] = merges.get(ids[i] * size + ids[i + 1], never)
        return ids

    def _merged_long(self, ids: list[int | None]) -> list[int]:
        """The same with a queue of merges, for runs of letters without end."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        get, size = self.merges.get, self._size
        queue = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(len(ids) - 1)
                 if (m := get(ids[i] * size + ids[i + 1]))]
        heapify(queue)
        while queue:
            _, i, made, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (m := get(ids[x] * size + ids[y])):
                    heappush(queue, (m[0], x, m[1], ids[x], ids[y]))
        return [i for i in ids if i is not None]


_loaded: dict[str, ByteBpe] = {}


def _codec(path: str) -> ByteBpe:
    """One codec per file and worker, so that words stay known between batches."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for every row of ``docs(doc_id, text)``.

    ``ids`` are those of the tokenizer file at ``path``, ``decoded`` is the text
    read back from them. A null or empty text has no ids and decodes as empty.
    Repeated rows and null ids are treated like any other row; other columns are
    ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(path)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.iloc[at:at + _ROWS]
                ids = list(codec.encode(part["text"]))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": pd.Series(ids, dtype=object),
                                    "decoded": [codec.decode(i.tolist()) for i in ids]})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, decoded string")


def document_token_digests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of both.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded text. Two runs agree exactly if all ids and texts do.
    """
    path = os.path.join(tokenizer_folder(folder), "byte_bpe_50k.json")
    return round_trip(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
