"""A quality classifier on raw bytes: a small convolutional network in numpy.

A document is cut into overlapping chunks that cover all of it. In each chunk,
learned filters slide over the bytes and only their strongest response counts;
the mean of these over the chunks gives one probability. So a document is judged
by what most of it looks like, whatever its length or language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import read_table

CHUNK, OVERLAP, WIDTH, STRIDE = 256, 16, 8, 2
DIMENSIONS, FILTERS = 8, 24
#: Chunks that are scored together, which bounds memory for long texts.
_BLOCK = 512


def chunks_of(text: str | None) -> np.ndarray:
    """The bytes of a text as rows of ``CHUNK``, the last one ending with the text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(raw) <= CHUNK:
        return np.pad(raw, (0, CHUNK - len(raw)))[None]
    starts = np.arange(0, len(raw) - OVERLAP, CHUNK - OVERLAP)
    starts[starts > len(raw) - CHUNK] = len(raw) - CHUNK
    return np.lib.stride_tricks.sliding_window_view(raw, CHUNK)[np.unique(starts)]


@dataclass
class ByteNetwork:
    """Embedding of bytes, filters over ``WIDTH`` bytes and the weights of their responses."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 5) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(256, DIMENSIONS, scale=0.5), draw(WIDTH * DIMENSIONS, FILTERS, scale=0.15),
                   np.zeros(FILTERS, np.float32), draw(FILTERS, scale=0.1), np.zeros(1, np.float32))

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        held = self.bytes[chunks].reshape(len(chunks), -1)
        view = np.lib.stride_tricks.sliding_window_view(held, WIDTH * DIMENSIONS, axis=1)
        return view[:, ::STRIDE * DIMENSIONS]

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, and where it is."""
        windows = self._windows(chunks)
        all_of = (windows.reshape(-1, WIDTH * DIMENSIONS) @ self.filters).reshape(*windows.shape[:2], FILTERS)
        at = all_of.argmax(1)
        return np.take_along_axis(all_of, at[:, None], 1)[:, 0] + self.bias, at

    def score(self, texts: Sequence[str | None]) -> list[float]:
        return [self._score(chunks_of(t)) for t in texts]

    def _score(self, chunks: np.ndarray) -> float:
        total = sum(np.tanh(self._strongest(chunks[i:i + _BLOCK])).sum(0) for i in range(0, len(chunks), _BLOCK))
        z = float(total @ self.weights / len(chunks) + self.offset[0])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def _strongest(self, chunks: np.ndarray) -> np.ndarray:
        windows = self._windows(chunks)
        found = windows.reshape(-1, WIDTH * DIMENSIONS) @ self.filters
        return found.reshape(*windows.shape[:2], FILTERS).max(1) + self.bias

    def step(self, docs: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of some documents, given as chunks."""
        owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        share = (1 / np.array([len(d) for d in docs], np.float32))[owner][:, None]
        chunks = np.concatenate(docs)
        strongest, at = self.responses(chunks)
        active = np.tanh(strongest)
        means = np.zeros((len(docs), FILTERS), np.float32)
        np.add.at(means, owner, active * share)
        error = (1 / (1 + np.exp(-np.clip(means @ self.weights + self.offset, -30, 30))) - labels) / len(docs)
        back = (error[owner, None] * self.weights * share * (1 - active ** 2)).astype(np.float32)
        # Only the window that won has a part in a filter's response.
        places = at[:, :, None] * STRIDE + np.arange(WIDTH)
        letters = chunks[np.arange(len(chunks))[:, None, None], places]
        seen = self.bytes[letters].reshape(len(chunks), FILTERS, -1)
        by_filter = np.einsum("cfk,cf->kf", seen, back)
        to_bytes = back[:, :, None, None] * self.filters.T.reshape(FILTERS, WIDTH, DIMENSIONS)
        by_byte = np.zeros_like(self.bytes)
        np.add.at(by_byte, letters.ravel(), to_bytes.reshape(-1, DIMENSIONS))
        return {"bytes": by_byte, "filters": by_filter, "bias": back.sum(0),
                "weights": error @ means, "offset": error.sum(keepdims=True)}


def train(texts: Sequence[str | None], labels: Sequence[int], steps: int = 500, batch: int = 32,
          rate: float = 0.01) -> ByteNetwork:
    """Fit a network with Adam; the same rows in the same order give the same network."""
    net, rng = ByteNetwork.fresh(), np.random.default_rng(6)
    docs, wanted = [chunks_of(t) for t in texts], np.asarray(labels, np.float32)
    first = {k: np.zeros_like(v) for k, v in vars(net).items()}
    second = {k: np.zeros_like(v) for k, v in vars(net).items()}
    queue = np.zeros(0, int)
    for n in range(1, steps + 1 if docs else 1):
        while len(queue) < batch:
            queue = np.append(queue, rng.permutation(len(docs)))
        pick, queue = queue[:batch], queue[batch:]
        for k, g in net.step([docs[j] for j in pick], wanted[pick]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            step = rate * (1 - n / (steps + 1)) * (first[k] / (1 - 0.9 ** n))
            getattr(net, k)[...] -= (step / (np.sqrt(second[k] / (1 - 0.99 ** n)) + 1e-8)).astype(np.float32)
    return net


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, chosen by their digits, that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def trained_network(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1000) -> ByteNetwork:
    """A network for ``labels(doc_id, quality)`` on ``docs(doc_id, text)``.

    It learns from whole texts of at most ``rows_per_label`` rows of each label,
    those with the smallest hashes of their ids, so that the sample is fixed and
    fits the driver. Rows with a null label or id are not used. Without any
    rows, every text scores about one half.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & ~held_out())
    order = [F.xxhash64("doc_id"), "doc_id"]
    zero, one = (known.where(F.col("label") == x).orderBy(*order).limit(rows_per_label) for x in (0, 1))
    sample = docs.select("doc_id", "text").join(F.broadcast(zero.unionByName(one)), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "label"], kind="stable")
    return train(sample["text"].tolist(), sample["label"].tolist())


def with_quality(docs: DataFrame, net: ByteNetwork, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a probability of good quality; null and empty texts have one too."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(net.score(batch), dtype=float)
    return docs.withColumn(score, scored(text))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The score of every document, learned from the table ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = trained_network(docs, read_table(spark, tables_dir, "labels"))
    return with_quality(docs, net).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
