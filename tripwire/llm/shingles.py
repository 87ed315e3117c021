"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed together up to about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE_CODES = _rng.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 3
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _powers[:] = [np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 2**64))]
    return _powers[0], _powers[1]


def _word_hashes(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and the number of words of each text."""
    data = np.frombuffer(b"\n".join([b"", *block, b""]), np.uint8)
    up, down = _powers_for(len(data) + 1)
    edge = np.diff(_BLANK[data].view(np.int8))
    starts, ends = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data] * up[:len(data)], dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([1] + [len(t) + 1 for t in block])
    return words, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order of the texts.

    ASCII letters are lower-cased and words end at ASCII white space. A text of
    fewer than ``width`` words has one shingle, its whole word sequence; a text
    without words, or null, has none.
    """
    block: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and size + len(raw) > BLOCK_BYTES:
            yield from _block_sets(block, width)
            block, size = [], 0
        block.append(raw)
        size += len(raw)
    if block:
        yield from _block_sets(block, width)


def _block_sets(block: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, counts = _word_hashes(block)
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for j in range(width):
        rolled += words[j:j + n] * _PLACE_CODES[j]
    rolled = mix(rolled)
    at = 0
    for count in counts.tolist():
        if count >= width:
            yield np.unique(rolled[at:at + count - width + 1])
        elif count:
            short = (words[at:at + count] * _PLACE_CODES[:count]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(count)], np.uint64))
        else:
            yield rolled[:0]
        at += count
