"""Token ids of whole texts with the public tokenizer files, word by word.

The tokenizer files lie in a folder that the environment variable TOKENIZER_DIR
names on every machine; functions take the folder as an argument.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words that a worker remembers, and words that are looked up together.
_KNOWN_WORDS = 400_000
_BLOCK_WORDS = 200_000
_split = re.compile(r"[ \t-\r]+").split


def tokenizer_folder(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def _stem_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's vocabulary for lower-case words that each end with a space.

    The space stands for the end of a word, which is part of its last token. Ids rise
    in the order of merges, so that they serve as ranks, and this encoder is several
    times as fast.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): i
             for token, i in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding("stems", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """Ids of a lower-casing tokenizer that drops white space, so that words are independent.

    Most words of a corpus recur; each worker encodes a word once and remembers
    it, up to a fixed number of words.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._encode = tokenizer.encode_batch_fast
        self._ends = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._encode_stems = _stem_encoder(tokenizer).encode_to_numpy
        self._ids: dict[str, bytes] = {}

    def __call__(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers; null counts as empty."""
        held: list[list[str]] = []
        words = 0
        for text in texts:
            held.append(_split(text or ""))
            words += len(held[-1])
            if words > _BLOCK_WORDS:
                yield from self._found(held)
                held, words = [], 0
        yield from self._found(held)

    def _found(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self._ids) > _KNOWN_WORDS:
            self._ids.clear()
        self._learn(set(chain.from_iterable(texts)) - self._ids.keys())
        for words in texts:
            yield np.frombuffer(b"".join(map(self._ids.__getitem__, words)), "<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode new words; plain ones, with a comma or full stop or not, share one call."""
        ids_of = self._ids
        plain: list[str] = []
        lows: list[str] = []
        other = [",", "."]
        for word in words:
            low = (word[:-1] if word.endswith((",", ".")) else word).lower()
            # Letters up to U+024F are left alone by normalisation.
            if low.isalpha() and (low.isascii() or max(low) < "ɐ"):
                plain.append(word)
                lows.append(low)
            else:
                other.append(word)
        for word, found in zip(other, self._encode(other, add_special_tokens=False)):
            ids_of[word] = np.array(found.ids, "<u4").tobytes()
        if stems := list(set(lows) - ids_of.keys()):
            ids = self._encode_stems(" ".join(stems) + " ", disallowed_special=()).astype("<u4")
            raw, ends = ids.tobytes(), (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
            start = 0
            for stem, end in zip(stems, ends):
                ids_of[stem] = raw[start:end]
                start = end
        marks = {",": ids_of[","], ".": ids_of["."]}
        for word, low in zip(plain, lows):
            ids_of[word] = ids_of[low] + marks.get(word[-1], b"")
