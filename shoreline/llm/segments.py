"""Encoding texts through a memo of segments.

A text is cut where a space or a line break follows other text. Pre-tokenizers that
keep white space at the start of a token, or drop it, never join characters over such
a cut, so a text's tokens are those of its segments on end. Segments repeat far more
than texts do: each worker encodes a segment once and looks it up from then on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import batched, chain
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoreline.llm.arrow import worker_cache

_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_RUN = re.compile(r"\s\s|\0")
#: Memory that a worker's remembered segments take at most.
MEMO_BYTES = 80_000_000
#: What a remembered segment takes besides its text and its ids.
ENTRY_BYTES = 160
#: Bytes of text whose unknown segments are encoded together.
BATCH_BYTES = 2_000_000
#: Segments that one call encodes; the library's results are far larger than the ids in them.
ENCODED_AT_ONCE = 4_000


@worker_cache
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition file's text, without truncation or padding.

    It works on one thread: Spark runs as many tasks as there are cores.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_segments(text: str) -> list[str]:
    """Cut before each space or line break that follows a character other than white space."""
    if _RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def balanced(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in batches of about ``most`` characters; nulls are empty texts."""
    batch: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def distinct_segments(data: np.ndarray, offsets: np.ndarray, special: re.Pattern[bytes] | None = None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different segments of texts given as UTF-8, which of them stands at each place, and each text's first place.

    ``special`` strings are segments of their own. After a character that might be white space
    outside ASCII there is no cut.
    """
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[at > 0]
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    wide = (second == 0xC2) | np.isin(second, (0x80, 0x81, 0x9A)) & np.isin(third, (0xE1, 0xE2, 0xE3))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[at[np.where(last < 0x80, last > 0x20, ~wide)]] = True
    if special and special.search(data):
        for start, end in zip(offsets, offsets[1:]):
            for found in special.finditer(data[start:end]):
                cut[start + found.start() : start + found.end()] = False
                cut[[start + found.start(), start + found.end()]] = True
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    edges = np.append(starts, len(data))
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
    return pieces.dictionary.to_pylist(), pieces.indices.to_numpy(), np.searchsorted(starts, offsets)


class Pieces:
    """Byte strings on end, as values of ``kind``, from which any sequence of them is put together at once."""

    def __init__(self, pieces: list[bytes], kind: type):
        self.flat = np.frombuffer(b"".join(pieces), kind)
        self.size = np.array([len(p) for p in pieces], np.int64) // self.flat.itemsize
        self.start = np.cumsum(self.size) - self.size

    def joined(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the pieces ``which``, in order, and where each piece starts; the end of all comes last."""
        size = self.size[which]
        edges = np.concatenate([[0], np.cumsum(size)])
        return self.flat[np.arange(edges[-1]) + np.repeat(self.start[which] - edges[:-1], size)], edges


class SegmentMemo:
    """What ``encode`` gives for each segment, remembered within a bound of bytes.

    Segments are kept in two generations. Once the younger one has taken half of the room, it
    becomes the older one, whose segments are forgotten at the next turn unless they have come
    again by then. So frequent segments stay, whenever they came first.

    ``special`` strings stand for tokens of their own wherever they occur; a text that
    holds one is cut around it first, and ``encode`` gets the string by itself.
    """

    def __init__(self, encode: Callable[[list[str]], list[Any]], special: tuple[str, ...] = (), room: int = MEMO_BYTES):
        self.encode, self.room, self.known, self.older, self.taken = encode, room, {}, {}, 0
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def segments(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [s for i, part in enumerate(parts) for s in ([part] if i % 2 else split_segments(part))]
        return split_segments(text)

    def lookup(self, texts: list[str]) -> Iterator[Iterator[Any]]:
        """For each text, what its segments stand for, in order."""
        cut = [self.segments(text) for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        for segments in cut:
            yield map(self.known.__getitem__, segments)
        self._age()

    def values(self, segments: list[str]) -> list[Any]:
        """What each of ``segments``, all different, stands for."""
        self._learn(set(segments))
        found = [self.known[s] for s in segments]
        self._age()
        return found

    def _learn(self, segments: set[str]) -> None:
        missing = segments.difference(self.known)
        again = missing.intersection(self.older)
        self._keep(again, map(self.older.__getitem__, again))
        for some in batched(missing - again, ENCODED_AT_ONCE):
            self._keep(some, self.encode(list(some)))

    def _keep(self, segments: Collection[str], values: Iterable[Any]) -> None:
        self.known.update(zip(segments, values, strict=True))
        # Ids take about as much as their text.
        self.taken += ENTRY_BYTES * len(segments) + 2 * sum(map(len, segments))

    def _age(self) -> None:
        if self.taken > self.room // 2:
            self.older, self.known, self.taken = self.known, {}, 0
