"""Array-wise hashing of texts: bytes, words and shingles of a whole Arrow batch at once.

A text column arrives as one UTF-8 byte buffer with offsets. Hashing runs over that
buffer with numpy, so no Python object is made per word. Hashes are 64-bit and depend
only on the bytes: every worker and every run gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.Generator(np.random.PCG64(20_250_401))
#: An odd multiplier and its inverse modulo 2**64, so that prefix sums can be shifted both ways.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: A random 64-bit value for each byte.
BYTE_CODE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, with A-Z as a-z.
LOWER_CODE = BYTE_CODE.copy()
LOWER_CODE[65:91] = BYTE_CODE[97:123]


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits evenly (the finalizer of a common 64-bit hash)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the offset of each text; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if texts.offset or not len(texts):
        texts = pa.concat_arrays([texts, pa.array([""], pa.large_string())])[: len(texts)]
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``most`` bytes each; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def prefix_hashes(data: np.ndarray, code: np.ndarray = BYTE_CODE) -> np.ndarray:
    """Sums over all prefixes; ``span_hashes`` takes the hash of any byte span from them."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(code[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, unshift: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` wherever it stands; ``unshift`` holds the powers of INVERSE."""
    return (prefix[end] - prefix[start]) * unshift[start]


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text: start, end and hash of each word, and each text's first word number.

    ``in_word`` tells for each byte whether it is part of a word. A-Z hash as a-z.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    edge = inside[1:] != inside[:-1]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    # A text's edge between two word bytes ends one word and begins another.
    both = cut & inside[1:] & inside[:-1]
    start = np.flatnonzero((edge & inside[1:]) | both)
    end = np.flatnonzero((edge & inside[:-1]) | both)
    hashes = mix(span_hashes(prefix_hashes(data, LOWER_CODE), start, end, powers(INVERSE, len(data) + 1)))
    return start, end, hashes, np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + hashes[k : k + len(out)]
    return mix(out + np.uint64(size))


def byte_table(members: bytes | range | list[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Words as runs of anything but white space, and as runs of letters, digits and non-ASCII.
NOT_SPACE = ~byte_table(b" \t\n\v\f\r")
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)])
