"""Vectorised hashing of words and word shingles over Arrow string columns.

Words are the maximal runs of bytes outside the ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). All work is done on the column's UTF-8 buffer with numpy, so no
Python object is made for a word. Texts are walked in blocks that end at white space, so memory
does not depend on the length of a text; only a single word longer than a block enlarges its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
BLOCK_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
WORDS = (~_SPACE).astype(np.uint8)
# runs of letters and digits, and of marks; every byte of a character outside ASCII counts as a letter
WORDS_AND_MARKS = WORDS * 2
WORDS_AND_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SHINGLE_CODES = np.random.default_rng(7).integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(base))
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_BASE = 0x5851F42D4C957F2D
_POWERS = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the byte offset of each text (one more than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[pa.Array]:
    """Consecutive texts of about `size` bytes together, so that work on a large batch needs little memory."""
    _, offsets = utf8_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def _blocks(data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data):
            gap = np.flatnonzero(_SPACE[data[start:end]][::-1][:4096])
            if len(gap):
                end -= int(gap[0])
                break
            end = min(end + size, len(data))
        yield start, end
        start = end


def hash_words(texts: pa.Array, lower: bool = True, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in reading order, and where each text's words begin.

    `lower` folds A-Z to a-z first. A word is a run of bytes of one kind; kind 0 is white space. The
    second array has one entry more than there are texts."""
    data, offsets = utf8_buffer(texts)
    hashes, positions = locate_words(data, offsets, lower, kinds)
    return hashes, np.searchsorted(positions, offsets)


def locate_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in a buffer of texts, and the byte where the word begins."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    starts_of_texts = offsets[:-1]
    hashes, positions = [], []
    for begin, end in _blocks(data, BLOCK_BYTES):
        part = data[begin:end]
        n = len(part)
        powers, inverses = _POWERS, _INVERSES
        if n > BLOCK_BYTES:
            powers, inverses = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1)
        kind = kinds[part]
        change = kind[1:] != kind[:-1]
        # a word also ends where a text ends without white space
        a, b = np.searchsorted(starts_of_texts, (begin + 1, end))
        cuts = starts_of_texts[a:b] - begin
        first = kind != 0
        last = first.copy()
        first[1:] &= change
        last[:-1] &= change
        if len(cuts):
            first[cuts] = kind[cuts] != 0
            last[cuts - 1] = kind[cuts - 1] != 0
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        if not len(first):
            continue
        sums = np.cumsum(codes[part] * powers[:n], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        hashes.append(mix((sums[last] - before) * inverses[first]))
        positions.append(first + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(positions)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` words of each text, repeats included, and their bounds.

    A text with fewer words has one shingle, its whole sequence; a text without words has none."""
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    if not len(words):
        return np.zeros(0, np.uint64), out_bounds
    sums = words * _SHINGLE_CODES[0]
    for k in range(1, size):
        sums[:-k] += words[k:] * _SHINGLE_CODES[k % SHINGLE]
    inside = np.ones(len(words), bool)
    full = counts >= size
    for k in range(1, size):  # the last windows would run into the next text
        inside[bounds[1:][full] - k] = False
    for i in np.flatnonzero((counts > 0) & ~full):
        a, b = bounds[i], bounds[i + 1]
        inside[a + 1:b] = False
        sums[a] = np.sum(words[a:b] * _SHINGLE_CODES[np.arange(b - a) % SHINGLE], dtype=np.uint64) + np.uint64(b - a)
    return mix(sums[inside]), out_bounds
