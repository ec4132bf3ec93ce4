"""Cut Arrow batches of text into hashed words with whole-array operations.

UTF-8 needs no decoding here: all bytes of characters beyond ASCII are from
0x80 on, so classes of ASCII characters can be told byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer document is taken alone.
SLICE_BYTES = 1 << 20

#: Lower-cased letters, digits and all bytes beyond ASCII; 0 for bytes between words.
WORDS = np.arange(256, dtype=np.uint8)
WORDS[65:91] += 32
WORDS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0

#: All bytes but ASCII white space.
PRINTED = np.arange(256, dtype=np.uint8)
PRINTED[[0x20, *range(0x09, 0x0E)]] = 0
PRINTED[0x00] = 0x20  # a NUL is part of a word; no other byte has this value

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of a slice: their hashes, byte spans, and each document's range of words."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of ``batch`` with the bytes of ``column`` and its offsets; null texts count as empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> Words:
    """Words of the documents ``data[offsets[i]:offsets[i + 1]]``: runs of bytes that ``table`` keeps."""
    kept = table[data]
    inside = np.concatenate([[False], kept != 0, [False]])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(kept * power[:-1], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(hashes, start, end, np.searchsorted(start, offsets))


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each document's range."""
    return np.diff(np.concatenate([[0], np.cumsum(values)]).astype(values.dtype)[first])


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word sequences, and each document's range of them.

    A document of fewer words, but not none, has one shingle of all its words.
    """
    hashes, first = words.hashes, words.first
    sizes = np.diff(first)
    last = np.repeat(first[1:], sizes)
    place = np.arange(len(hashes))
    valid = (place + width <= last) | ((place == np.repeat(first[:-1], sizes)) & (np.repeat(sizes, sizes) < width))
    start, stop = place[valid], last[valid]
    out = np.zeros(len(start), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for i in range(width):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(start + i < stop, padded[start + i], np.uint64(0))
    return mix(out), np.concatenate([[0], np.cumsum(valid)])[first]
