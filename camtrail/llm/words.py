"""Word boundaries and word hashes of whole Arrow text columns, in numpy.

Texts are read as UTF-8 bytes.  A word is a maximal run of bytes of one
class, so the boundary classes only name ASCII separators and every byte of a
multi-byte character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
# Runs of anything but the six ASCII blanks.
NOT_BLANK = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
# Runs of digits, letters and all characters beyond ASCII (after lower-casing A-Z).
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
                | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))
# Runs of anything but a line feed.
LINE = _BYTES != 0x0A
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a column slice, in order; ``first[r]:first[r + 1]`` are those of row ``r``."""

    data: np.ndarray     # UTF-8 bytes of all rows
    offsets: np.ndarray  # byte range of each row in data
    start: np.ndarray    # byte range of each word in data
    end: np.ndarray
    hash: np.ndarray     # 64-bit hash of each word
    row: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    p = np.full(n, _BASE)
    p[:1] = 1
    return np.multiply.accumulate(p)


def slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Row ranges with about ``SLICE_BYTES`` of the first column each (one row at least)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(columns[0]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(size):
        limit = (size[at - 1] if at else 0) + SLICE_BYTES
        to = max(at + 1, int(np.searchsorted(size, limit, side="right")))
        yield [c.slice(at, to - at) for c in columns]
        at = to


def split_words(texts: pa.Array, in_word: np.ndarray, fold_case: bool = False) -> Words:
    """Words of every text (null: none); ``in_word`` flags the bytes that belong to words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    inside = in_word[data]
    edge = np.ones(len(data) + 1, bool)     # a word may start here: after a separator or at a row's start
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    start = np.flatnonzero(inside & edge[:-1])
    edge[:-1] = ~inside
    edge[offsets] = True
    end = np.flatnonzero(inside & edge[1:]) + 1
    length = end - start
    done = np.cumsum(length)
    letters = (LOWER[data[inside]] if fold_case else data[inside]).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(letters)) - np.repeat(done - length, length)
    letters *= _powers(int(length.max(initial=0)))[place]
    hashes = np.add.reduceat(letters, done - length) if len(start) else np.zeros(0, np.uint64)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, offsets, start, end, mix(hashes), row, first)


def word_hash(word: str) -> np.uint64:
    """Hash that ``split_words`` gives a word of this spelling."""
    return split_words(pa.array([word]), np.ones(256, bool)).hash[0]


def windows(words: Words, n: int, factor: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each word on, and whether all of them are in its row.

    Two calls with different odd ``factor`` give two independent hashes.
    """
    count = max(0, len(words.hash) - n + 1)
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h *= np.uint64(factor)
        h += words.hash[k: k + count]
    return mix(h), words.row[:count] == words.row[n - 1: n - 1 + count]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the values found twice or more, and of those with an equal one before them."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice = again.copy()
    twice[order[:-1][same]] = True
    return twice, again


def covered(starts: np.ndarray, lengths: np.ndarray | int, count: int) -> np.ndarray:
    """Flags of the ``count`` places that lie in a range of the given starts and lengths."""
    change = np.bincount(starts, minlength=count + 1)[: count + 1].astype(np.int64)
    change -= np.bincount(np.minimum(starts + lengths, count), minlength=count + 1)[: count + 1]
    return np.cumsum(change[:count]) > 0


def per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each row's range."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def struct(fields: dict) -> pa.StructArray:
    """Struct column from numpy or Arrow columns by name."""
    return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in fields.values()],
                                      list(fields))
