"""Vectorised helpers on the UTF-8 bytes of whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of a word: digits, ASCII letters and every byte of a non-ASCII character;
# upper-case ASCII letters map to lower case and everything else to a space.
FOLDED = np.full(256, 32, np.uint8)
FOLDED[48:58] = np.arange(48, 58)
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)
FOLDED[128:] = np.arange(128, 256)

_BASE = np.uint64(0x100000001B3)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes and its row offsets, starting at 0; nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about ``limit`` bytes each, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words joined by single spaces, each followed by one space.

    Returns the folded bytes and the rows' new offsets. No word crosses rows.
    """
    folded = FOLDED[data]
    inside = folded != 32
    # A non-word byte stays only right after a word of the same row.
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    keep[starts] = inside[starts]
    # A word that ends its row has no separator of its own yet.
    ends = offsets[1:][np.diff(offsets) > 0]
    bare = ends[inside[ends - 1]]
    kept = np.concatenate([[0], np.cumsum(keep)])
    out = folded[keep]
    at = kept[bare]
    out = np.insert(out, at, 32)
    return out, kept[offsets] + np.searchsorted(bare, offsets, "right")


def word_starts(folded: np.ndarray) -> np.ndarray:
    """Start of each word in folded bytes, and the end of the last separator."""
    return np.concatenate([[0], np.flatnonzero(folded == 32) + 1])


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(folded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, a function of its bytes alone."""
    if len(starts) < 2:
        return np.empty(0, np.uint64)
    place = np.arange(len(folded)) - np.repeat(starts[:-1], np.diff(starts))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    return mix(np.add.reduceat(folded * powers[place], starts[:-1]))
