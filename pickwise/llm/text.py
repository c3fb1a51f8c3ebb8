"""Word splitting and hashing over whole Arrow text columns.

The texts of a batch lie back to back in one byte buffer, so splitting and hashing run as a few
numpy passes over that buffer instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows: (first row, bytes, row offsets into them).

    Nulls count as empty texts.  A run holds at least one row, whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of one non-zero kind within a row: (starts, ends, first run of each row).

    ``kind`` gives the kind of each byte value; bytes of kind 0 separate runs.  The third array has
    one entry more than there are rows.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kinds = np.frombuffer(data.tobytes().translate(kind.tobytes()), np.uint8)
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    used = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][used], edges[1:][used]
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``lower`` treats A-Z as a-z.

    Prefix sums of byte values times powers of an odd base give every span's polynomial at once.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(PIECE_BYTES, len(data)).bit_length()
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)  # bytes.lower changes A-Z alone
    np.cumsum(powers[1:len(data) + 1] * data + powers[:len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def byte_kinds(*groups: str | bytes | range) -> np.ndarray:
    """A table of byte kinds: 1 for the first group's bytes, 2 for the second's, and so on."""
    kind = np.zeros(256, np.uint8)
    for i, group in enumerate(groups, 1):
        kind[np.array(list(group.encode() if isinstance(group, str) else group), np.intp)] = i
    return kind


#: Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = byte_kinds(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
