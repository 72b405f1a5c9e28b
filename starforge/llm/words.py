"""Vectorised word splitting and n-gram hashing over Arrow string columns.

Texts are handled as one UTF-8 byte buffer per slice of a batch, so finding
words and hashing every rolling n-gram costs a few numpy passes and no Python
work per word.  Words are runs of bytes of one class; both classes keep every
byte above 0x7F, so multi-byte characters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Bytes of words that white space (space, tab to carriage return) separates.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

SLICE_BYTES = 2 << 20  # text handled at once, which bounds the temporary arrays

_SEGMENT = 1 << 18  # values hashed from one running sum

_RANDOM = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible finaliser)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n at least."""
    held = _powers.get(base)
    if held is None or len(held[0]) < n:
        size = max(n, 1 << 16)
        made = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, np.uint64)
            t[0] = 1
            made.append(np.multiply.accumulate(t))
        held = _powers[base] = (made[0], made[1])
    return held


def _range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int, table: np.ndarray | None = None
) -> np.ndarray:
    """Polynomial hash of values[start:end], looked up in ``table`` if given, for ascending ranges.

    A running sum over one segment at a time serves all ranges in it, so that memory stays small.
    """
    out, row = np.empty(len(starts), np.uint64), 0
    while row < len(starts):
        low = starts[row]
        end = max(row + 1, int(np.searchsorted(ends, low + _SEGMENT, side="right")))
        part = values[low : ends[end - 1]]
        part = part if table is None else table[part]
        up, down = _power_tables(base, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        first = starts[row:end] - low
        out[row:end] = (sums[ends[row:end] - low] - sums[first]) * down[first]
        row = end
    return out


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two independent 64-bit hashes, never both zero, for each range of bytes."""
    size = (ends - starts).astype(np.uint64)
    return np.stack(
        [mix(_range_hashes(data, starts, ends, base, table) + size)
         for table, base in ((_RANDOM, _BASES[0]), (_RANDOM[::-1], _BASES[1]))], axis=1
    )


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data`` and, per text, word ranges."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # words first[i]:first[i + 1] belong to text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        h = _range_hashes(self.data, self.starts, self.ends, _BASES[0], _RANDOM)
        return mix(h + (self.ends - self.starts).astype(np.uint64))

    def grams(self, hashes: np.ndarray, n: int, family: int = 1) -> np.ndarray:
        """Hash of the n words from each word on; see ``whole`` for which are valid."""
        count = max(0, len(hashes) - n + 1)
        at = np.arange(count)
        return mix(_range_hashes(hashes, at, at + n, _BASES[family]))

    def whole(self, n: int) -> np.ndarray:
        """For each n-gram start: whether all n words belong to one text."""
        count = max(0, len(self.starts) - n + 1)
        ok = np.ones(count, bool)
        inner = self.first[1:-1]
        cuts = np.zeros(len(self.starts) + 1, np.int32)
        np.add.at(cuts, inner, 1)
        inside = np.cumsum(cuts)
        if count:
            ok = inside[n - 1 : n - 1 + count] == inside[:count]
        return ok


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]; ``lower`` folds A-Z."""
    if lower:
        data = _LOWER[data]
    inside = kind[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][filled]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[offsets[1:][filled] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets).  A null is an empty text; a
    text above the limit forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, n + 1 + column.offset)[column.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
