"""Text columns as flat numpy arrays: bytes, words and 64-bit fingerprints of byte ranges.

Tasks get whole Arrow batches, so the work per byte stays in numpy and no Python object is made per
word. Memory is about 40 bytes per text byte of a slice; a slice holds ``SLICE_BYTES`` of text, or
one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII capitals to small letters; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the n + 1 offsets of its rows. Null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (n + 1 values).

    ``between`` marks the bytes that separate words.
    """
    solid = ~between[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: An odd 64-bit number for every byte.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n - 1, base, np.uint64))))
    return _powers[base][:n]


class Fingerprints:
    """64-bit fingerprints of any byte ranges of one array, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _power(_MULTIPLIER, max(1, len(data)))[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all ranges of ``size`` bytes, by start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:size + n] - self.sums[:n]) * _power(_INVERSE, len(self.sums))[:n])


def shingles(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each row's runs of ``size`` words, and the n + 1 offsets of the rows.

    ``word`` has a fingerprint per word, ``first`` the index of each row's first word. A row with
    fewer words has one run of all its words; a row without words has none.
    """
    count = np.diff(first)
    many = np.maximum(count - size + 1, (count > 0).astype(count.dtype))
    at = np.concatenate(([0], np.cumsum(many)))
    start = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], many)
    length = np.repeat(np.minimum(count, size), many)
    out = length.astype(np.uint64)
    padded = np.concatenate((word, np.zeros(size, np.uint64)))
    for k in range(size):
        out = mix(out + np.where(k < length, padded[start + k], np.uint64(0)))
    return out, at
