"""Word hashes of whole Arrow text columns with NumPy, without an object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab and line breaks separate words.
BLANKS = np.zeros(256, bool)
BLANKS[[32, *range(9, 14)]] = True

#: Every ASCII character but letters and digits separates words, so punctuation does not matter.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Texts are handled together up to so many bytes; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_P, _Q = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z as a-z
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into blocks (first row, bytes, text starts with the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte length of every word (ASCII case ignored), and each text's first word with the end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    gap = separators[data]
    first = ~gap
    first[1:] &= gap[:-1]
    inner = starts[:-1][starts[:-1] < len(data)]
    first[inner] = ~gap[inner]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), begins, np.zeros(len(starts), np.int64)
    codes = np.where(separators, np.uint64(0), _CODES)[data]
    codes *= _power(_P, len(data))
    hashes = mix(np.add.reduceat(codes, begins) * _power(_Q, len(data))[begins])
    lengths = np.add.reduceat((~gap).astype(np.int64), begins)
    return hashes, lengths, np.searchsorted(begins, starts)


def runs(values: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of `width` neighbouring word hashes; also across texts, which callers leave out."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = values[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(_P) + values[k:k + n]
    return mix(out)


def wide_runs(values: np.ndarray, width: int) -> np.ndarray:
    """Like `runs`, from prefix sums: the cost does not depend on the width."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_P, len(values)), dtype=np.uint64)])
    return mix((total[width:] - total[:n]) * _power(_Q, len(values))[:n])


class HashIndex:
    """Finds 64-bit hashes in a sorted array; a table over their low bits rules most others out at once."""

    def __init__(self, keys: np.ndarray, bits: int = 20):
        self.keys, self.low = keys, np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[(keys & self.low).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `hashes` that hold a key, and the key's place."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.seen[(hashes & self.low).astype(np.int64)])
        where = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[where] == hashes[at]
        return at[hit], where[hit]
