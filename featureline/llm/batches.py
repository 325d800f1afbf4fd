"""Texts in Arrow batches as byte arrays, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
#: A random number for every byte; capital ASCII letters share those of small ones.
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = FOLDED_CODES[97:123]


def slices(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches of (anything, text, ...) into runs of rows with about ``limit`` bytes of text."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes // limit)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column without nulls, and where each value begins and ends."""
    _, offsets, data = column.buffers()
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of the multiplier and of its inverse, modulo 2**64, as many as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            factors = np.full(size, MULTIPLIER, np.uint64), np.full(size, INVERSE, np.uint64)
            for f in factors:
                f[0] = 1
            self.up, self.down = (np.cumprod(f) for f in factors)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_hashes(raw: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running sums from which ``span_hashes`` gives the hash of any span."""
    up, _ = POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(codes[raw] * up[: len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans, equal for equal bytes wherever they stand."""
    _, down = POWERS.upto(len(sums))
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, case-folded in ASCII, and each text's first word.

    ``between`` marks the bytes that separate words.
    """
    inside = ~between[raw]
    before = np.zeros(len(raw), bool)
    before[1:] = inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(raw), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(prefix_hashes(raw, FOLDED_CODES), starts, ends)
    return hashes, np.searchsorted(starts, offsets)
