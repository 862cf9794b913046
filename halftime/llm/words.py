"""Words of whole texts as arrays: one vectorised pass over an Arrow batch.

A word is a run of bytes other than space and the controls 9 to 13. Texts are
never decoded: the batch's UTF-8 buffer is scanned as bytes, and a word or a
run of words is known by a 64-bit hash. Equal words always hash alike; the
caller decides whether a chance collision of different words matters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes hashed in one go: powers of the base are kept up to this length.
_CHUNK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(_INVERSE, _CHUNK)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a batch of texts; words of text i are first[i]:first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray | None

    def text(self, low: int, high: int) -> bytes:
        """Words low to high joined by one space."""
        raw = self.data[self.starts[low] : self.ends[high - 1]].tobytes() if high > low else b""
        return b" ".join(raw.split())


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's bytes and the offset of each text; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False, hashed: bool = True) -> Words:
    """Find and hash the words of every text; lower folds A-Z only."""
    data, offsets = text_buffer(column)
    padded = np.ones(len(data) + 2, bool)
    padded[1:-1] = _IS_SPACE[data]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    change = padded[1:] != padded[:-1]
    starts = np.flatnonzero(change & ~padded[1:])
    ends = np.flatnonzero(change & padded[1:])
    # A text may end in the middle of a run of bytes: the next text begins there.
    cut = inner[~padded[inner] & ~padded[inner + 1]]
    if len(cut):
        cut = np.unique(cut)
        starts = np.sort(np.concatenate([starts, cut]))
        ends = np.sort(np.concatenate([ends, cut]))
    first = np.searchsorted(starts, offsets)
    hashes = _hash_spans(data, starts, ends, lower) if hashed else None
    return Words(data, starts, ends, first, hashes)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    hashes = np.zeros(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = starts[low]
        high = int(np.searchsorted(ends, origin + _CHUNK, side="right"))
        if high <= low:  # one word longer than a chunk
            value = np.uint64(0)
            for at in range(int(origin), int(ends[low]), _CHUNK):
                part = codes[data[at : min(at + _CHUNK, int(ends[low]))]]
                total = np.array([(part * _UP[: len(part)]).sum(dtype=np.uint64)])
                value = mix(total ^ mix(np.array([value + np.uint64(len(part))])))[0]
            hashes[low] = value
            low += 1
            continue
        chunk = codes[data[origin : ends[high - 1]]] * _UP[: ends[high - 1] - origin]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk, out=sums[1:])
        begin, end = starts[low:high] - origin, ends[low:high] - origin
        hashes[low:high] = (sums[end] - sums[begin]) * _DOWN[begin] + (end - begin).astype(np.uint64)
        low = high
    return mix(hashes)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of `length` words that starts at each word; runs cross
    text borders, so the caller keeps those that end inside their text."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for step in range(length):
        total = total * _BASE + hashes[step : step + count]
    return mix(total)
