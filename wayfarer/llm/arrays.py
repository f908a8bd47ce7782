"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes, no Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
HASH_SPAN = 1 << 21  # bytes hashed at a time, which bounds the 8-byte temporaries

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = int(_rng.integers(0, 2**62)) * 2 + 1
_INVERSE = pow(_STEP, -1, 2**64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``most_bytes``; an empty column is one run."""
    _, offsets = utf8(texts)
    i = 0
    while i < len(texts) or not i:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[min(i, len(texts))] + most_bytes, "right")) - 1)
        yield texts.slice(i, j - i)
        i = j


def in_slices(texts: pa.Array, each: Callable[[pa.Array], pa.Array], most_bytes: int = 1 << 22) -> pa.Array:
    """Applies ``each`` to one run after another, which bounds its memory."""
    return pa.concat_arrays([each(part) for part in slices(texts, most_bytes)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    up = down = np.zeros(0, np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + HASH_SPAN, "right")))
        size = int(ends[j - 1] - lo) + 1
        if len(up) < size:
            up, down = _powers(_STEP, size), _powers(_INVERSE, size)
        sums = np.zeros(size, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[lo : lo + size - 1]] * up[: size - 1], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


@dataclass
class Words:
    """Words of a batch of texts in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Maximal runs of bytes other than the six ASCII white-space characters."""
    data, offsets = utf8(texts)
    if lower:
        data = TO_LOWER[data]
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a text begins or the data end here
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])
