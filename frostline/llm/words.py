"""Vectorised word splitting and shingle hashing for batches of texts (runs inside Spark tasks).

A word is a run of bytes other than space and the control characters tab to carriage return.
Words and shingles are known by 64-bit hashes, so equal hashes stand for equal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text hashed at a time: working memory is about 50 times this.
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that related inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(_BASE_INVERSE)


def span_hasher(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (starts, ends) that gives the hashes of these spans of `data`."""
    powers, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * powers[: len(data)], dtype=np.uint64)))

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    return hashes


class Words:
    """The words of some texts: byte spans in `data`, hashes, and the first word of each text."""

    def __init__(self, texts: list[bytes], fold_case: bool = False):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_ends = np.cumsum(sizes)
        space = np.concatenate(([True], _SPACE[self.data]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.concatenate(([0], np.searchsorted(self.starts, self.text_ends)))
        self.hashes = span_hasher(self.data, _FOLDED_VALUES if fold_case else _BYTE_VALUES)(self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> np.ndarray:
        """Hash of the `size` words from each word on; those that pass a text's end mean nothing."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        for k in range(min(size, n)):
            out[: n - k] = mix(out[: n - k] * _STEP + self.hashes[k:])
        return out

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Sorted distinct `size`-word shingles of each text; a shorter text is one shingle."""
        full, out = self.windows(size), []
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist()):
            if b - a >= size:
                out.append(np.unique(full[a : b - size + 1]))
            elif b > a:
                whole = np.uint64(b - a)
                for word in self.hashes[a:b]:
                    whole = _join(whole, word)
                out.append(np.array([whole], np.uint64))
            else:
                out.append(np.zeros(0, np.uint64))
        return out


def _join(left: np.uint64, right: np.uint64) -> np.uint64:
    return mix(np.array([left], np.uint64) * _STEP + right)[0]


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Position and UTF-8 bytes of runs of texts of about `CHUNK_BYTES`; null counts as empty."""
    start, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and size + len(data) > CHUNK_BYTES:
            yield start, run
            start, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield start, run
