"""Signatures and comparison of lines, vectorised over Arrow columns (runs inside Spark tasks).

Shingles are known by 64-bit hashes of their bytes. The functions take a column of texts without nulls
and work on it in runs of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from frostline.llm.words import mix, span_hasher

SHINGLE_CHARS = 5
#: Eight bands of two coordinates: lines of similarity 0.8, whose signatures agree on about 0.72 of
#: all coordinates, share a band in 997 of 1,000 cases.
BANDS, ROWS = 8, 2
#: 64-bit words of a line's outline, a power of two.
OUTLINE_WORDS = 8
#: Lines from LONG bytes on are signed by the runs of characters between their spaces. Those under SHORT, and
#: those with few different runs for their length (in scripts that run words together, say), are signed by
#: every five characters, as the exact comparison takes them. Similar lines differ by a fifth in
#: length at most, so they always have one kind of signature in common.
SHORT, LONG = 40, 32
BYTES_PER_RUN = 16
COMMON_BYTES = 7
#: Bytes of text handled at a time, so that working arrays stay in a core's cache.
CHUNK_BYTES = 1 << 17
#: Lines handled at a time at most, as each takes room for its outline.
CHUNK_LINES = 4096

_STEP = np.uint64(0xD6E8FEB86659FD93)
#: A hash XORed with a constant gets another rank, so each constant gives one coordinate of a signature.
_SALTS = np.array([(k * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64) for k in range(BANDS * ROWS)], np.uint64)


def _chunks(*columns: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows with about CHUNK_BYTES of text in all columns."""
    size = sum(np.diff(_Lines(c).bounds) for c in columns)
    total, begin = np.cumsum(size), 0
    while begin < len(size):
        before = total[begin - 1] if begin else 0
        end = int(np.searchsorted(total, before + CHUNK_BYTES, "right"))
        end = min(max(end, begin + 1), begin + CHUNK_LINES)
        yield begin, end
        begin = end


class _Lines:
    """The bytes of a column's texts in one array, and where each text begins and ends."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and length of every run of bytes between spaces, and the line it is in."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        word = self.data != 32
        after_gap = np.concatenate(([True], ~word[:-1]))
        before_gap = np.concatenate((~word[1:], [True]))
        starts = np.flatnonzero(word & (after_gap | edge[:-1]))
        ends = np.flatnonzero(word & (before_gap | edge[1:])) + 1
        return span_hasher(self.data)(starts, ends), ends - starts, np.searchsorted(self.bounds, starts, "right") - 1

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every SHINGLE_CHARS characters in a row, and the line they are in."""
        chars = np.flatnonzero((self.data & 0xC0) != 0x80)
        first = np.searchsorted(chars, self.bounds)
        line = np.repeat(np.arange(len(first) - 1), np.diff(first))
        at = np.arange(len(chars))
        at = at[at + SHINGLE_CHARS <= first[1:][line]]
        ends = np.append(chars, len(self.data))[at + SHINGLE_CHARS]
        return span_hasher(self.data)(chars[at], ends), line[at]


def _distinct(hashes: np.ndarray, line: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of each of `n` lines, their last few bits cleared, and their lines."""
    bits = np.uint64(max(1, n.bit_length()))
    rest = np.uint64(64) - bits
    both = np.sort((line.astype(np.uint64) << rest) | (hashes >> bits))
    both = both[np.concatenate(([True], both[1:] != both[:-1]))] if len(both) else both
    return both << bits, (both >> rest).astype(np.int64)


def _bands(hashes: np.ndarray, line: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines that have hashes, and the bands of their MinHash signatures, one row for each."""
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros((0, BANDS), np.uint64)
    begins = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
    least = [np.minimum.reduceat(hashes ^ salt, begins) for salt in _SALTS]
    bands = []
    for b in range(BANDS):
        band = np.full(len(begins), 2 * b + kind, np.uint64)
        for values in least[b * ROWS : (b + 1) * ROWS]:
            band = mix(band * _STEP + values)
        bands.append(band)
    return line[begins], np.stack(bands, axis=1)


def _sign(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Position and bands of each signature; a line has one or two, or none if it is too short."""
    lines = _Lines(column)
    length = np.diff(lines.bounds)
    hashes, size, line = lines.runs()
    _, owners = _distinct(hashes, line, len(length))
    few = np.bincount(owners, minlength=len(length)) * BYTES_PER_RUN < length
    # Short runs are mostly common words, which unlike lines share; they count together with the next run.
    following = np.where(np.append(line[1:], -1) == line, np.append(hashes[1:], np.uint64(0)), np.uint64(0))
    hashes = np.where(size < COMMON_BYTES, mix(hashes * _STEP + following), hashes)
    long = (length >= LONG)[line]
    coarse = _bands(hashes[long], line[long], 0)
    small = np.flatnonzero((length < SHORT) | few)
    at, bands = _bands(*_Lines(column.take(pa.array(small))).shingles(), 1)
    return np.concatenate((coarse[0], small[at])), np.concatenate((coarse[1], bands))


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line_key, line) -> (line_key, holders, band): a row for each band of each different line of a batch, with
    the number of times that the batch holds the line."""
    for batch in batches:
        keys, first, holders = np.unique(batch.column("line_key").to_numpy(), return_index=True, return_counts=True)
        column = batch.column("line").take(pa.array(first))
        for begin, end in _chunks(column):
            at, bands = _sign(column.slice(begin, end - begin))
            at = np.repeat(at + begin, BANDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at]), pa.array(holders[at]), pa.array(bands.ravel().view(np.int64))], ["line_key", "holders", "band"]
            )


def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line_key, line) -> the same with `size`, the number of different shingles, and `bits0` and so on: the
    parities of how many of them fall on each of 64 * OUTLINE_WORDS bits."""
    width = 64 * OUTLINE_WORDS
    for batch in batches:
        for begin, end in _chunks(batch.column("line")):
            part, n = batch.slice(begin, end - begin), end - begin
            hashes, line = _distinct(*_Lines(part.column("line")).shingles(), n)
            bit = line * width + (hashes >> np.uint64(64 - width.bit_length() + 1)).astype(np.int64)
            odd = (np.bincount(bit, minlength=n * width) & 1).astype(np.uint8)
            words = np.packbits(odd).view(np.int64).reshape(n, OUTLINE_WORDS)
            size = np.bincount(line, minlength=n).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("line_key"), part.column("line"), pa.array(size), *(pa.array(words[:, w].copy()) for w in range(OUTLINE_WORDS))],
                ["line_key", "line", "size", *(f"bits{w}" for w in range(OUTLINE_WORDS))],
            )


def similar_pairs(similarity: float):
    """Task function (a, b, line_a, line_b) -> (a, b) of the pairs whose shingle sets are that similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in _chunks(batch.column("line_a"), batch.column("line_b")):
                part, n = batch.slice(begin, end - begin), end - begin
                sides = [_distinct(*_Lines(part.column(c)).shingles(), n) for c in ("line_a", "line_b")]
                hashes, line = (np.concatenate(both) for both in zip(*sides))
                total = np.bincount(line, minlength=n)
                _, either = _distinct(hashes, line, n)
                union = np.bincount(either, minlength=n)
                found = (total > 0) & (total - union >= similarity * union - 1e-6)
                yield part.select(["a", "b"]).filter(pa.array(found))

    return run
