"""Hashes of word shingles, and dealing numbers to tasks in packed arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
PIECE = 1 << 18  # bytes hashed at once, unless a word is longer
BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int, base: np.uint64 = BASE) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last one ends. NULL is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of the texts in ``data``, and where it begins. Bytes are taken in pieces that end between words."""
    word = ~_BLANK[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes, first = np.empty(len(begins), np.uint64), 0
    while first < len(begins):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + PIECE, side="right")))
        start, stop = begins[first], ends[last - 1]
        total = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(_BYTES[data[start:stop]] * powers(stop - start), out=total[1:])
        unshift = powers(stop - start + 1, np.uint64(pow(int(BASE), -1, 2**64)))
        own = slice(first, last)
        hashes[own] = mixed((total[ends[own] - start] - total[begins[own] - start]) * unshift[begins[own] - start])
        first = last
    return hashes, begins


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct five-word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    data, bounds = text_bytes(texts)
    words, begins = _words(data, bounds)
    rows = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rows = rows * BASE + words[k : k + len(rows)]
    rows = mixed(rows)
    first = np.searchsorted(begins, bounds)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(rows[a : b - WORDS + 1])
        elif b > a:
            yield mixed(np.array([(words[a:b] * powers(b - a)).sum(dtype=np.uint64) + np.uint64(b - a)]))
        else:
            yield np.empty(0, np.uint64)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have ``most`` bytes together, or a single longer one."""
    lengths = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    part = (np.cumsum(lengths) // most).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns' values by part, each column's as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    columns = [column[order] for column in columns]
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
        yield int(part[a]), *(column[a:b].tobytes() for column in columns)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all rows of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
