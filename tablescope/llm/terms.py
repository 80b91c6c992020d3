"""Terms of texts as 64-bit hashes: lower-case words and the beginnings of words.

A word is a run of letters and digits. Its beginnings count as terms of their
own, so that inflected forms of a word have a term in common. Long texts are
taken in pieces, which bounds memory by ``PIECE``, not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .shingles import BASE, mixed, powers, text_bytes

BEGINNINGS = (4, 5, 6, 7, 8, 10)  # in bytes
PIECE = 1 << 20
_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _word_terms(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of the words in ``data``, and where each word begins. No word goes across ``cuts``."""
    letter = _LETTER[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    begins[cuts], ends[cuts - 1] = letter[cuts], letter[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data)), out=total[1:])
    back = powers(len(data) + 1, np.uint64(pow(int(BASE), -1, 2**64)))[begins]
    terms, places = [mixed((total[ends] - total[begins]) * back)], [begins]
    for length in BEGINNINGS:
        long = np.flatnonzero(ends - begins >= length)
        start = begins[long]
        terms.append(mixed((total[start + length] - total[start]) * back[long] + np.uint64(length)))
        places.append(start)
    return np.concatenate(terms), np.concatenate(places)


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole texts with up to ``PIECE`` bytes. A longer text is cut between words, if there are any."""
    at = 0
    while at < len(data):
        end = int(bounds[np.searchsorted(bounds, at + PIECE, side="right") - 1])
        if end <= at:
            gaps = np.flatnonzero(~_LETTER[data[at : at + PIECE]])
            end = at + (int(gaps[-1]) + 1 if len(gaps) else PIECE)
        yield at, end
        at = end


def _counted(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))[: len(rows)])
    return rows[starts], terms[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def text_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term hash and count of every distinct term of each text, by text and term.

    With ``known``, sorted term hashes, only those, given by their places in it. NULL is empty.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    found = [_counted(np.empty(0, np.int64), np.empty(0, np.uint64 if known is None else np.int64), np.empty(0, np.int64))]
    for a, b in _pieces(data, bounds):
        terms, places = _word_terms(data[a:b], np.unique(bounds[(bounds > a) & (bounds < b)]) - a)
        if known is not None:
            rank = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
            some = np.flatnonzero(known[rank] == terms) if len(known) else np.empty(0, np.int64)
            terms, places = rank[some], places[some]
        rows = np.searchsorted(bounds, places + a, side="right") - 1
        found.append(_counted(rows, terms, np.ones(len(terms), np.int64)))
    return _counted(*map(np.concatenate, zip(*found)))
