"""Removing passages that repeat across documents, by bucket-pointer refinement.

A byte goes when a string of 50 bytes that covers it also starts in a document
with a smaller ``doc_id``. Sorting every suffix of a corpus to find such
strings would move it many times over, so only parts of it are sorted:

1. Every 50-byte string is represented by anchors, the 16-byte grams in it with
   the smallest hash. Equal strings have equal anchors. Anchors are dealt to
   tasks by their gram, with a hash of all bytes that strings through them reach.
2. An anchor whose whole surroundings occur in a smaller document is settled.
   That is the inside of any long repeat. Of the others, one text for each
   different surrounding is left to compare, where repeats begin and end.
3. These surroundings are sorted. Buckets of equal 8-byte grams are refined by
   the bucket numbers found at later offsets, first 8, then 16 and 18 bytes on;
   each round uses the refined numbers of the last. After three rounds a
   bucket holds equal strings of 50 bytes, and its smallest document keeps them.

Within a slice of the input, equal surroundings are settled before they are
dealt, so that a passage in a large share of all documents stays small.

NULL text is empty. A row without ``doc_id`` comes after all others. Rows that
share a ``doc_id`` do not remove each other's passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .shingles import BASE, dealt, joined, mixed, powers, slices, text_bytes
from .tables import read_corpus, written

LENGTH, GRAM = 50, 16
PIECE = 1 << 18  # bytes searched for anchors at once
RUN = 1 << 13  # surroundings sorted at once, unless more share one gram
PART = 8 << 20  # bytes of text for each part that a task holds at a time
REACH = LENGTH - GRAM  # bytes before an anchor's gram, and after it, that strings through it reach
BEFORE, AFTER = REACH, LENGTH
PLACES = "part int, kind int, rows binary, docs binary, places binary, extra binary"
_PLACES = pa.schema(
    [("part", pa.int32()), ("kind", pa.int32()), *((c, pa.binary()) for c in ("rows", "docs", "places", "extra"))]
)
SETTLED, OPEN, STRING = 0, 1, 2  # a settled anchor, one to compare, and a repeated string's start


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_PLACES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PLACES)], schema=_PLACES)


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of each ``width`` neighbours, from each place on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x, have = best(x[: len(x) - step], x[step:]), have + step
    return x


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, text number, gram hash and surroundings' hash of every anchor of the texts in ``data``.

    The bytes are taken in pieces, each with as many more on both sides as can decide on its anchors.
    """
    found = [_piece_anchors(data[:0], bounds[:1])]
    for at in range(0, len(data), PIECE):
        begin, end = max(0, at - 2 * LENGTH), min(len(data), at + PIECE + 2 * LENGTH)
        inner = bounds[(bounds > begin) & (bounds < end)]
        places, _, grams, around = _piece_anchors(data[begin:end], np.concatenate([[begin], inner, [end]]) - begin)
        own = (places >= at - begin) & (places < at - begin + PIECE)
        places = places[own] + begin
        found.append((places, np.searchsorted(bounds, places, side="right") - 1, grams[own], around[own]))
    return tuple(map(np.concatenate, zip(*found)))


def _piece_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    shift, unshift = powers(len(data)), powers(len(data) + 1, np.uint64(pow(int(BASE), -1, 2**64)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_PLAIN[data] * shift, out=total[1:])
    grams = mixed((total[GRAM:] - total[:-GRAM]) * unshift[: len(data) - GRAM + 1])
    least = _sliding(grams, REACH + 1, np.minimum)
    for end in bounds[1:-1].tolist():  # strings do not cross texts
        least[max(0, end - LENGTH + 1) : end] = 0
    padded = np.zeros(len(least) + 2 * REACH, np.uint64)
    padded[REACH : REACH + len(least)] = least
    places = np.flatnonzero(grams == _sliding(padded, REACH + 1, np.maximum))
    text = np.searchsorted(bounds, places, side="right") - 1
    begin, end = np.maximum(places - BEFORE, bounds[text]), np.minimum(places + AFTER, bounds[text + 1])
    around = (total[end] - total[begin]) * unshift[begin]
    clipped = ((places - begin) * 64 + (end - places)).astype(np.uint64)
    return places, text, mixed(grams[places]), mixed(around + mixed(clipped))


_PLAIN = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def _text_anchors(texts: DataFrame, parts: int) -> DataFrame:
    """Anchors dealt by gram, one for equal surroundings in a slice.

    The others are settled by it. They are dealt by row, to parts below 0 (``~part``), apart from those to compare.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, bounds = text_bytes(rows.column("text"))
                places, text, gram, around = anchors(data, bounds)
                docs, row = rows.column("doc").to_numpy()[text], rows.column("row").to_numpy()[text]
                order = np.lexsort((docs, around))
                same = np.zeros(len(order), bool)
                same[1:] = around[order[1:]] == around[order[:-1]]
                first = docs[order][np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                settled = np.zeros(len(order), bool)
                settled[order] = docs[order] > first
                places = (places - bounds[text]).astype(np.int32)
                found = dealt(~_row_part(row[settled], parts), row[settled], docs[settled], places[settled])
                yield _batch([(p, SETTLED, r, d, x, b"") for p, r, d, x in found])
                keep = ~settled
                keys = np.stack([gram[keep], around[keep]], axis=1)
                part = (gram[keep] % np.uint64(parts)).astype(np.int32)
                found = dealt(part, row[keep], docs[keep], places[keep], keys)
                yield _batch([(p, OPEN, r, d, x, k) for p, r, d, x, k in found])

    return texts.mapInArrow(find, PLACES)


def _row_part(row: np.ndarray, parts: int) -> np.ndarray:
    return (row % parts).astype(np.int32)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return joined(table["rows"], np.int64), joined(table["docs"], np.int64), joined(table["places"], np.int32)


def _compare_surroundings(found: DataFrame, parts: int) -> DataFrame:
    """Anchors settled by a smaller document with equal surroundings, and those left to compare.

    Anchors that a slice has settled are passed on: another scan may cut other slices and settle others.
    """

    def settle(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table.set_column(0, "part", pc.bit_wise_not(table["part"]))
        rows, docs, places = _unpacked(table)
        gram, around = joined(table["extra"], np.uint64).reshape(-1, 2).T
        order = np.lexsort((docs, around, gram))
        rows, docs, places, gram, around = (x[order] for x in (rows, docs, places, gram, around))
        fresh = np.ones(len(gram), bool)
        fresh[1:] = (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])
        first = docs[np.maximum.accumulate(np.where(fresh, np.arange(len(gram)), 0))]
        settled = docs > first
        starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        lengths = np.diff(np.append(starts, len(gram)))
        differ = np.minimum.reduceat(first, starts) != np.maximum.reduceat(first, starts)
        left = ~settled & np.repeat(differ, lengths)
        out = []
        for kind, some in ((SETTLED, settled), (OPEN, left)):
            some = np.flatnonzero(some)
            packets = dealt(_row_part(rows[some], parts), rows[some], docs[some], places[some])
            out += [(p, kind, r, d, x, b"") for p, r, d, x in packets]
        return pa.Table.from_batches([_batch(out)])

    return found.groupBy("part").applyInArrow(settle, PLACES)


def _located(texts: pa.Table, marks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts, and for each mark of their rows its text number, place in the bytes and own number."""
    data, bounds = text_bytes(texts["text"].combine_chunks())
    rows, places = joined(marks["rows"], np.int64), joined(marks["places"], np.int32)
    order = np.argsort(rows, kind="stable")
    rows, places = rows[order], places[order]
    own = texts["row"].to_numpy()
    begin, end = np.searchsorted(rows, own), np.searchsorted(rows, own, side="right")
    text = np.repeat(np.arange(len(own)), end - begin)
    index = np.arange(len(text)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + np.repeat(begin, end - begin)
    return data, bounds, text, bounds[text] + places[index], order[index]


def _surroundings(texts: DataFrame, marks: DataFrame, parts: int) -> DataFrame:
    """The bytes around every anchor left to compare, dealt by the anchor's gram."""

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        if not texts.num_rows or not marks.num_rows:
            return _PLACES.empty_table()
        data, bounds, text, at, _ = _located(texts, marks)
        out = []
        for some in np.array_split(np.arange(len(at)), len(at) // RUN + 1):
            index = at[some, None] + np.arange(-BEFORE, AFTER)
            inside = (index >= bounds[text[some], None]) & (index < bounds[text[some] + 1, None])
            around = np.where(inside, data[np.clip(index, 0, len(data) - 1)], 0).astype(np.uint8)
            halves = np.ascontiguousarray(around[:, BEFORE : BEFORE + GRAM]).view(np.uint64)
            part = (mixed(halves[:, 0] ^ mixed(halves[:, 1])) % np.uint64(parts)).astype(np.int32)
            valid = np.stack([inside[:, :BEFORE].sum(axis=1), inside[:, BEFORE:].sum(axis=1)], axis=1).astype(np.uint8)
            rows, docs = texts["row"].to_numpy()[text[some]], texts["doc"].to_numpy()[text[some]]
            places = (at[some] - bounds[text[some]]).astype(np.int32)
            packets = dealt(part, rows, docs, places, np.hstack([valid, around]))
            out += [(p, OPEN, r, d, x, e) for p, r, d, x, e in packets]
        return pa.Table.from_batches([_batch(out)])

    return texts.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(cut, PLACES)


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Equal keys as equal numbers."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def string_buckets(around: np.ndarray) -> list[np.ndarray]:
    """For every place in the rows of ``around``, bucket numbers of the 50-byte strings there, equal for equal strings.

    Buckets of 8-byte grams are refined by the bucket at a later offset: two
    numbers of the last round make one of the next.
    """
    buckets = [_numbered(np.ascontiguousarray(around[:, at : at + 8]).view(np.uint64)[:, 0]) for at in range(around.shape[1] - 7)]
    for offset in (8, 16, LENGTH - 32):
        buckets = [_numbered(a.astype(np.int64) << 32 | b) for a, b in zip(buckets, buckets[offset:])]
    return buckets


def _same_gram_runs(around: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of ``around`` in runs of ``RUN`` or more that hold all rows of their grams. Equal strings have equal grams."""
    first, second = np.ascontiguousarray(around[:, BEFORE : BEFORE + GRAM]).view(np.uint64).T
    order = np.lexsort((second, first))
    new = np.flatnonzero((np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)) + 1
    at = 0
    while at < len(order):
        later = np.searchsorted(new, at + RUN)
        end = int(new[later]) if later < len(new) else len(order)
        yield order[at:end]
        at = end


def _repeated_strings(surroundings: DataFrame, parts: int) -> DataFrame:
    """Where strings begin that also occur in a smaller document: the first place of each run, and the run's length."""

    def repeated(around: np.ndarray, room: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        again = np.zeros((len(around), REACH + 3), bool)  # one more on each side, where runs end
        for start, buckets in enumerate(string_buckets(around)):
            valid = np.flatnonzero((start >= BEFORE - room[:, 0]) & (start + LENGTH <= BEFORE + room[:, 1]))
            smallest = np.full(len(around), np.iinfo(np.int64).max)
            np.minimum.at(smallest, buckets[valid], docs[valid])
            again[valid, start + 1] = smallest[buckets[valid]] < docs[valid]
        anchor, start = np.nonzero(again[:, 1:] & ~again[:, :-1])
        return anchor, start, np.nonzero(again[:, :-1] & ~again[:, 1:])[1] - start

    def refine(table: pa.Table) -> pa.Table:
        rows, docs, places = _unpacked(table)
        extra = joined(table["extra"], np.uint8).reshape(len(rows), -1)
        found = []
        for run in _same_gram_runs(extra[:, 2:]):
            anchor, start, count = repeated(extra[run, 2:], extra[run, :2].astype(np.int64), docs[run])
            anchor = run[anchor]
            begin = (places[anchor] - BEFORE + start).astype(np.int32)
            packets = dealt(_row_part(rows[anchor], parts), rows[anchor], docs[anchor], begin, count.astype(np.int32))
            found += [(p, STRING, r, d, x, n) for p, r, d, x, n in packets]
        return pa.Table.from_batches([_batch(found)])

    return surroundings.groupBy("part").applyInArrow(refine, PLACES)


RESULT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string"


def _kept(texts: pa.Table, marks: pa.Table) -> pa.Table:
    """The documents of one task with their marked bytes cut out."""
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
    names = [column.split()[0] for column in RESULT.split(", ")]
    depth = None
    for kind, before, after in ((SETTLED, BEFORE, AFTER), (STRING, 0, LENGTH - 1)):
        some = marks.filter(pc.equal(marks["kind"], kind))
        data, bounds, text, at, own = _located(texts, some)
        depth = np.zeros(len(data) + 1, np.int32) if depth is None else depth
        more = joined(some["extra"], np.int32)[own] if kind == STRING else 0
        np.add.at(depth, np.maximum(at - before, bounds[text]), 1)
        np.add.at(depth, np.minimum(at + after + more, bounds[text + 1]), -1)
    gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
    rows = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        cut = gone[a:b]
        kept = data[a:b][~cut].tobytes()
        spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + bool(b > a and cut[0])
        rows.append((b - a, int(cut.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    columns = list(zip(*rows)) or [()] * len(kinds)
    results = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
    return pa.table([texts["document"], *results], ["document", *names])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text``.

    The digest is that of the bytes left; ``kept_text`` leaves out a character
    of which only a part is left. Columns of ``docs`` with these names are
    replaced. ``docs`` must give the same rows in the same order whenever it is
    read, as a table does.
    """
    docs = docs.drop(*(column.split()[0] for column in RESULT.split(", ")))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART
    text, last = F.coalesce("text", F.lit("")), F.lit(2**63 - 1)
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
        F.coalesce("doc_id", last).alias("doc"),
        F.xxhash64("doc_id", text).alias("row"),
        text.alias("text"),
    )
    by_row = keyed.withColumn("part", F.pmod("row", F.lit(parts)).cast("int"))
    texts = keyed.drop("document")

    compared = written(_compare_surroundings(_text_anchors(texts, parts), parts), "anchors")
    left = compared.filter(F.col("kind") == OPEN)
    strings = written(_repeated_strings(_surroundings(by_row.drop("document"), left, parts), parts), "strings")
    marks = compared.filter(F.col("kind") == SETTLED).union(strings)
    schema = StructType([by_row.schema["document"], *StructType.fromDDL(RESULT)])
    kept = by_row.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(_kept, schema)
    return kept.select("document.*", *(column.split()[0] for column in RESULT.split(", ")))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that smaller documents hold."""
    return remove_repeats(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "kept_text")
