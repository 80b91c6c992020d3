"""Exact similarity join on word shingles by T-occurrence search.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a bound. A similar document then occurs in at least T of the inverted
lists of a document's shingles, T being the bound's share of them. The search
(DivideSkip) merges a document's short lists, keeps what occurs in them often
enough, and looks the survivors up in the long lists by binary search.

The lists are cut into tasks without losing a link:

1. A document with a partner shares most of its shingles. Shingles are counted
   over the corpus, and documents that share too few are finished. The answer is one
   flag per shingle counted, so it grows with the texts, however many tasks count.
2. Of two similar documents, the rarest shingles overlap, whatever table of
   counts defines rareness; one of fixed size does. Documents that meet in such a
   shingle are connected, and each connected group is searched in one task; small groups are pooled, and a large one is cut into
   blocks, every two of which are searched together.

Copies of a text are searched once and count as so many links. All links are
verified, but only their numbers and the pairs that connect a group are kept, so
the result of a large group of near copies stays small. Rows without
``doc_id`` and texts without words are linked with nothing; NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .shingles import dealt, joined, shingle_sets, slices
from .tables import read_corpus, written

PERCENT = 75
GROUP = 4096
COUNTERS = 1 << 22
PACKETS = "part int, hashes binary, texts binary, sizes binary"
_PACKETS = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("texts", pa.binary()), ("sizes", pa.binary())])
SLICED = f"slice bigint, {PACKETS}, places binary"
_SLICED = pa.schema([("slice", pa.int64()), *_PACKETS, ("places", pa.binary())])


def needed(size, percent: int):
    """Shingles that a set of ``size`` shares with any set similar to it."""
    return -(-percent * size // 100)


def _packets(rows: Iterator[tuple], schema: pa.Schema = _PACKETS) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _counted(texts: DataFrame, parts: int) -> DataFrame:
    """Packets of the shingle hashes in the lower half of their range, dealt by hash, from numbered slices of the texts.

    A packet of part -1 has every text's number of shingles, in all and in that half, and
    the place in the slice of the text that each hash is from, in the order of the other packets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = (rows for batch in batches for rows in slices(batch, "text"))
        for number, rows in enumerate(cut, TaskContext.get().partitionId() << 32):
            sets, ids = list(shingle_sets(rows.column("text"))), rows.column("text_id").to_numpy()
            low = [s[: np.searchsorted(s, np.uint64(1 << 63))] for s in sets]
            sizes = np.array([(len(s), len(h)) for s, h in zip(sets, low)], np.int32).reshape(-1, 2)
            hashes = np.concatenate([*low, np.empty(0, np.uint64)])
            places = np.repeat(np.arange(len(ids), dtype=np.min_scalar_type(len(ids))), sizes[:, 1])
            part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            packed = list(dealt(part, hashes.astype(np.uint32), ids[places], places))
            whole = (number, -1, b"", ids.tobytes(), sizes.tobytes(), b"".join(row[3] for row in packed))
            yield _packets([whole, *((number, p, h, t, b"", b"") for p, h, t, _ in packed)], _SLICED)

    return texts.mapInArrow(count, SLICED)


def _answers(packets: DataFrame) -> DataFrame:
    """For every packet of hashes one row, whose ``shared`` has a byte per hash: 1 if another text has it too."""

    def answer(table: pa.Table) -> pa.Table:
        hashes, texts = joined(table["hashes"], np.uint32), joined(table["texts"], np.int64)
        order = np.lexsort((texts, hashes))
        hashes, texts = hashes[order], texts[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        ends = np.append(starts[1:], len(hashes))
        shared = np.empty(len(hashes), bool)
        shared[order] = np.repeat(texts[starts] != texts[ends - 1], ends - starts)  # copies of a text count once
        bounds = np.cumsum([0, *(len(h) // 4 for h in table["hashes"].to_pylist())]).tolist()
        flags = pa.array([shared[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        return pa.table({"slice": table["slice"], "part": table["part"], "shared": flags})

    hashes = packets.filter("part >= 0").select("slice", "part", "hashes", "texts")
    return hashes.groupBy("part").applyInArrow(answer, "slice bigint, part int, shared binary")


def _shared(packets: DataFrame) -> DataFrame:
    """``text_id``, ``size``, ``low_size`` and ``shared`` of every text: its shingles, those counted,
    and how many of these another text has too."""

    def add(whole: pa.Table, answers: pa.Table) -> pa.Table:
        ids, sizes = joined(whole["texts"], np.int64), joined(whole["sizes"], np.int32).reshape(-1, 2)
        places = joined(whole["places"], np.min_scalar_type(len(ids)))
        flags = joined(answers.sort_by("part")["shared"], np.bool_)
        shared = np.bincount(places[flags], minlength=len(ids)).astype(np.int32)
        return pa.table({"text_id": ids, "size": sizes[:, 0].copy(), "low_size": sizes[:, 1].copy(), "shared": shared})

    whole = packets.filter("part = -1").select("slice", "texts", "sizes", "places").groupBy("slice")
    added = whole.cogroup(_answers(packets).groupBy("slice"))
    return added.applyInArrow(add, "text_id bigint, size int, low_size int, shared int").distinct()


def _frequencies(sets: DataFrame, parts: int) -> np.ndarray:
    """How often hashes occur in ``sets``, in ``COUNTERS`` counters that hashes share."""
    width = -(-COUNTERS // parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = (joined(batch.column("hashes"), np.uint64) % np.uint64(COUNTERS)).astype(np.int32)
            yield _packets([(p, c, b"", b"") for p, c in dealt(counters // width, counters)])

    def count(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        counts = np.bincount(joined(table["hashes"], np.int32) - part * width, minlength=width)
        return pa.table({"part": pa.array([part], pa.int32()), "counts": [np.minimum(counts, 65_535).astype(np.uint16).tobytes()]})

    counted = np.zeros((parts, width), np.uint16)
    for row in sets.mapInArrow(deal, PACKETS).groupBy("part").applyInArrow(count, "part int, counts binary").collect():
        counted[row["part"]] = np.frombuffer(row["counts"], np.uint16)
    return counted.ravel()


def _meetings(sets: DataFrame, parts: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect any two similar sets, directly or through others.

    Sorted by size, the sets that hold a hash among their rarest ones fall
    apart where the next is too large to be similar.
    """
    frequencies = _frequencies(sets, parts)

    def rarest(hashes: np.ndarray, count: int) -> np.ndarray:
        return hashes[np.argsort(frequencies[(hashes % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")[:count]]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("text_id").to_numpy()
            hashes = [np.frombuffer(h, np.uint64) for h in batch.column("hashes").to_pylist()]
            sizes = np.array([len(h) for h in hashes], np.int64)
            first = sizes - needed(sizes, percent) + 1
            rare = np.concatenate([np.empty(0, np.uint64), *map(rarest, hashes, first.tolist())])
            part = ((rare >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            yield _packets(list(dealt(part, rare, np.repeat(ids, first), np.repeat(sizes, first))))

    def connect(table: pa.Table) -> pa.Table:
        hashes, texts, sizes = (joined(table[c], t) for c, t in (("hashes", np.uint64), ("texts", np.int64), ("sizes", np.int64)))
        order = np.lexsort((texts, sizes, hashes))
        hashes, texts, sizes = hashes[order], texts[order], sizes[order]
        apart = np.ones(len(hashes), bool)
        apart[1:] = (hashes[1:] != hashes[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
        starts = np.flatnonzero(apart)
        heads = np.repeat(np.minimum.reduceat(texts, starts), np.diff(np.append(starts, len(hashes))))
        edges = np.unique(np.stack([heads, texts], axis=1)[heads != texts], axis=0)
        return pa.table({"a": edges[:, 0].copy(), "b": edges[:, 1].copy()})

    return sets.mapInArrow(deal, PACKETS).groupBy("part").applyInArrow(connect, "a bigint, b bigint")


def similar_sets(
    sets: list[np.ndarray], weights: np.ndarray, blocks: np.ndarray | None = None, percent: int = PERCENT
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each of ``sets`` the weight of all that are similar to it, and enough similar pairs, by
    their places, to connect all that are connected. With ``blocks``, only sets of different blocks are compared."""
    sizes = np.array([len(s) for s in sets], np.int64)
    hashes, owners = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    owners, ordered = owners[order], hashes[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)
    lengths = np.diff(np.append(starts, len(ordered)))
    list_of = np.empty(len(hashes), np.int64)
    list_of[order] = np.repeat(np.arange(len(starts)), lengths)
    group, pairs, at = np.arange(len(sets)), [], 0
    links, filled = np.zeros(len(sets), np.int64), np.zeros(len(starts), np.int64)

    def merged(lists: np.ndarray) -> np.ndarray:
        """In how many of ``lists`` each set before the current one occurs."""
        parts = [owners[a : a + n] for a, n in zip(starts[lists].tolist(), filled[lists].tolist())]
        return np.bincount(np.concatenate([*parts, owners[:0]]), minlength=len(sets))

    for x, size in enumerate(sizes.tolist()):
        own = list_of[at : at + size]
        at += size
        lists = own[lengths[own] > 1]
        least = int(needed(size, percent))
        if size and len(lists) >= least:
            lists = lists[np.argsort(lengths[lists], kind="stable")]
            n_long = min(int(least / (0.01 * np.log2(lengths[lists[-1]]) + 1)), least - 1)
            short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
            found = merged(short)
            some = np.flatnonzero(found >= least - n_long)
            if blocks is not None:
                some = some[blocks[some] != blocks[x]]
            shared = found[some]
            if len(some) > 16:  # merging the long lists too beats looking up each
                shared = shared + merged(long)[some]
            elif len(some):
                for k in long.tolist():
                    holders = owners[starts[k] : starts[k] + lengths[k]]
                    place = np.searchsorted(holders, some)
                    shared += holders[np.minimum(place, len(holders) - 1)] == some
            near = some[100 * shared >= percent * (size + sizes[some] - shared)]
            links[x] += weights[near].sum()
            links[near] += weights[x]
            joins, first = np.unique(group[near], return_index=True)
            pairs += [(y, x) for g, y in zip(joins.tolist(), near[first].tolist()) if g != group[x]]
            if len(joins):
                group[np.isin(group, joins)] = group[x]
        filled[own] += 1
    return links, pairs


def _searched(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Similar pairs ``a``, ``b`` that connect each group of ``groups`` (``node``, ``component``, ``n_docs``), and
    rows with ``a`` = ``b`` whose ``links`` add up to the documents similar to that text."""
    sized = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"))
    pools = max(1, 2 * groups.count() // GROUP)
    placed = groups.join(sized, "component").select(F.col("node").alias("text_id"), "component", "n_docs", "blocks")
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    cells = placed.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pooled = F.col("blocks") == 1
    cells = cells.select(
        "text_id",
        "n_docs",
        "block",
        F.when(pooled, F.pmod(F.xxhash64("component"), F.lit(pools))).otherwise(F.col("component")).alias("cell"),
        F.when(pooled, -1).otherwise(F.least("block", "other")).alias("row"),
        F.when(pooled, -1).otherwise(F.greatest("block", "other")).alias("column"),
    )

    def search(table: pa.Table) -> pa.Table:
        ids = table["text_id"].to_numpy()
        sets = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        across = table["row"][0] != table["column"][0]  # pairs within a block are counted where it meets itself
        links, pairs = similar_sets(sets, table["n_docs"].to_numpy(), table["block"].to_numpy() if across else None, percent)
        places, some = np.array(pairs, np.int64).reshape(-1, 2), np.flatnonzero(links)
        a, b = (np.concatenate([ids[places[:, k]], ids[some]]) for k in (0, 1))
        return pa.table({"a": a, "b": b, "links": np.concatenate([np.zeros(len(places), np.int64), links[some]])})

    return cells.join(sets, "text_id").groupBy("cell", "row", "column").applyInArrow(search, "a bigint, b bigint, links bigint")


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``docs``.

    ``n_links`` is the number of other rows with a ``doc_id`` that are similar, copies included.
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts are
    told apart by a 64-bit hash.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"), "text")
    packets = written(_counted(texts.select("text_id", "text"), parts), "shingle-counts")
    firsts = texts.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.count("doc_id").alias("n_docs"))
    sizes = written(_shared(packets).join(firsts, "text_id"), "shingle-sizes")

    unshared = F.col("low_size") - F.col("shared")
    hopeful = sizes.filter("size > 0").filter(unshared <= F.col("size") - F.ceil(percent * F.col("size") / 100))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                hashes = pa.array([s.tobytes() for s in shingle_sets(rows.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("text_id"), hashes], ["text_id", "hashes"])

    chosen = texts.join(hopeful.select("text_id", "doc_id"), ["doc_id", "text_id"]).select("text_id", "text")
    sets = chosen.mapInArrow(hashed, "text_id bigint, hashes binary").dropDuplicates(["text_id"])
    sets = written(sets, "shingle-sets")
    weights = sizes.select(F.col("text_id").alias("node"), "n_docs")
    groups = written(components(_meetings(sets, parts, percent)).join(weights, "node"), "groups")
    searched = written(_searched(sets, groups, percent), "links")
    linked = components(searched.select("a", "b")).withColumnRenamed("node", "text_id")
    links = searched.filter("a = b").groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))

    smallest = linked.join(sizes, "text_id").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("text_id", "component_id")
    known = sizes.join(linked, "text_id", "left").join(links, "text_id", "left").select(
        "text_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"),
    )
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return texts.select("doc_id", "text_id").join(known, "text_id").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, 0).otherwise(F.col("n_links")).alias("n_links"),
    )


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles, links and class of near duplicates of every document, at a similarity of 0.75 or more."""
    return similar_documents(read_corpus(spark, data_dir, "documents"))
