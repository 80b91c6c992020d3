"""Packing documents into training windows of a fixed number of tokens.

Documents arrive one after the other. Whole windows are cut off a long one; the
rest goes to the partly filled window whose choice makes the sum of squared
level counts smallest, where a level is a number of tokens and its count the
number of open windows filled so far. Keeping the levels even keeps a matching
gap at hand for whatever length comes next. An array of counts by level is all
the rule reads. Windows still open when a task ends are emptied and filled
again in one run, cutting at their borders, so that a task leaves one window
that is not full.

Every task packs its own partition. NULL text counts as empty: such a document
is its end token alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus
from .words import CONTRACTIONS, SPACE, byte_letters, encoded_rows, load_tokenizer, special_tokens, split_words

WORD = (
    rf"{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
ROWS = 500
CACHED_WORDS = 100_000  # encoding a word again costs little here


class LevelPacker:
    """Online sum-of-squares packing of items into windows of ``size`` tokens.

    An item is any tuple that ends with its length and token bytes; full
    windows come back as lists of items.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size)]

    def place(self, length: int, item) -> list | None:
        """Add an item shorter than a window; the window, if this fills it."""
        reached = self.counts[length:].copy()
        reached[-1] = -1  # a full window no longer counts
        change = reached - self.counts[: self.size + 1 - length]
        change[0] = reached[0]  # a new window leaves no level
        usable = self.counts[: self.size + 1 - length] > 0
        usable[0] = True
        level = int(np.where(usable, change, np.iinfo(np.int64).max).argmin())
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append(item)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def rest(self) -> Iterator:
        """The items of all open windows."""
        for windows in self.open:
            for window in windows:
                yield from window


def _merge_ranks(tokenizer: dict, specials: dict[str, int]) -> dict[bytes, int]:
    """The tokens' bytes and ids: all that tasks need of a byte-level vocabulary numbered in merge order."""
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    vocabulary = tokenizer["model"]["vocab"].items()
    return {bytes(map(value.__getitem__, text)): token for text, token in vocabulary if text not in specials}


def _word_encoder(ranks: dict[bytes, int], specials: dict[str, int]):
    """Function from a word to its ids as bytes."""
    encoding = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(word: str) -> bytes:
        tokens = [specials[word]] if word in specials else encoding.encode_ordinary(word)
        return np.array(tokens, "<u4").tobytes()

    return encode


def pack(docs: DataFrame, tokenizer: dict, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of the token sequences of ``docs``, each with its place in a window of ``size`` tokens.

    ``ids`` holds a piece's tokens as little-endian unsigned 32-bit numbers,
    ``start`` the tokens of its document before it, ``offset`` those of its window.
    """
    specials = special_tokens(tokenizer)
    ranks = _merge_ranks(tokenizer, specials)
    words = split_words(F.coalesce("text", F.lit("")), WORD, specials)
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, cache, packer = _word_encoder(ranks, specials), {}, LevelPacker(size)
        schema = pa.schema(
            [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in map(str.split, PIECES.split(", "))]
        )
        sequence, rows = TaskContext.get().partitionId() << 40, []

        def close(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                encoded = encoded_rows(part.column("words"), encode, cache, CACHED_WORDS)
                for doc_id, row in zip(part.column("doc_id").to_pylist(), encoded):
                    ids = b"".join(row) + end
                    total = len(ids) // 4
                    whole = total - total % size
                    for start in range(0, whole, size):
                        close([(doc_id, start, ids[4 * start : 4 * (start + size)], total)])
                    if whole < total:
                        full = packer.place(total - whole, (doc_id, whole, ids[4 * whole :], total))
                        if full:
                            close(full)
                yield flush()

        window, space = [], size
        for doc_id, start, ids, total in packer.rest():
            while ids:
                head, ids = ids[: 4 * space], ids[4 * space :]
                window.append((doc_id, start, head, total))
                start, space = start + len(head) // 4, space - len(head) // 4
                if not space:
                    close(window)
                    window, space = [], size
        if window:
            close(window)
        yield flush()

    return docs.select("doc_id", words.alias("words")).mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document in windows of 1024 tokens, its tokens given by their CRC-32.

    ``tokenizer_path`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    return with_checksums(pack(read_corpus(spark, data_dir, "documents"), default_tokenizer(tokenizer_path)))


def default_tokenizer(path: str | None = None) -> dict:
    return load_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
