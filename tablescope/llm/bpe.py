"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a vocabulary are compiled, one after the other, into a
deterministic automaton whose arcs are labelled with tokens and whose paths are
exactly the token sequences that byte-pair encoding produces. At first one
state loops on every single letter. Merging ``a`` and ``b`` into ``c`` puts a
gadget in: after ``a`` the arc ``b`` closes, and ``c`` leads from wherever ``a``
did to wherever ``b`` led. So the state behind a token starts as a copy of the
state behind its right part, and an arc exists where the one of its left part
did. The automaton stores these copies as references with the merge's rank as a
time, which keeps it as small as the merge list.

A word then has one path through the automaton. It is found by transition tables:
one leads from letter to letter to the longest token that begins at a place, the
other tells whether the state reached so far has an arc for it. If not, the next
shorter token is tried, and a state without any way on is left for good. The
second table is filled with the arcs that words ask for, as all of them would be
the square of the vocabulary. Tasks get the automaton as a broadcast of fixed
size and keep it, with the words they have met, from one task to the next.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus
from .words import CONTRACTIONS, SPACE, byte_letters, encoded_rows, load_tokenizer, special_tokens, split_words

WORD = rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"
# Texts whose words change when their characters are composed or lower-cased one by one.
IRREGULAR = r"[\p{M}İΣ]"
END = "</w>"
LAST = "\n"  # stands for a word's end; no byte's letter
ARCS = 1 << 20
ROWS = 500


class MergeAutomaton:
    """Token automaton of a vocabulary with word ends."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.labels = {token: text for text, token in vocabulary.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.closed: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, vocabulary[left], vocabulary[right], vocabulary[left + right])
        # From each letter to the next; the token spelled so far stands under the empty text.
        self.letters: dict = {}
        self.size: dict[int, int] = {}
        for text, token in vocabulary.items():
            at = self.letters
            spelled = text.removesuffix(END) + LAST if text.endswith(END) else text
            for letter in spelled:
                at = at.setdefault(letter, {})
            at[""] = token
            self.size[token] = len(spelled)
        self.shorter = {token: self._shorter(text) for text, token in vocabulary.items()}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[bytes, bytes]] = {}  # what the words met so far encode to

    def _shorter(self, text: str) -> int | None:
        """The longest token that ``text`` begins with, itself left out."""
        at, found = self.letters, None
        for letter in text.removesuffix(END) if text.endswith(END) else text[:-1]:
            at = at[letter]
            found = at.get("", found)
        return found

    def _add_gadget(self, rank: int, left: int, right: int, merged: int) -> None:
        self.closed[left, right] = rank
        self.parts[merged] = left, right
        self.rank[merged] = rank

    def _has_arc(self, behind: int, token: int) -> bool:
        """Whether the state behind one token has an arc for the next."""
        before = len(self.closed)
        while True:
            if self.closed.get((behind, token), before) < before:
                return False
            made, needed = self.rank.get(behind, -1), self.rank.get(token, -1)
            if made == needed == -1:
                return True
            if made == needed:
                behind, token, before = self.parts[behind][1], self.parts[token][0], made
            elif needed > made:  # the arc followed that of the left part, after this merge closed its own
                token, before = self.parts[token][0], needed + 1
            else:
                behind, before = self.parts[behind][1], made

    def encode(self, letters: str) -> list[int]:
        """Tokens along the path that spells ``letters`` and ends a word."""
        word = letters + LAST
        arcs, path, at = self.arcs, [], 0
        dead = {len(letters)}  # places from which no path ends the word
        token = self._longest(word, 0)
        while at < len(word):
            while token is not None:
                if at + self.size[token] not in dead:
                    if not path:
                        break
                    step = path[-1], token
                    open_ = arcs.get(step)
                    if open_ is None:
                        if len(arcs) >= ARCS:
                            arcs.clear()
                        open_ = arcs[step] = self._has_arc(*step)
                    if open_:
                        break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = path.pop()
                at -= self.size[token]
                token = self.shorter[token]
            else:
                path.append(token)
                at += self.size[token]
                token = self._longest(word, at)
        return path

    def _longest(self, word: str, begin: int) -> int | None:
        at, found = self.letters, None
        for place in range(begin, len(word)):
            at = at.get(word[place])
            if at is None:
                break
            found = at.get("", found)
        return found

    def decode(self, tokens: list[int]) -> str:
        """The labels of the arcs taken, separated by blanks."""
        return " ".join(self.labels[token] for token in tokens)


def _irregular_words(text: str, specials: dict[str, int]) -> list[str]:
    """Words of a text that must be composed and lower-cased before it is split."""
    words = []
    for part in regex.split(f"({'|'.join(map(regex.escape, specials))})", text):
        if part in specials:
            words.append(part)
        else:
            lowered = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            words += regex.findall(WORD, lowered)
    return words


def encode_texts(docs: DataFrame, tokenizer: dict) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded`` (blank-separated
    labels) of each row of ``docs``. NULL text counts as empty and has no tokens."""
    specials = special_tokens(tokenizer)
    text = F.coalesce("text", F.lit(""))
    odd = text.rlike(IRREGULAR)
    rows = docs.select(
        "doc_id",
        F.when(~odd, split_words(text, WORD, specials, F.lower)).alias("words"),
        F.when(odd, text).alias("irregular"),
    )

    model = tokenizer["model"]
    shared = docs.sparkSession.sparkContext.broadcast(MergeAutomaton(model["vocab"] | specials, model["merges"]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, letters = shared.value, byte_letters()

        def encoded(word: str) -> tuple[bytes, bytes]:
            if word in specials:
                tokens = [specials[word]]
            else:
                word = word if word.isascii() else unicodedata.normalize("NFC", word)
                tokens = automaton.encode("".join(map(letters.__getitem__, word.encode())))
            return b"".join(token.to_bytes(4, "little") for token in tokens), automaton.decode(tokens).encode()

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                words = part.column("words")
                if part.column("irregular").null_count < part.num_rows:
                    pairs = zip(words.to_pylist(), part.column("irregular").to_pylist())
                    mended = [row if text is None else _irregular_words(text, specials) for row, text in pairs]
                    words = pa.array(mended, pa.list_(pa.string()))
                ids, decoded = [], []
                for row in encoded_rows(words, encoded, automaton.words):
                    ids.append(b"".join([pair[0] for pair in row]))
                    decoded.append(b" ".join([pair[1] for pair in row]))
                columns = [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, "doc_id bigint, ids binary, decoded binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests of the tokens and of the decoded text, for every document.

    ``tokenizer_path`` defaults to the word-level vocabulary in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_corpus(spark, data_dir, "documents"), load_tokenizer(path))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
