"""Splitting texts into a tokenizer's words in the JVM, and encoding each distinct word once.

A byte-pair tokenizer never merges across the words its pattern yields. The
pattern therefore runs as a Spark expression, and Python tasks see a word's
text only when they have not met the word before.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, spelled out because Java's \s knows ASCII only.
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
CACHED_WORDS = 500_000
T = TypeVar("T")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def special_tokens(tokenizer: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in tokenizer["added_tokens"]}


def load_tokenizer(path: str) -> dict:
    """The tokenizer file, read where the query starts; tasks get its content."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def split_words(text: Column, pattern: str, specials: dict[str, int], prepare: Callable[[Column], Column] = lambda t: t) -> Column:
    """Array of the words of ``text``; special tokens are cut out first and are words of their own."""

    def words(part: Column) -> Column:
        return F.regexp_extract_all(prepare(part), F.lit(pattern), F.lit(0))

    either = "|".join(rf"\Q{token}\E" for token in specials)
    parts = F.zip_with(
        F.split(text, either, -1),
        F.regexp_extract_all(text, F.lit(either), F.lit(0)),
        lambda part, special: F.concat(words(part), F.array_compact(F.array(special))),
    )
    return F.when(text.rlike(either), F.flatten(parts)).otherwise(words(text))


def encoded_rows(words: pa.Array, encode: Callable[[str], T], cache: dict[str, T], most: int = CACHED_WORDS) -> Iterator[list[T]]:
    """For each list of words, the words' encodings; ``cache`` carries them from batch to batch, until it holds over ``most``."""
    coded = pc.list_flatten(words).dictionary_encode()
    if len(cache) > most:
        cache.clear()
    table = []
    for word in coded.dictionary.to_pylist():
        found = cache.get(word)
        if found is None:
            found = cache[word] = encode(word)
        table.append(found)
    codes, at = coded.indices.to_numpy(), 0
    for n in pc.list_value_length(words).to_pylist():
        yield [table[code] for code in codes[at : at + (n or 0)].tolist()]
        at += n or 0
