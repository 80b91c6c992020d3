"""Word statistics over a corpus of book lines.

Lines are split into tokens inside the JVM, counted with map-side combining
and ranked with bounded sorts. Every row of ``book_lines`` counts, repeated
lines included; a token keeps its case, punctuation and accents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.sql import tokens_sql
from ..operators import text
from ..sources.files import read_lines, write_lines
from ..sources.scratch import new_folder
from ..sources.tables import read_table

READING_ORDER = ("book_id", "line_no")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def book_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, line_no, position, token)``: one row per token occurrence."""
    return text.tokens(_lines(spark, data_dir), "value", keep=["book_id", "line_no"])


def book_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` for every distinct token, most frequent first, ties by word."""
    return text.ranked(text.word_counts(_lines(spark, data_dir)))


def book_word_frequency(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` most frequent words: ``(word, n)``, ordered by ``n`` then word."""
    return text.top_words(text.word_counts(_lines(spark, data_dir)), k)


def book_content_word_frequency(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` most frequent words once exact stop-word matches are removed."""
    stops = read_table(spark, data_dir, "stop_words")
    return text.top_words(text.word_counts(_lines(spark, data_dir), stop_words=stops), k)


def book_word_frequency_by_book(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """``(book_id, rank, word, n)``: the ``k`` most frequent words of each book."""
    return text.top_words_by(_lines(spark, data_dir), "book_id", k)


def book_distinctive_words(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """``(book_id, rank, word, n, n_books, score)``: the ``k`` words that most set each book apart."""
    return text.distinctive_words(_lines(spark, data_dir), "book_id", k).withColumnRenamed("n_groups", "n_books")


def book_word_pairs(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` pairs of neighbouring words of a line that belong together most: ``(rank, word_a, word_b, n, score)``."""
    return text.word_pairs(_lines(spark, data_dir), k)


def content_word_frequency_from_text(spark: SparkSession, corpus_dir: str, stops_dir: str, k: int = 25) -> DataFrame:
    """``book_content_word_frequency`` over plain text files; every line of ``stops_dir`` is a stop word."""
    return text.top_words(text.word_counts(read_lines(spark, corpus_dir), stop_words=read_lines(spark, stops_dir)), k)


def book_first_tokens(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(rank, token)``: the first ``k`` tokens in reading order."""
    return text.first_tokens(_lines(spark, data_dir), READING_ORDER, k)


def book_text_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every line as plain text into a new folder and read it back, one row per line."""
    out_dir = out_dir or new_folder(spark, "book_text")
    write_lines(_lines(spark, data_dir), "value", out_dir)
    return read_lines(spark, out_dir)


# Reference SQL over tables registered under their names.

BOOK_TOKENS_SQL = f"""
SELECT book_id, line_no, CAST(pos AS INTEGER) AS position, toks[pos] AS token
FROM (SELECT book_id, line_no, toks, generate_subscripts(toks, 1) AS pos
      FROM (SELECT book_id, line_no, {tokens_sql('value')} AS toks FROM book_lines))
"""

_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({tokens_sql('value')}) AS word FROM book_lines) GROUP BY word
"""

BOOK_WORD_COUNTS_SQL = _COUNTS_SQL + " ORDER BY n DESC, word"

BOOK_WORD_FREQUENCY_SQL = _COUNTS_SQL + " ORDER BY n DESC, word LIMIT 25"

BOOK_CONTENT_WORD_FREQUENCY_SQL = f"""
SELECT word, n FROM ({_COUNTS_SQL}) WHERE word NOT IN (SELECT value FROM stop_words)
ORDER BY n DESC, word LIMIT 25
"""

BOOK_WORD_FREQUENCY_BY_BOOK_SQL = f"""
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT book_id, word, n, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank
  FROM (SELECT book_id, word, count(*) AS n
        FROM (SELECT book_id, unnest({tokens_sql('value')}) AS word FROM book_lines) GROUP BY ALL))
WHERE rank <= 25
"""

BOOK_DISTINCTIVE_WORDS_SQL = f"""
WITH c AS (SELECT book_id, word, count(*) AS n
           FROM (SELECT book_id, unnest({tokens_sql('value')}) AS word FROM book_lines) GROUP BY ALL),
b AS (SELECT word, count(*) AS n_books FROM c GROUP BY word),
s AS (SELECT book_id, word, n, n_books, n * ln((SELECT count(DISTINCT book_id) FROM c) / n_books) AS score
      FROM c JOIN b USING (word))
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n, n_books, score FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, word) AS rank FROM s)
WHERE rank <= 25
"""

BOOK_WORD_PAIRS_SQL = f"""
WITH t AS (SELECT {tokens_sql('value')} AS toks FROM book_lines),
c AS (SELECT pair[1] AS word_a, pair[2] AS word_b, count(*) AS n
      FROM (SELECT unnest(list_transform(range(1, len(toks)), lambda i: [toks[i], toks[i + 1]])) AS pair FROM t) GROUP BY ALL),
m AS (SELECT *, sum(n) OVER (PARTITION BY word_a)::DOUBLE AS a, sum(n) OVER (PARTITION BY word_b)::DOUBLE AS b,
             sum(n) OVER ()::DOUBLE AS z FROM c),
s AS (SELECT word_a, word_b, n, 2 * (n * ln(n * z / (a * b))
             + CASE WHEN a > n THEN (a - n) * ln((a - n) * z / (a * (z - b))) ELSE 0 END
             + CASE WHEN b > n THEN (b - n) * ln((b - n) * z / ((z - a) * b)) ELSE 0 END
             + CASE WHEN z - a - b + n > 0 THEN (z - a - b + n) * ln((z - a - b + n) * z / ((z - a) * (z - b))) ELSE 0 END) AS score
      FROM m WHERE n > a * b / z)
SELECT CAST(row_number() OVER (ORDER BY round(score, 3) DESC, word_a, word_b) AS INTEGER) AS rank, word_a, word_b, n, score
FROM s QUALIFY rank <= 25
"""

BOOK_FIRST_TOKENS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, token FROM (
  SELECT token, row_number() OVER (ORDER BY book_id, line_no, copy, pos) AS rank FROM (
    SELECT book_id, line_no, copy, toks[pos] AS token, pos FROM (
      SELECT book_id, line_no, copy, toks, generate_subscripts(toks, 1) AS pos FROM (
        SELECT book_id, line_no, {tokens_sql('value')} AS toks,
               row_number() OVER (PARTITION BY book_id, line_no) AS copy
        FROM book_lines))))
WHERE rank <= 10
"""

BOOK_TEXT_ROUND_TRIP_SQL = r"""
SELECT unnest(regexp_split_to_array(value, '\r\n|\r|\n')) AS value FROM book_lines
"""
