"""Word counts, rankings and token streams over a corpus of lines.

Lines are split in the JVM with one regular expression and exploded into
tokens; counting is a partial-then-final aggregate keyed by word, so a very
frequent word is combined on the map side before it is shuffled. Rankings
use Spark's bounded sorts: a global top-k keeps k rows per task and merges
them, and a per-group top-k keeps k rows per group per task before the
shuffle, so neither sorts the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import has_words, split_words


def tokens(df: DataFrame, column: str = "value", keep=()) -> DataFrame:
    """One row per token occurrence: ``(*keep, position, token)``, position 1-based."""
    return df.select(*keep, F.posexplode(split_words(column)).alias("position", "token")).withColumn(
        "position", (F.col("position") + F.lit(1)).cast("int")
    )


def words(df: DataFrame, column: str = "value", keep=()) -> DataFrame:
    """One row per token occurrence: ``(*keep, word)``."""
    return df.select(*keep, F.explode(split_words(column)).alias("word"))


def word_counts(df: DataFrame, column: str = "value", stop_words: DataFrame | None = None,
                stop_column: str = "value") -> DataFrame:
    """``(word, n)`` for every distinct token, optionally without stop words.

    A stop word removes a token only when exactly equal (no trimming, case
    kept). Counting happens first, so the exclusion joins the distinct words,
    not every occurrence, against the distinct stop list.
    """
    counts = words(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if stop_words is None:
        return counts
    stops = stop_words.select(F.col(stop_column).alias("word")).distinct()
    return counts.join(stops, "word", "left_anti")


def ranked(counts: DataFrame) -> DataFrame:
    """Order by count descending, then word ascending in code point order."""
    return counts.orderBy(F.desc("n"), F.asc("word"))


def top_words(counts: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most frequent words, ties by word; planned as a bounded top-k sort."""
    return ranked(counts).limit(k)


def top_words_by(df: DataFrame, group: str, k: int = 25, column: str = "value") -> DataFrame:
    """The ``k`` most frequent words of each group: ``(group, rank, word, n)``.

    ``rank`` runs 1..k without gaps, ties broken by word. Spark inserts a
    partial per-group limit before the shuffle, so a large group sends at most
    ``k`` rows per task.
    """
    counts = words(df, column, keep=[group]).groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(group).orderBy(F.desc("n"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def distinctive_words(df: DataFrame, group: str, k: int = 25, column: str = "value") -> DataFrame:
    """The ``k`` words of each group with the highest score: ``(group, rank, word, n, n_groups, score)``.

    The score is the word's count in the group times the logarithm of how rare
    the word is among the groups; a word found in every group scores 0. Scores
    equal to 9 decimals are ties, broken by word.
    """
    counts = words(df, column, keep=[group]).groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_groups"))
    n_all = df.where(has_words(column)).agg(F.count_distinct(group)).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.ln(n_all / F.col("n_groups")))
    order = Window.partitionBy(group).orderBy(F.round("score", 9).desc(), F.asc("word"))
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), "word", "n", "n_groups", "score")
    )


def first_tokens(df: DataFrame, order, k: int = 10, column: str = "value") -> DataFrame:
    """The first ``k`` tokens in reading order: ``(rank, token)``.

    Reading order is the ``order`` columns, then position within the line;
    identical copies of a line each contribute their tokens in turn. Every
    line with a token gives at least one, so only the first ``k`` such lines
    can matter: a bounded top-k sort finds them, and only those lines (at
    most ``k``, each cut to ``k`` tokens) are gathered, sorted and numbered.
    """
    order = list(order)
    lines = df.where(has_words(column)).select(*order, column).orderBy(*order).limit(k)
    gathered = lines.agg(
        F.array_sort(
            F.collect_list(F.struct(*order, F.slice(split_words(column), 1, k).alias("tokens")))
        ).alias("lines")
    )
    reading = F.slice(F.flatten(F.transform("lines", lambda line: line["tokens"])), 1, k)
    return gathered.select(F.posexplode(reading).alias("position", "token")).select(
        (F.col("position") + F.lit(1)).cast("int").alias("rank"), "token"
    )


def word_pairs(lines: DataFrame, k: int, column: str = "value") -> DataFrame:
    """``(rank, word_a, word_b, n, score)``: the ``k`` pairs of neighbouring words that belong together most.

    ``score`` is the log-likelihood ratio of a pair's count against what the
    counts of its words let expect; pairs rarer than that are left out. Scores
    equal after rounding to 3 decimals are ties, broken by the words.
    """
    words = split_words(column)
    neighbours = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.struct(a.alias("word_a"), b.alias("word_b")))
    pairs = lines.select(F.explode(neighbours).alias("pair")).where("pair.word_b IS NOT NULL")
    counts = pairs.groupBy("pair.word_a", "pair.word_b").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").cast("double")).scalar()
    for word, count in (("word_a", "a"), ("word_b", "b")):
        counts = counts.join(counts.groupBy(word).agg(F.sum("n").alias(count)), word)
    n, a, b, every = F.col("n"), F.col("a"), F.col("b"), F.col("every")

    def cell(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (
        cell(n, a * b / every)
        + cell(a - n, a * (every - b) / every)
        + cell(b - n, (every - a) * b / every)
        + cell(every - a - b + n, (every - a) * (every - b) / every)
    )
    scored = counts.select("word_a", "word_b", "n", "a", "b", total.alias("every")).where("n > a * b / every")
    scored = scored.select("word_a", "word_b", "n", score.alias("score"))
    order = (F.round("score", 3).desc(), "word_a", "word_b")
    best = scored.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word_a", "word_b", "n", "score")
