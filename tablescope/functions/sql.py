"""SQL text equivalents of the column parsers, for reference queries run in DuckDB.

Each job that can state its result in plain SQL keeps that SQL next to its
code; the tests run it in DuckDB over the same Parquet tables and compare.
These helpers spell the parsing rules once so every reference query uses the
same ones as the Spark code.
"""

from __future__ import annotations

from .parse import DATE_PATTERN, NUMBER_PATTERN
from .text import TOKEN_PATTERN, WHITE_SPACE

# The blank characters written as a DuckDB string expression.
_BLANKS_SQL = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"


def date_sql(col: str) -> str:
    """DuckDB expression parsing year-month-day text to DATE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{DATE_PATTERN}') "
        f"THEN try_cast(trim({col}, {_BLANKS_SQL}) AS DATE) END)"
    )


def number_sql(col: str) -> str:
    """DuckDB expression parsing decimal text to DOUBLE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{NUMBER_PATTERN}') "
        f"THEN try_cast(trim({col}, {_BLANKS_SQL}) AS DOUBLE) END)"
    )


def blank_sql(col: str) -> str:
    """DuckDB predicate: the value is NULL or holds only blanks."""
    return f"({col} IS NULL OR trim({col}, {_BLANKS_SQL}) = '')"


def fold_sql(col: str) -> str:
    """DuckDB expression lower-casing a text and removing surrounding white space."""
    return f"trim(lower({col}), '{WHITE_SPACE}')"


def tokens_sql(col: str) -> str:
    """DuckDB expression giving the list of tokens of a line."""
    return f"regexp_extract_all({col}, '{TOKEN_PATTERN}')"


def mean_sql(x: str) -> str:
    """DuckDB mean summed exactly as DECIMAL(38,12), rounded once to DOUBLE, divided by the count."""
    return f"(CAST(CAST(sum(CAST({x} AS DECIMAL(38,12))) AS VARCHAR) AS DOUBLE) / count({x}))"


def corr_sql(a: str, b: str) -> str:
    """Pearson correlation in DuckDB with NaN (constant input) mapped to NULL."""
    return f"(CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END)"
