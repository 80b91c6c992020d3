"""Column expressions: parsers, tokenizer and row helpers, all JVM-side."""

from .columns import clip, exceeds, is_right_triangle, sum_minus_target, to_int, total, year_month
from .parse import (
    is_blank,
    is_date_text,
    is_number_text,
    parse_date,
    parse_number,
)
from .text import TOKEN_PATTERN, has_words, split_words

__all__ = [
    "TOKEN_PATTERN",
    "clip",
    "exceeds",
    "has_words",
    "is_blank",
    "is_date_text",
    "is_number_text",
    "is_right_triangle",
    "parse_date",
    "parse_number",
    "split_words",
    "sum_minus_target",
    "to_int",
    "total",
    "year_month",
]
