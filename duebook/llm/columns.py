"""Column expressions for text processing, using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences. This is required before passing text to Python."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text returns 0."""
    return count_matches(text_or_empty(), WORD_PATTERN)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]
