"""Shared text expressions for null handling, whitespace normalization and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.names import as_column, quoted

# In Spark regexes, \s matches the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S++"
# Matches any whitespace run except a single space, which is too common to be worth replacing.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s++|(?<! ))"


def text_or_empty(column: Column | str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def whole_text_sql(name: str) -> str:
    return f"coalesce(string({quoted(name)}), '')"


def collapse_whitespace(column: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(text_or_empty(column), IRREGULAR_WHITESPACE_PATTERN, " ")


def word_count(column: Column | str) -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("bigint")


def first_words(column: Column | str, n_words: Column) -> Column:
    """Truncate the text after its first ``n_words`` words."""
    words = F.regexp_extract_all(
        text_or_empty(column), F.lit(rf"\G\s*+{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(words, 1, n_words.cast("int")), "")
