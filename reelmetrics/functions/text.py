"""Helpers for cleaning and parsing tags, genre lists and titles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

from reelmetrics.functions.parsing import is_blank

# Placeholders for missing tags and genre lists, and patterns matching their invalid characters.
UNKNOWN_TAG = "unknown"
UNKNOWN_GENRE = "Unknown"
INVALID_TAG_CHARS_PATTERN = r"[^a-zA-Z0-9\s]"
INVALID_GENRE_CHARS_PATTERN = r"[^a-zA-Z|\s]"


def sanitize_tag(column: str) -> Column:
    """Trim a tag, then keep only ASCII letters, digits and whitespace. The result may be empty."""
    return when(is_blank(column), UNKNOWN_TAG).otherwise(
        regexp_replace(trim(column), INVALID_TAG_CHARS_PATTERN, "")
    )


def sanitize_genres(column: str) -> Column:
    """Keep only ASCII letters, pipes and whitespace in genres: ``Sci-Fi`` becomes ``SciFi``."""
    return when(is_blank(column), UNKNOWN_GENRE).otherwise(
        regexp_replace(column, INVALID_GENRE_CHARS_PATTERN, "")
    )


def split_genres(column: str) -> Column:
    """Split a pipe-delimited genre list and drop empty items, without trimming or deduplicating."""
    return array_remove(split(column, r"\|"), "")


def release_year(title_column: str) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if absent."""
    return nullif(regexp_extract(title_column, r"\(([0-9]{4})\) *\z", 1), lit("")).cast(
        "int"
    )


def normalize_title(column: str) -> Column:
    """Normalize a title's ASCII case and whitespace to match duplicate movies across ids."""
    return trim(regexp_replace(_ascii_lower(column), r"\s+", " "))


def normalize_spelling(column: str) -> Column:
    """Lowercase a tag's ASCII letters and remove whitespace: ``Must See`` becomes ``mustsee``."""
    return regexp_replace(_ascii_lower(column), r"\s+", "")


def _ascii_lower(column: str) -> Column:
    return translate(column, ascii_uppercase, ascii_lowercase)
