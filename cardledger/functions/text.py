"""Normalization of card names and tokenization of search queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: spaces, tabs and line breaks.
SEPARATOR_PATTERN = r"[ \t\r\n]+"


def search_terms(text: Column) -> Column:
    """Split a search query into distinct lowercase terms; empty for null or blank input."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR_PATTERN)
    return F.array_distinct(F.array_remove(words, ""))


def normalize_name(name: Column) -> Column:
    """Lowercase a name, then collapse and trim its whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), SEPARATOR_PATTERN, " "))
