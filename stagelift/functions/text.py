"""String expressions for handling NUL characters, empty values, spaces and case."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    translate,
    trim,
    when,
)

NUL = "\0"


def has_nul(text: Column | str) -> Column:
    """Return whether the text contains U+0000, or null for null input."""
    return contains(text, lit(NUL))


def without_nul(text: Column | str) -> Column:
    """Remove every U+0000, leaving other characters unchanged. Returns null for null input."""
    return replace(text, lit(NUL))


def nul_count(text: Column | str) -> Column:
    """Count the U+0000 characters in the text."""
    return octet_length(text) - octet_length(without_nul(text))


def has_text(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. Never null, so it is safe to negate."""
    text = col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Remove U+0000, then trim leading and trailing spaces. Tabs and line breaks are preserved."""
    return trim(without_nul(text))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this leaves non-ASCII letters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, ``lower`` gives the same result and is several times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def normalized(text: Column | str) -> Column:
    """Normalize a name or label for comparison: remove U+0000, trim spaces and lowercase A-Z."""
    return lower_ascii(trimmed(text))
