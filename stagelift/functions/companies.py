"""Split and normalize company names extracted from meeting documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
)

from stagelift.functions.text import without_nul

# Legal entity suffixes, which source documents include inconsistently.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "pc",
    "plc",
    "pllc",
)


def split_names(names: Column | str) -> Column:
    """Split a ``;``-separated list into distinct, trimmed, non-empty names with U+0000 removed."""
    parts = transform(split(without_nul(names), ";"), lambda part: trim(part))
    return array_distinct(array_remove(parts, ""))


def core_name(name: Column | str) -> Column:
    """Lowercase a company name and strip punctuation, a leading "the" and legal suffixes.

    ``The Acme Pipe and Valve Co., Inc.`` becomes ``acme pipe & valve``.
    """
    cleaned = regexp_replace(lower(name), "[.'’]", "")
    with_ampersands = regexp_replace(cleaned, r"[&+]|(?<=\s)and(?=\s)", " & ")
    words = trim(regexp_replace(with_ampersands, r"[^\p{L}\p{M}\p{N}&]+", " "))
    suffix_pattern = rf"(?: &)? (?:{'|'.join(LEGAL_FORMS)})(?![^ ])"
    base_name = regexp_replace(words, rf"\Athe |(?:{suffix_pattern})++\z", "")
    return coalesce(nullif(base_name, lit("")), name)
