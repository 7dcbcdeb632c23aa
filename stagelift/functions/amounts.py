"""Parse monetary amounts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, regexp_extract, replace

from stagelift.functions.text import normalized

# Supported magnitude suffixes and their multipliers.
MULTIPLIERS = {"k": 1_000, "m": 1_000_000, " million": 1_000_000}

_AMOUNT_PATTERN = (
    rf"\A\$?([0-9]{{1,12}}(?:\.[0-9]{{1,2}})?)({'|'.join(MULTIPLIERS)})?\z"
)


def parse_amount(text: Column | str) -> Column:
    """Parse text such as ``$1,250,000``, ``$45K`` or ``1.25 million`` into an exact decimal.

    Returns null for ranges and any other format, since the amount would be ambiguous.
    """
    cleaned = replace(normalized(text), lit(","))
    number = regexp_extract(cleaned, _AMOUNT_PATTERN, 1).try_cast("decimal(14,2)")
    multipliers = create_map(
        *(lit(item) for pair in MULTIPLIERS.items() for item in pair)
    )
    return number * coalesce(
        multipliers[regexp_extract(cleaned, _AMOUNT_PATTERN, 2)], lit(1)
    )
