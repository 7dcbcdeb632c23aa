"""Row counts and reconciliation of loaded rows against staged rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, when, xxhash64

MATCHED = "matched"
MISMATCH = "mismatch"
UNVERIFIABLE = "unverifiable"


def row_count(df: DataFrame, output_col: str) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``output_col``."""
    return df.agg(count("*").alias(output_col))


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the row count (``rows``) and an order-independent ``checksum``.

    Fingerprints allow two tables to be compared without shuffling their rows.
    """
    # xxhash64 skips nulls, so include a null mask in the hash.
    null_mask = expr(f"array({', '.join(f'`{name}` IS NULL' for name in df.columns)})")
    checksum = F.sum(xxhash64(struct("*"), null_mask).cast("decimal(20,0)"))
    return df.agg(count("*").alias("rows"), checksum.alias("checksum"))


def verdict(staged: Column, added: Column) -> Column:
    """Return :attr:`Reconciliation.verdict` as a column expression to check many loads at once."""
    return (
        when(added == staged, MATCHED)
        .when(added != staged, MISMATCH)
        .otherwise(UNVERIFIABLE)
    )


@dataclass(frozen=True)
class Reconciliation:
    """Row counts used to reconcile one load. None means the count was unavailable.

    ``outside_rows`` is the part of the target's row count change known to come from other writers.
    """

    staged: int | None
    target_before: int | None
    target_after: int | None
    outside_rows: int = 0

    @property
    def added(self) -> int | None:
        if self.target_before is None or self.target_after is None:
            return None
        return self.target_after - self.target_before - self.outside_rows

    @property
    def verdict(self) -> str:
        """Whether the target grew by exactly the staged count. Contents are not compared."""
        if self.staged is None or self.added is None:
            return UNVERIFIABLE
        return MATCHED if self.added == self.staged else MISMATCH

    def to_dict(self) -> dict[str, int | str | None]:
        return {**vars(self), "added": self.added, "verdict": self.verdict}
