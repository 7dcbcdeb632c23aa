"""Rules for repairing staged rows and conforming them to the target schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stagelift.operators.conform import conform_to_schema
from stagelift.operators.dates import DateRule, backfill_dates
from stagelift.operators.nul import strip_nul


@dataclass(frozen=True)
class LoadRules:
    """Column configuration for jobs that load a staging table into its target."""

    dates: DateRule
    text_columns: Sequence[str]
    copied_columns: Sequence[str]
    constants: Mapping[str, Any]

    def repair(self, df: DataFrame, documents: DataFrame, as_of: datetime) -> DataFrame:
        """Backfill dates, then strip U+0000, so a join key with U+0000 won't match its document."""
        return self.clean(backfill_dates(df, documents, self.dates, as_of))

    def clean(self, df: DataFrame) -> DataFrame:
        return strip_nul(df, self.text_columns)

    def widen(self, df: DataFrame, target_schema: StructType) -> DataFrame:
        """Conform ``df`` to the target schema."""
        return conform_to_schema(df, target_schema, self.copied_columns, self.constants)
