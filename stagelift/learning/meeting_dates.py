"""Estimate a lead's meeting date from its extraction time.

Agendas are published days before a meeting and minutes weeks after, and the lag varies by agency.
The model uses the median lag for the document type as a prior and gives the agency's own median
more weight as its sample size grows. Medians are robust to outlier dates that are off by decades.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from stagelift.functions.text import normalized, without_nul
from stagelift.functions.times import to_micros, micros_between
from stagelift.operators.skew import lookup_join

# Title keywords that identify the document type. If a title has several, the last one is used.
DOCUMENT_TYPES = ("agenda", "minutes", "notice", "packet", "summary", "transcript")

# Weight of the document type's median, as an equivalent number of agency examples.
_PRIOR_WEIGHT = 0.5

_MICROS_PER_HOUR = to_micros(timedelta(hours=1))


@dataclass(frozen=True)
class MeetingLagModel:
    """Median hours from extraction to meeting: overall, by document type, and by agency and type."""

    overall: float | None
    by_kind: dict[str, float]
    by_agency: DataFrame

    @classmethod
    def learn(cls, leads: DataFrame) -> MeetingLagModel:
        """Train on the leads that have both a creation time and a meeting date."""
        train_df = _with_group_keys(leads).dropna(subset=["created_at", "meeting_date"])
        # Approximate the median with a fixed-size sketch (relative rank error of 1/10,000).
        median = percentile_approx(
            micros_between("created_at", "meeting_date") / _MICROS_PER_HOUR, 0.5
        )
        lag_by_type = dict(train_df.rollup("_kind").agg(median).collect())
        lag_by_agency = train_df.groupBy("_agency", "_kind").agg(
            median.alias("_own_gap"), count("*").alias("_examples")
        )
        return cls(lag_by_type.pop(None, None), lag_by_type, lag_by_agency)

    def predict(
        self, leads: DataFrame, output_col: str = "predicted_date"
    ) -> DataFrame:
        """Add the estimated meeting date, or null if there is no creation time or training data."""
        prior_lag = lit(self.overall).cast("double")
        for doc_type, lag in self.by_kind.items():
            prior_lag = when(col("_kind") == doc_type, lag).otherwise(prior_lag)
        agency_weight = col("_examples") / (col("_examples") + _PRIOR_WEIGHT)
        lag_hours = prior_lag + zeroifnull(
            (col("_own_gap") - prior_lag) * agency_weight
        )
        estimate = timestamp_micros(
            unix_micros("created_at") + (lag_hours * _MICROS_PER_HOUR).cast("long")
        )
        keyed_df = _with_group_keys(leads)
        joined_df = lookup_join(
            keyed_df, self.by_agency, ["_agency", "_kind"], likely_small=True
        )
        return joined_df.withColumn(output_col, estimate).drop(
            "_agency", "_kind", "_own_gap", "_examples"
        )


def _with_group_keys(leads: DataFrame) -> DataFrame:
    doc_type_pattern = rf"(?is)\A.*({'|'.join(DOCUMENT_TYPES)})"
    doc_type = normalized(regexp_extract(without_nul("title"), doc_type_pattern, 1))
    keys = {"_agency": normalized("agency_id"), "_kind": coalesce(doc_type, lit(""))}
    return leads.withColumns(keys)
