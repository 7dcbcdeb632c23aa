"""Skew-tolerant running aggregates and lag/lead over each key's ordered rows.

A window partitioned by key sorts all of a key's rows in one task. This module range-partitions hot
keys into consecutive slices instead. Each slice gets its own window, and a small table with one row
per slice supplies the carry-over from preceding or following slices. Without hot keys, a single
ordinary window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from stagelift.operators.skew import find_hot_keys, isin_hashes, is_broadcastable
from stagelift.session import get_shuffle_partitions
from stagelift.sources.scratch import materialize

_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    ``within_slice`` computes the local value within the row's slice. ``summary`` aggregates a whole
    slice, given each row's sort key. ``across_slices`` derives each slice's carry-over from the
    key's summaries, and ``combine`` merges the local value with the carry-over.
    """

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` over the current and all preceding rows. ``value`` must be non-null."""
    return WindowMeasure(
        within_slice=lambda window: F.sum(value).over(_frame_up_to(window, 0)),
        summary=lambda sort_key: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            _frame_up_to(window, -1)
        ),
        combine=lambda local, carry_over: local + coalesce(carry_over, lit(0)),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Compute the maximum ``value`` over the preceding rows, or null if there is none."""
    return WindowMeasure(
        within_slice=lambda window: F.max(value).over(_frame_up_to(window, -1)),
        summary=lambda sort_key: F.max(value),
        across_slices=lambda summary, window: F.max(summary).over(
            _frame_up_to(window, -1)
        ),
        combine=greatest,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Get ``columns`` from the previous row as a struct, or null for a key's first row."""
    row = struct(*columns)
    return WindowMeasure(
        within_slice=lambda window: lag(row).over(window),
        summary=lambda sort_key: max_by(row, sort_key),
        across_slices=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get ``columns`` from the next row as a struct, or null for a key's last row."""
    row = struct(*columns)
    return WindowMeasure(
        within_slice=lambda window: lead(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        across_slices=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> Sequences:
        """Build sequences, slicing hot keys found in ``df`` or the cheaper proxy ``keys_like``."""
        sample_source = df if keys_like is None else keys_like
        hot_keys = (
            {}
            if is_broadcastable(sample_source)
            else find_hot_keys(sample_source.select(*keys))
        )
        if not hot_keys:
            return cls(df, keys, order)
        is_hot = isin_hashes(
            f"xxhash64({', '.join(f'`{key}`' for key in keys)})", hot_keys
        )
        # Include the source partition ID so that rows with equal sort keys can also span slices.
        range_partitioned = (
            df.where(is_hot)
            .withColumn("_origin", spark_partition_id())
            .repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *keys, *order, "_origin"
            )
            .drop("_origin")
        )
        # Range boundaries are resampled on every evaluation, so materialize the slices once.
        sliced = materialize(
            range_partitioned.withColumn(_SLICE, spark_partition_id()), "slices"
        )
        unsliced = df.where(~is_hot).withColumn(_SLICE, lit(_UNSLICED))
        return cls(unsliced.unionByName(sliced), keys, order)

    def where(self, condition: Column) -> Sequences:
        """Filter rows by ``condition``, preserving their slice assignments."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **measures: WindowMeasure) -> Sequences:
        """Add one column per measure."""
        if _SLICE in self.rows.columns:
            window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
            same_slice = struct(*self.keys, _SLICE) == col("_carried_into")
            # Safe to broadcast: slices are ranges, so at most hot keys + shuffle partitions exist.
            df = self.rows.join(broadcast(self._carried(measures)), same_slice, "left")
            carry_over = {name: col("_carried")[name] for name in measures}
        else:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            df, carry_over = self.rows, dict.fromkeys(measures, lit(None))
        columns = {
            name: measure.combine(measure.within_slice(window), carry_over[name])
            for name, measure in measures.items()
        }
        return replace(
            self, rows=df.withColumns(columns).drop("_carried_into", "_carried")
        )

    def frame(self) -> DataFrame:
        return self.rows.drop(_SLICE)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute each measure's carry-over into each slice of a hot key from its other slices."""
        sort_key = struct(*self.order)
        summaries = (
            self.rows.where(col(_SLICE) != _UNSLICED)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_over = [
            measure.across_slices(col(name), window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(
            struct(*self.keys, _SLICE).alias("_carried_into"),
            struct(*carry_over).alias("_carried"),
        )
