"""Pre-load data quality reports: NUL characters, missing values, drift and backlog."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    datediff,
    instr,
    isnull,
    length,
    lit,
    timestamp_micros,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from stagelift.functions.text import NUL, has_nul, nul_count, trimmed, without_nul
from stagelift.functions.times import time_literal, utc_date
from stagelift.leads import MEETING_DATE_RULE, TEXT_COLUMNS
from stagelift.operators.conform import text_columns
from stagelift.operators.dates import propose_dates
from stagelift.operators.nul import dirty_cells, strip_nul
from stagelift.sources.scratch import materialize


def find_nul_cells(rows: DataFrame, id_column: str) -> DataFrame:
    """Return one row per string cell containing U+0000, as an audit trail before cleaning."""
    columns = text_columns(rows.schema)
    dirty_df = rows.where(dirty_cells(columns) > 0).withColumn(
        "_id", without_nul(id_column)
    )
    cells_df = dirty_df.unpivot("_id", columns, "column_name", "value").where(
        has_nul("value")
    )
    return cells_df.select(
        col("_id").alias(id_column),
        "column_name",
        nul_count("value").alias("nul_count"),
        instr("value", NUL).alias("first_position"),
        (without_nul("value") == "").alias("only_nul"),
    )


def find_nul_collisions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find distinct values in each of ``columns`` that collide once U+0000 is stripped."""
    cells_df = rows.unpivot([], list(columns), "column_name", "value")
    value_counts_df = cells_df.dropna().groupBy("column_name", "value").count()
    return (
        value_counts_df.groupBy(
            "column_name", without_nul("value").alias("cleaned_value")
        )
        .agg(
            F.count("*").alias("variants"),
            F.sum("count").alias("leads"),
            F.sum(when(has_nul("value"), col("count"))).alias("dirty_leads"),
        )
        .where(col("variants") > 1)
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile every column in a single scan, returning one row per column.

    Reports null and blank counts, the exact distinct count, maximum length and timestamp range.
    """
    column_names = lit(rows.columns)
    is_string = lit([isinstance(field.dataType, StringType) for field in rows.schema])
    is_timestamp = lit(
        [isinstance(field.dataType, TimestampType) for field in rows.schema]
    )
    # Encode timestamps as epoch microseconds, since local times are ambiguous when DST ends.
    string_exprs = [
        (
            f"string(unix_micros(`{field.name}`))"
            if isinstance(field.dataType, TimestampType)
            else f"string(`{field.name}`)"
        )
        for field in rows.schema
    ]
    cells_df = rows.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (position, value)"
    )
    # Zero-count placeholders give every column an output row even if the table is empty.
    placeholders_df = rows.sparkSession.range(
        len(rows.columns), numPartitions=1
    ).selectExpr("int(id)", "string(NULL)", "0L")
    histogram_df = cells_df.groupBy("position", "value").count().union(placeholders_df)

    position = col("position")
    value = col("value")
    count = col("count")
    timestamp = when(is_timestamp[position], timestamp_micros(value.try_cast("long")))
    blank_count = when(trimmed(value) == "", count).otherwise(0)
    return histogram_df.groupBy(column_names[position].alias("column_name")).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(when(is_string[position], blank_count)).alias("blank_count"),
        F.max(when(is_string[position], length(value))).alias("max_length"),
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
    )


def agency_scorecard(
    leads_df: DataFrame, documents_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize lead quality per agency: U+0000 cells, missing documents and unusable dates."""
    # Reduce the string columns to a single count first, so the join shuffles only narrow rows.
    projected_df = leads_df.select(
        without_nul("agency_id").alias("agency_id"),
        dirty_cells(TEXT_COLUMNS).alias("cells"),
        "pdf_url",
        "meeting_date",
    )
    dirty_lead_count = count_if(col("cells") > 0)
    return (
        propose_dates(projected_df, documents_df, MEETING_DATE_RULE, as_of)
        .groupBy("agency_id")
        .agg(
            F.count("*").alias("leads"),
            F.sum("cells").alias("dirty_cells"),
            dirty_lead_count.alias("dirty_leads"),
            (dirty_lead_count / F.count("*")).alias("dirty_share"),
            count_if("proposal.matched").alias("matched_leads"),
            count_if("proposal.reset").alias("reset_leads"),
            count_if(isnull("proposal.date")).alias("undated_leads"),
        )
    )


def category_drift(
    staged_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the value distributions of ``columns`` between staging and the target.

    Returns each value's share of each table, with its column's total variation distance as
    ``drift``.
    """
    combined_df = staged_df.select(*columns, lit(True).alias("is_staged")).union(
        target_df.select(*columns, lit(False))
    )
    cells_df = strip_nul(combined_df).unpivot(
        "is_staged", list(columns), "column_name", "value"
    )
    counts_df = cells_df.groupBy("column_name", "value").agg(
        count_if("is_staged").alias("staged_rows"),
        count_if(~col("is_staged")).alias("target_rows"),
    )
    counts_df = materialize(counts_df, "category-counts")
    first_column_counts_df = counts_df.where(col("column_name") == columns[0])
    totals = first_column_counts_df.agg(
        F.sum("staged_rows"), F.sum("target_rows")
    ).first()
    staged_total, target_total = (lit(total or 0) for total in totals)
    # A common denominator makes the differences integers, so their sum is order-independent.
    staged_dec = staged_total.cast("decimal(18)")
    target_dec = target_total.cast("decimal(18)")
    abs_diff = F.abs(col("staged_rows") * target_dec - col("target_rows") * staged_dec)
    drift = try_divide(F.sum(abs_diff).cast("double"), staged_dec * target_dec) / 2
    drift_df = counts_df.groupBy("column_name").agg(drift.alias("drift"))
    return (
        counts_df.withColumn("staged_share", try_divide("staged_rows", staged_total))
        .withColumn("target_share", try_divide("target_rows", target_total))
        .join(broadcast(drift_df), "column_name")
    )


def backlog_by_day(
    staged_df: DataFrame, target_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Count staged leads per UTC modification date, with the projected cumulative target size."""
    daily_df = staged_df.groupBy(utc_date("modified_at").alias("day")).agg(
        F.count("*").alias("leads")
    )
    # The unpartitioned window is safe: it has one row per day regardless of the lead count.
    running_total = F.sum("leads").over(Window.orderBy("day"))
    return daily_df.select(
        "day",
        "leads",
        datediff(time_literal(as_of, "date"), "day").alias("age_days"),
        (running_total + target_df.count()).alias("target_after"),
    )
