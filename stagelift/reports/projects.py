"""Reports on public project leads: meetings, project values, companies, timelines and agencies."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    zeroifnull,
)

from stagelift.functions.amounts import parse_amount
from stagelift.functions.companies import split_names
from stagelift.functions.text import (
    has_text,
    lower_ascii,
    normalized,
    null_if_empty,
    without_nul,
)
from stagelift.functions.times import is_too_far_ahead, time_literal, utc_date
from stagelift.leads import LEAD_RULES
from stagelift.operators.hierarchy import compute_subtree_totals
from stagelift.operators.timelines import parse_timelines, with_date_range


def next_meetings(
    leads_df: DataFrame, as_of: datetime, max_per_agency: int = 3
) -> DataFrame:
    """Return each agency's earliest meetings from ``as_of`` to the horizon, from repaired leads."""
    meeting_date = col("meeting_date")
    is_upcoming = (meeting_date >= time_literal(as_of)) & ~is_too_far_ahead(
        meeting_date, as_of
    )
    meetings_df = (
        leads_df.where(has_text("agency_id") & is_upcoming)
        .groupBy("agency_id", "meeting_date")
        .agg(
            count("*").alias("lead_rows"),
            count_distinct(null_if_empty("uuid")).alias("distinct_leads"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so a hot key shuffles few rows per task.
    position = row_number().over(Window.partitionBy("agency_id").orderBy(meeting_date))
    ranked_df = meetings_df.select(
        "agency_id",
        position.alias("position"),
        meeting_date,
        "lead_rows",
        "distinct_leads",
    )
    return ranked_df.where(col("position") <= max_per_agency)


def value_by_sector_and_status(leads_df: DataFrame) -> DataFrame:
    """Roll up project values by sector and status. Null grouping columns mark subtotal rows."""
    group_columns = ["sector", "status_standardized"]
    labels = [
        coalesce(null_if_empty(normalized(name)), lit("unknown")).alias(name)
        for name in group_columns
    ]
    # Pre-aggregate so normalisation and the rollup run on the few distinct labels, not every lead.
    aggregated_df = (
        leads_df.select(*group_columns, parse_amount("project_value").alias("amount"))
        .groupBy(*group_columns)
        .agg(
            count("*").alias("leads"),
            count("amount").alias("valued_leads"),
            F.sum(col("amount").cast("decimal(38,2)")).alias("total_value"),
        )
    )
    return (
        aggregated_df.select(*labels, "leads", "valued_leads", "total_value")
        .rollup(*group_columns)
        .agg(
            F.sum("leads").alias("leads"),
            F.sum("valued_leads").alias("valued_leads"),
            zeroifnull(F.sum("total_value")).alias("total_value"),
        )
    )


def leads_by_company(leads_df: DataFrame) -> DataFrame:
    """Return lead and agency counts and last meeting per company spelling, ignoring ASCII case."""
    mentions_df = leads_df.select(
        explode(split_names(lower_ascii("associated_companies"))).alias("company"),
        null_if_empty(without_nul("agency_id")).alias("agency_id"),
        "meeting_date",
    )
    return mentions_df.groupBy("company").agg(
        count("*").alias("lead_rows"),
        count_distinct("agency_id").alias("agencies"),
        F.max("meeting_date").alias("last_meeting"),
    )


def lead_date_ranges(
    staged_df: DataFrame, documents_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Convert each repaired lead's timeline to a date range anchored on its UTC meeting date."""
    repaired_df = LEAD_RULES.repair(
        parse_timelines(staged_df, "timeline"), documents_df, as_of
    )
    timelines_df = repaired_df.select(
        "uuid", "timeline", "meeting_date", "timeline_reading"
    )
    return with_date_range(timelines_df, anchor=utc_date("meeting_date"))


def roll_up_leads_by_agency(
    agencies_df: DataFrame, staged_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Count staged and loaded leads for each agency, including all of its descendants."""
    combined_df = staged_df.select("agency_id", lit(True).alias("is_staged")).union(
        loaded_df.select("agency_id", lit(False))
    )
    direct_counts_df = combined_df.groupBy(
        without_nul("agency_id").alias("agency_id")
    ).agg(
        count_if("is_staged").alias("staged_leads"),
        count_if(~col("is_staged")).alias("loaded_leads"),
    )
    nodes_df = agencies_df.join(direct_counts_df, "agency_id", "left").withColumn(
        "family_size", lit(1)
    )
    metric_columns = ["family_size", "staged_leads", "loaded_leads"]
    return compute_subtree_totals(
        nodes_df.fillna(0, metric_columns),
        "agency_id",
        "parent_agency_id",
        metric_columns,
    )
