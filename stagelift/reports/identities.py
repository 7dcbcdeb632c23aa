"""Entity resolution for agencies, projects and companies across different ids and spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from stagelift.functions.companies import core_name, split_names
from stagelift.functions.text import has_text, normalized, trimmed, without_nul
from stagelift.operators.components import connected_components
from stagelift.operators.edit_distance import edit_distance_join
from stagelift.operators.misreadings import correct_ocr_errors, strip_separators
from stagelift.operators.nul import strip_nul
from stagelift.operators.skew import lookup_join
from stagelift.sources.scratch import materialize


def suggest_agencies(
    leads_df: DataFrame, agencies_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match agency names on leads with no known agency id to the nearest registered agency.

    ``candidates`` counts the agencies tied at the minimum edit distance. A value above 1 means the
    suggestion is ambiguous.
    """
    lead_agencies_df = leads_df.select(
        without_nul("agency_id").alias("agency_id"), "agency_name"
    )
    unmatched_df = (
        lookup_join(
            lead_agencies_df, agencies_df.select("agency_id"), ["agency_id"], "anti"
        )
        .where(has_text(trimmed("agency_name")))
        .groupBy(normalized("agency_name").alias("agency_name"))
        .agg(count("*").alias("leads"))
    )
    unmatched_df = materialize(unmatched_df, "unknown-agencies")
    registry_df = agencies_df.groupBy(
        normalized("agency_name").alias("registered_name")
    ).agg(count("*").alias("namesakes"), F.min("agency_id").alias("agency_id"))
    candidates_df = edit_distance_join(
        unmatched_df.select("agency_name"),
        registry_df.select("registered_name"),
        max_distance,
    )
    best_matches_df = (
        lookup_join(candidates_df, registry_df, ["registered_name"], "inner")
        .groupBy("agency_name", "distance")
        .agg(
            F.sum("namesakes").alias("candidates"),
            F.min("agency_id").alias("suggested_agency_id"),
        )
        .groupBy("agency_name")
        .agg(
            F.min(struct("distance", "candidates", "suggested_agency_id")).alias(
                "nearest"
            )
        )
    )
    suggestions_df = unmatched_df.join(best_matches_df, "agency_name", "left")
    return suggestions_df.select("agency_name", "leads", "nearest.*").fillna(
        {"candidates": 0}
    )


def cluster_projects(leads_df: DataFrame) -> DataFrame:
    """Assign each uuid to a cluster of uuids that describe the same project.

    Two uuids are linked if, within one agency, they share a project name or a resolution number
    containing a digit. Clusters are the connected components, identified by their smallest uuid.
    """
    keyed_df = strip_nul(leads_df, ["uuid", "agency_id"]).where(has_text("uuid"))
    resolution_number = when(
        col("resolution_number").rlike("[0-9]"), normalized("resolution_number")
    )
    match_values = array(resolution_number, normalized("project"))
    join_keys = ["agency_id", "kind", "clue"]
    match_keys_df = keyed_df.select(
        "uuid", "agency_id", posexplode(match_values).alias("kind", "clue")
    )
    match_keys_df = match_keys_df.where(has_text("agency_id") & has_text("clue"))
    # Link each uuid only to the smallest uuid with the same key: n edges instead of n^2 pairs.
    hubs_df = match_keys_df.groupBy(*join_keys).agg(
        F.min("uuid").alias("hub"), F.max("uuid").alias("last")
    )
    shared_keys_df = hubs_df.where(col("hub") != col("last")).drop("last")
    components_df = connected_components(
        lookup_join(match_keys_df, shared_keys_df, join_keys, "inner").select(
            "uuid", "hub"
        )
    )

    components_df = materialize(components_df.toDF("uuid", "component"), "clusters")
    clusters_df = components_df.groupBy("component").agg(
        F.min("uuid").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members_df = lookup_join(components_df, clusters_df, ["component"])
    return (
        keyed_df.select("uuid")
        .distinct()
        .join(members_df, "uuid", "left")
        .select(
            "uuid",
            coalesce("cluster_id", "uuid").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def resolve_companies(leads_df: DataFrame) -> DataFrame:
    """Map each distinct company ``spelling`` in the leads to its canonical company.

    Spellings are merged if they differ only in case, punctuation or legal form, or by an OCR
    error. ``company_id`` is the company's core name after OCR correction, and ``company`` is that
    name's most frequent spelling. ``relation`` classifies each spelling as ``canonical``,
    ``variant`` or ``misreading``.
    """
    spellings_df = (
        leads_df.select(explode(split_names("associated_companies")).alias("spelling"))
        .groupBy("spelling")
        .agg(count("*").alias("mentions"))
        .withColumn("name", core_name("spelling"))
        .withColumn("letters", strip_separators("name"))
    )
    spellings_df = materialize(spellings_df, "company-spellings")
    name_counts_df = spellings_df.groupBy("name").agg(
        F.sum("mentions").alias("mentions")
    )
    corrected_df = lookup_join(
        spellings_df, correct_ocr_errors(name_counts_df), ["letters"]
    ).withColumns(
        {"read_right": isnull("printed"), "letters": coalesce("printed", "letters")}
    )
    ranking_key = struct("read_right", length("name"), "mentions", "spelling", "name")
    companies_df = corrected_df.groupBy("letters").agg(
        F.max(ranking_key).alias("best"), F.sum("mentions").alias("company_mentions")
    )
    relation = (
        when(col("spelling") == col("best.spelling"), "canonical")
        .when(col("name") == col("best.name"), "variant")
        .otherwise("misreading")
    )
    return lookup_join(
        corrected_df, companies_df, ["letters"], keys_like=spellings_df
    ).select(
        "spelling",
        col("best.name").alias("company_id"),
        col("best.spelling").alias("company"),
        relation.alias("relation"),
        "mentions",
        "company_mentions",
    )
