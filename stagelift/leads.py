"""Table names, schemas and promotion rules for leads.

A lead is a public project extracted from a local agency's meeting documents.
"""

from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stagelift.operators.dates import DateRule
from stagelift.operators.repair import LoadRules

STAGING = "staging_leads"
TARGET = "target_leads"
DOCUMENTS = "raw_documents"
AGENCIES = "agencies"
FEED = "lead_feed"
RUN_LOG = "run_log"

# Target columns, in schema order.
TARGET_COLUMNS = (
    "resolution_number",
    "status",
    "sector",
    "project",
    "project_value",
    "timeline",
    "stakeholders",
    "source_timestamp",
    "associated_companies",
    "other_notes",
    "agency_id",
    "agency_name",
    "transcript_url",
    "title",
    "link",
    "meeting_date",
    "status_standardized",
    "pdf_url",
    "created_at",
    "modified_at",
    "uuid",
    "more_info",
    "is_active",
    "audio_gcs_path",
)

# Target-only columns and the constant values assigned to every promoted lead.
TARGET_CONSTANTS = {
    "transcript_url": None,
    "more_info": None,
    "is_active": True,
    "audio_gcs_path": None,
}

# Staging text columns, in the order reported by the NUL profile.
TEXT_COLUMNS = (
    "resolution_number",
    "status",
    "sector",
    "project",
    "project_value",
    "timeline",
    "stakeholders",
    "associated_companies",
    "other_notes",
    "title",
    "status_standardized",
    "pdf_url",
    "source_timestamp",
    "agency_id",
    "agency_name",
    "link",
    "uuid",
)

_NON_STRING_TYPES = {
    "meeting_date": TimestampType(),
    "created_at": TimestampType(),
    "modified_at": TimestampType(),
    "is_active": BooleanType(),
}

STAGING_COLUMNS = tuple(name for name in TARGET_COLUMNS if name not in TARGET_CONSTANTS)
TARGET_SCHEMA = StructType(
    [
        StructField(name, _NON_STRING_TYPES.get(name, StringType()))
        for name in TARGET_COLUMNS
    ]
)
STAGING_SCHEMA = StructType([TARGET_SCHEMA[name] for name in STAGING_COLUMNS])

MEETING_DATE_RULE = DateRule(
    key="pdf_url",
    date="meeting_date",
    source_key="uploaded_gcs_path",
    source_date="pdf_date",
)
LEAD_RULES = LoadRules(
    MEETING_DATE_RULE, TEXT_COLUMNS, STAGING_COLUMNS, TARGET_CONSTANTS
)
