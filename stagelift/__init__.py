"""Repair staged records and promote them into a target table using Spark."""

from stagelift.leads import LEAD_RULES
from stagelift.operators.dates import DateRule
from stagelift.operators.repair import LoadRules
from stagelift.plans.promotion import Promotion, PromotionReport, promote
from stagelift.plans.resumable import ResumablePromotion
from stagelift.plans.status import table_status
from stagelift.session import build_session
from stagelift.sources import (
    CatalogTable,
    ParquetFolder,
    Table,
    VersionedTable,
    open_table,
)
from stagelift.sources.statements import run_sql

__all__ = [
    "LEAD_RULES",
    "CatalogTable",
    "DateRule",
    "LoadRules",
    "ParquetFolder",
    "Promotion",
    "PromotionReport",
    "ResumablePromotion",
    "Table",
    "VersionedTable",
    "build_session",
    "open_table",
    "promote",
    "run_sql",
    "table_status",
]
