"""Data sources and sinks: tables, files, streams and SQL."""

from pyspark.sql import SparkSession

from stagelift.sources.catalog import CatalogTable
from stagelift.sources.tables import ParquetFolder, Snapshot, Table
from stagelift.sources.versioned import VersionedTable

__all__ = [
    "CatalogTable",
    "ParquetFolder",
    "Snapshot",
    "Table",
    "VersionedTable",
    "open_table",
]


def open_table(spark: SparkSession, name: str) -> Table:
    """Open a table by path (any name containing a slash) or catalog name, without reading rows."""
    if "/" not in name:
        return CatalogTable(spark, name)
    versioned_table = VersionedTable(spark, name)
    return versioned_table if versioned_table.exists() else ParquetFolder(spark, name)
