"""Publish and export loaded leads to downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, zeroifnull

from stagelift.errors import CountMismatchError
from stagelift.functions.times import utc_month
from stagelift.operators.counts import compute_fingerprint
from stagelift.operators.nul import strip_nul
from stagelift.sources.csv_files import read_csv, write_csv
from stagelift.sources.scratch import materialize
from stagelift.sources.versioned import VersionedTable

UNDATED = "undated"


def publish_by_month(leads_df: DataFrame, output_table: VersionedTable) -> DataFrame:
    """Write ``leads_df`` partitioned by UTC meeting month, and return a partition manifest.

    Partitions present in the input are overwritten, and all others are unchanged. The new
    partitions are read back and their row count is verified before they become visible to readers.
    """
    month = coalesce(utc_month("meeting_date"), lit(UNDATED))
    base_version = output_table.version()
    partition_dirs = output_table.write_partitions(leads_df, "month", month)
    manifest_df = (
        output_table.read_folders(partition_dirs)
        .groupBy(month.alias("month"))
        .agg(
            count("*").alias("leads"),
            count_if("is_active").alias("active_leads"),
            F.min("meeting_date").alias("first_meeting"),
            F.max("meeting_date").alias("last_meeting"),
        )
    )
    manifest_df = materialize(manifest_df, "manifest")
    (written_count,), expected_count = (
        manifest_df.agg(zeroifnull(F.sum("leads"))).first(),
        leads_df.count(),
    )
    if written_count != expected_count:
        raise CountMismatchError(
            f"Wrote {written_count} of {expected_count} leads to {output_table.name}"
        )
    output_table.publish_partitions(base_version, partition_dirs)
    return manifest_df


def export_active_csv(leads_df: DataFrame, output_dir: str) -> DataFrame:
    """Export active leads to CSV with U+0000 stripped, and return them as read back from the files.

    Raises :class:`CountMismatchError` if the round trip changes the row count or checksum.
    """
    cleaned_df = strip_nul(leads_df.where("is_active"))
    write_csv(cleaned_df, output_dir)
    exported_df = read_csv(leads_df.sparkSession, output_dir, leads_df.schema)
    expected, actual = (
        compute_fingerprint(cleaned_df)
        .union(compute_fingerprint(exported_df))
        .collect()
    )
    if expected != actual:
        raise CountMismatchError(
            f"Exported {expected} to {output_dir}, but read back {actual}"
        )
    return exported_df
