"""Named queries that train on a dataset's loaded leads and predict values for its staged leads."""

from pyspark.sql import DataFrame, SparkSession

from stagelift.functions.text import normalized, null_if_empty
from stagelift.leads import STAGING, TARGET
from stagelift.learning.labels import DecisionList
from stagelift.learning.meeting_dates import MeetingLagModel
from stagelift.operators.nul import strip_nul
from stagelift.sources.dataset import Dataset


def learn_standard_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged lead's standardized status from its free-text status."""
    dataset = Dataset(spark, data_dir)
    target_df, staging_df = (
        strip_nul(dataset.read(name).select("uuid", "status", "status_standardized"))
        for name in (TARGET, STAGING)
    )
    train_df = target_df.withColumn("label", null_if_empty("status_standardized"))
    return DecisionList.learn(train_df, ["status"], "label", longest_phrase=3).predict(
        staging_df
    )


def learn_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged lead's sector from its project name, alongside its existing sector."""
    dataset = Dataset(spark, data_dir)
    label = null_if_empty(normalized("sector")).alias("label")
    target_df, staging_df = (
        strip_nul(dataset.read(name).select("uuid", "project", label))
        for name in (TARGET, STAGING)
    )
    return DecisionList.learn(target_df, ["project"], "label").predict(staging_df)


def learn_missing_meeting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged lead's meeting date from the lag for its agency and document type."""
    dataset = Dataset(spark, data_dir)
    predictions = MeetingLagModel.learn(dataset.read(TARGET)).predict(
        dataset.read(STAGING)
    )
    return predictions.select("uuid", "created_at", "meeting_date", "predicted_date")
