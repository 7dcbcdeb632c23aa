from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from stagelift.sources.statements import run_sql
from tests.support.compare import assert_same_rows
from tests.support.rows import CLOCK


@pytest.fixture
def tables(make_table):
    leads = make_table([("it's", CLOCK), ("other", CLOCK)], "name string, at timestamp")
    return {"leads": leads.name}


def test_values_are_bound_as_parameters_and_naive_datetimes_are_utc(any_spark, tables):
    statement = "SELECT name FROM IDENTIFIER(:leads) WHERE name = :name AND at = :at"
    params = {"name": "it's", "at": datetime(2025, 3, 3, 12)}
    assert_same_rows(run_sql(any_spark, statement, tables, params), [("it's",)])


@pytest.mark.parametrize(
    "statement", ["SELECT nope FROM IDENTIFIER(:leads)", "SELECT 1 FROM nope"]
)
def test_unknown_table_or_column_raises_and_drops_temp_views(spark, tables, statement):
    with pytest.raises(AnalysisException, match="nope"):
        run_sql(spark, statement, tables)
    assert spark.sql("SHOW VIEWS").isEmpty()


def test_table_and_parameter_name_collision_raises(spark, tables):
    with pytest.raises(ValueError, match="leads"):
        run_sql(spark, "SELECT 1", tables, {"leads": 1})
