import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stagelift.errors import SchemaMismatchError
from stagelift.operators.conform import conform_to_schema
from stagelift.operators.counts import Reconciliation, compute_fingerprint, verdict
from tests.support.compare import assert_same_rows
from tests.support.rows import frame

# (staged row count, target count before load, target count after load, expected verdict)
RECONCILIATION_CASES = [
    (5, 10, 15, "matched"),
    (0, 10, 10, "matched"),
    (5, 10, 14, "mismatch"),
    (5, 10, 16, "mismatch"),
    (5, 10, 8, "mismatch"),
    (None, 10, 15, "unverifiable"),
    (5, None, 15, "unverifiable"),
    (5, 10, None, "unverifiable"),
]


@pytest.fixture
def target(spark):
    return StructType.fromDDL(
        "a string, flag boolean, b string, size bigint, note timestamp"
    )


def test_conform_matches_columns_by_name_and_casts_to_target_types(spark, target):
    df = frame(
        spark, [(1, "B", "A", False)], "size int, b string, a string, flag boolean"
    )
    actual = conform_to_schema(df, target, ["a", "b", "size"], {"flag": True})
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString()) for field in target
    ]
    assert_same_rows(actual, [("A", True, "B", 1, None)])


def test_conform_rejects_missing_columns_and_unsafe_casts(spark, target):
    df = frame(spark, [], "a string, size string, extra string")
    with pytest.raises(SchemaMismatchError, match="'b'"):
        conform_to_schema(df, target, ["a", "b"], {})
    with pytest.raises(SchemaMismatchError, match="'extra'"):
        conform_to_schema(df, target, ["a", "extra"], {})
    with pytest.raises(AnalysisException):
        conform_to_schema(df, target, ["size"], {})


@pytest.mark.parametrize(
    ("staged", "before", "after", "expected"), RECONCILIATION_CASES
)
def test_reconciliation_verdict_for_single_load(staged, before, after, expected):
    assert Reconciliation(staged, before, after).verdict == expected


def test_verdict_column_matches_reconciliation_verdicts(spark):
    loads_df = frame(
        spark,
        [load[:3] for load in RECONCILIATION_CASES],
        "staged long, before long, after long",
    )
    actual = loads_df.withColumn(
        "verdict", verdict(col("staged"), col("after") - col("before"))
    )
    assert_same_rows(actual, RECONCILIATION_CASES)


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def get_fingerprint(*rows):
        return compute_fingerprint(frame(spark, rows, "a string, b string")).first()

    left, right = ("x", None), (None, "x")
    assert get_fingerprint(left, right) == get_fingerprint(right, left)
    assert (
        len(
            {
                get_fingerprint(left, left),
                get_fingerprint(right, right),
                get_fingerprint(left, right),
                get_fingerprint(),
            }
        )
        == 4
    )
