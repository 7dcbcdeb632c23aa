import csv

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from stagelift.sources.csv_files import read_csv, write_csv
from tests.support.awkward import TIMES
from tests.support.compare import assert_same_rows
from tests.support.rows import frame

# Synthetic edge cases for CSV writers and readers.
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    ",",
    "\r",
    "\n",
    "\r\n",
    "a\r",
    "\t",
]
EDGE_CASE_VALUES += ["#", "\ufeff", "\u2028", "\x1a", "null", "\\N", "é😀", "first"]
FIELDS = st.none() | st.text(st.sampled_from('",\\\r\n a#'), max_size=8)


@given(st.lists(st.tuples(FIELDS, st.sampled_from(TIMES), FIELDS), max_size=100))
@example(
    [(first, None, last) for first in EDGE_CASE_VALUES for last in EDGE_CASE_VALUES]
)
@example([('long "text"\n' * 200_000, ts, None) for ts in TIMES[:2]])
@example([("a", ts, None) for ts in TIMES])
def test_csv_round_trip_preserves_rows(strained_spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv") / "export")
    df = frame(strained_spark, rows, "first string, at timestamp, last string")
    write_csv(df, folder)
    assert_same_rows(read_csv(strained_spark, folder, df.schema), rows)


def test_output_is_readable_by_python_csv_and_never_overwritten(spark, tmp_path):
    values = list(filter(None, EDGE_CASE_VALUES))
    df = frame(spark, zip(values), "text string").coalesce(1)
    write_csv(df, str(tmp_path / "export"))
    with pytest.raises(AnalysisException):
        write_csv(df, str(tmp_path / "export"))
    (path,) = (tmp_path / "export").glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == values
