"""CSV reads and writes that round-trip losslessly, provided no string contains U+0000."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelift.functions.text import NUL

# Multiline CSV files are not splittable, so limit each file to a size one task can read.
ROWS_PER_FILE = 500_000

# Quotes are doubled as in RFC 4180. An explicit line separator preserves a CR inside a field.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a directory that must not already exist.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed record."""
    # The reader also parses "" as null by default. A null marker no field contains prevents that.
    options = {
        "multiLine": True,
        "nullValue": NUL,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
