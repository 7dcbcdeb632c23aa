"""Strict decoding of JSON messages into string and timestamp columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stagelift.errors import SchemaMismatchError

LOADED = "loaded"
BAD_JSON = "bad_json"
BAD_TIME = "bad_time"

_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Captures everything up to the next number outside a string, and then the number itself.
_NEXT_NUMBER = (
    rf"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?=\s*+[,\]}}])"""
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def decode_messages(
    df: DataFrame, schema: StructType, payload: str = "payload"
) -> DataFrame:
    """Parse each message's JSON payload, adding ``outcome`` and the columns of ``schema``.

    The outcome is ``bad_json`` unless the payload is exactly one JSON object, ``bad_time`` if a
    timestamp field is not a valid ``YYYY-MM-DDThh:mm:ss[.ffffff]Z`` timestamp, and ``loaded``
    otherwise. Each column takes the last top-level field with its exact name, and non-string
    values are kept as JSON text. All parsed columns are null for invalid messages. Payloads never
    raise errors, but nesting over 1,000 levels exceeds Spark's parser limit and gives ``bad_json``.
    """
    timestamp_cols = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    if unsupported := set(schema.names) - {*timestamp_cols, *string_cols}:
        raise SchemaMismatchError(
            f"Columns {sorted(unsupported)} are neither text nor timestamps"
        )

    # Spark would reformat 12500000.50 as 1.25000005E7 and reject very long numbers. Parse numbers
    # as strings wrapped in markers that cannot occur in the payload, then strip the markers.
    marker = concat(lit("#"), F.hex(xxhash64(payload)), lit("#"))
    quoted = regexp_replace(
        payload, _NEXT_NUMBER, format_string('$1"%s$2%s"', marker, marker)
    )
    pattern = format_string('"?%s([^#]*+)%s"?', marker, marker)
    parse_exprs = {
        "_members": _parse_json_object(quoted, schema.names),
        "_mark": marker,
        "_marked": pattern,
    }

    def strip_markers(text: Column) -> Column:
        stripped = regexp_replace(text, col("_marked"), "$1")
        return when(text.contains(col("_mark")), stripped).otherwise(text)

    value_exprs = {
        "_texts": transform(_fields_to_array("_members", string_cols), strip_markers),
        "_times": transform(
            _fields_to_array("_members", timestamp_cols), _parse_timestamp
        ),
    }
    raw_timestamp_count = size(
        array_compact(_fields_to_array("_members", timestamp_cols))
    )
    outcome = (
        when(isnull("_members"), BAD_JSON)
        .when(size(array_compact("_times")) < raw_timestamp_count, BAD_TIME)
        .otherwise(LOADED)
    )
    output_exprs = {
        name: f"if(outcome = '{LOADED}', {array_col}[{position}], NULL) AS `{name}`"
        for array_col, names in (("_texts", string_cols), ("_times", timestamp_cols))
        for position, name in enumerate(names)
    }
    decoded_df = (
        df.withColumns(parse_exprs)
        .withColumns(value_exprs)
        .withColumn("outcome", outcome)
    )
    return decoded_df.selectExpr("*", *map(output_exprs.get, schema.names)).drop(
        *parse_exprs, *value_exprs
    )


def _parse_json_object(payload: Column, names: list[str]) -> Column:
    """Parse the named fields into a struct of strings, or null unless given exactly one object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    payload is wrapped in an array whose second element is a sentinel holding the payload's hash.
    The parser reaches the sentinel only if there is no trailing content.
    """
    digest = xxhash64(payload).cast("string")
    wrapped = concat(
        lit("["), payload, lit(f',{{"{_SENTINEL_FIELD}":"'), digest, lit('"}]')
    )
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, _SENTINEL_FIELD)]
    )

    def extract_single_object(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & (get(elements, 1)[_SENTINEL_FIELD] == digest)
        return when(is_valid, get(elements, 0))

    # Passing the parsed array through a lambda keeps Spark from reparsing it for each reference.
    parsed = from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
    return transform(array(parsed), extract_single_object)[0]


def _fields_to_array(struct_col: str, names: list[str]) -> Column:
    return expr("array(" + ", ".join(f"{struct_col}.`{name}`" for name in names) + ")")


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp"))
