"""Decode broker messages that each contain one invoice line as a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    from_json,
    get,
    isnull,
    regexp_replace,
    sha2,
    try_validate_utf8,
    when,
)

from tillroll.functions.once import expand_struct_once
from tillroll.operators.cleaning import conform_to_schema
from tillroll.schema import HEADER, HEADER_TO_RAW_COLUMN, to_ddl

# Spark ignores anything after the first JSON value, so each message is wrapped in an array between
# two sentinels holding its own hash, which the message cannot contain. Anything other than a single
# value then fails to parse, adds an element or displaces a sentinel.
_ENVELOPE = '{"bodies":[{"seal":"%1$s"},%2$s,{"seal":"%1$s"}]}'
_ENVELOPE_SCHEMA = f"bodies array<struct<{to_ddl(dict.fromkeys([*HEADER, 'seal'], 'string'))}>>, broken string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Matches a numeric field value so it can be quoted. Spark would parse it as a double and lose the original text.
_NUMBER_FIELD = r'("(?<=\w")\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def decode_sales_messages(
    messages: DataFrame, value_column: str = "msg_value"
) -> DataFrame:
    """Replace the binary ``value_column`` with a ``malformed`` flag and the eight typed columns.

    A payload that is not exactly one complete UTF-8 JSON object is malformed and yields nulls.
    Numbers are read as text, so ``6`` and ``"6"`` are equivalent. Supports batch and streaming input.
    """
    passthrough_columns = [name for name in messages.columns if name != value_column]
    sentinel = sha2(value_column, 256)
    parsed = messages.select(
        *passthrough_columns,
        sentinel.alias("seal"),
        expand_struct_once(_parse_json_envelope(col(value_column), sentinel)),
    )
    is_valid_envelope = expr(
        "size(bodies) = 3 AND get(bodies, 0).seal = seal AND get(bodies, 2).seal = seal"
    )
    payloads = parsed.withColumn(
        "body", when(isnull("broken") & is_valid_envelope, get("bodies", 1))
    )
    fields = [f"body.{name}" for name in HEADER]
    return conform_to_schema(
        payloads.selectExpr(*passthrough_columns, "body IS NULL AS malformed", *fields),
        HEADER_TO_RAW_COLUMN,
    )


def _parse_json_envelope(value: Column, sentinel: Column) -> Column:
    text = regexp_replace(
        try_validate_utf8(value.cast("string")), _NUMBER_FIELD, '$1"$2"'
    )
    return from_json(
        format_string(_ENVELOPE, sentinel, text), _ENVELOPE_SCHEMA, _STRICT_JSON
    )
