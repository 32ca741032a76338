"""JSON serialization, parsing and validation for event messages and requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions import clock
from txrisk.operators.scoring import has_value_sql
from txrisk.schemas import (
    BIGINT,
    DOUBLE,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    RESULT_SCHEMA,
    STRING,
    struct,
)

_WRITE_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}
_MILLIS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_MICROS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_NUMBER_TYPES = {
    field.name: field.dataType for field in EVENT_SCHEMA if field.name != "ts"
}
_DOUBLE_FIELDS = [name for name, dtype in _NUMBER_TYPES.items() if dtype == DOUBLE]
_INTEGER_FIELDS = [name for name in _NUMBER_TYPES if name not in _DOUBLE_FIELDS]

# Spark accepts a bare number or date as a timestamp, so read `ts` as a string and validate it here.
_TYPED_SCHEMA = struct(ts=STRING, **_NUMBER_TYPES, _fault=STRING)
_STRING_SCHEMA = struct(**dict.fromkeys(EVENT_FIELDS, STRING), _fault=STRING)

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_WHOLE_NUMBER_PATTERN = r"^([+-]?\d++)(\.0*+)?\z"
_DECIMAL_IN_INTEGER_FIELD_PATTERN = (
    rf'("(?:{"|".join(_INTEGER_FIELDS)})"\s*:\s*)(-?(?:0|[1-9]\d*+)\.\d++)(?![eE])'
)


def to_messages(rows: DataFrame) -> DataFrame:
    """Serialize each event to a JSON `value`, with its transaction ID as the `key`."""
    return _to_keyed_messages(rows, EVENT_SCHEMA, _MILLIS_TIMESTAMP_FORMAT)


def to_result_messages(scored_df: DataFrame) -> DataFrame:
    """Serialize scored events to keyed `RESULT_SCHEMA` messages with microsecond timestamps."""
    fraud_prob = F.col("fraud_probability")
    results_df = scored_df.withColumn(
        "probability", F.array(1 - fraud_prob, fraud_prob)
    )
    return _to_keyed_messages(results_df, RESULT_SCHEMA, _MICROS_TIMESTAMP_FORMAT)


def from_result_messages(messages_df: DataFrame) -> DataFrame:
    """Deserialize result messages into columns, keeping the raw `key` and `value`."""
    result = F.from_json("value", RESULT_SCHEMA, {"timeZone": "UTC"})
    return messages_df.select("key", "value", F.inline(F.array(result))).select(
        "key",
        "value",
        "transaction_id",
        "ts",
        "tx_fraud",
        F.get("probability", 1).alias("fraud_probability"),
        "prediction",
    )


def request_body() -> Column:
    """Build the JSON request body for the prediction service, with `ts` in UTC and no offset."""
    fields = [clock.format_utc(f).alias(f) if f == "ts" else f for f in EVENT_FIELDS]
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse and validate the event in `msg_value` with strict numeric types.

    Adds the event fields (null if missing or of the wrong type), `valid` (true if all fields are
    present and finite) and, for invalid rows, `faults`: an array of (`field_name`, `error_kind`)
    in field order. `error_kind` is 'missing' or 'ill_typed' for a field error, or 'malformed',
    with a null field name, if the payload is not a JSON object.
    """
    return _decode(messages_df, "msg_value", convert=False)


def decode_requests(requests_df: DataFrame) -> DataFrame:
    """Parse `request_body` like `decode_messages`, coercing numeric strings and integral floats."""
    return _decode(requests_df, "request_body", convert=True)


def with_transaction_id(df: DataFrame) -> DataFrame:
    """Add `transaction_id` from `msg_value`; null unless it is a JSON object with an integer ID."""
    parsed = F.from_json(
        "msg_value", struct(transaction_id=BIGINT, _fault=STRING), _READ_OPTIONS
    )
    transaction_id = F.expr("IF(_named._fault IS NULL, _named.transaction_id, NULL)")
    return (
        _with_columns_evaluated_once(df, _named=parsed)
        .withColumn("transaction_id", transaction_id)
        .drop("_named")
    )


def get_invalid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw payload and first error."""
    first_error = F.get("faults", 0)
    reason = F.when(F.col("msg_value").isNull(), "no_value").otherwise(
        first_error.error_kind
    )
    return decoded_df.filter("NOT valid").select(
        "message_id",
        "msg_key",
        "msg_value",
        reason.alias("reason"),
        first_error.field_name.alias("field_name"),
    )


def _to_keyed_messages(
    rows: DataFrame, schema: StructType, ts_format: str
) -> DataFrame:
    value = F.to_json(
        F.struct(*schema.names), {**_WRITE_OPTIONS, "timestampFormat": ts_format}
    )
    return rows.select(
        F.col("transaction_id").cast("string").alias("key"), value.alias("value")
    )


def _decode(rows: DataFrame, json_col: str, convert: bool) -> DataFrame:
    # Quote decimals in integer fields so the parser does not read them as doubles and lose digits.
    quoted_json = (
        F.regexp_replace(json_col, _DECIMAL_IN_INTEGER_FIELD_PATTERN, '$1"$2"')
        if convert
        else json_col
    )

    # Valid JSON is parsed once. Only corrupt records are parsed again, with an all-string schema,
    # to distinguish malformed JSON from a field type mismatch.
    parsed_df = _with_columns_evaluated_once(
        rows, _typed=F.from_json(json_col, _TYPED_SCHEMA, _READ_OPTIONS)
    )
    parsed_strings = F.from_json(quoted_json, _STRING_SCHEMA, _READ_OPTIONS)
    parsed_df = _with_columns_evaluated_once(
        parsed_df,
        _text=F.when(F.col("_typed._fault").isNotNull(), parsed_strings),
        _ts=_to_timestamp(F.col("_typed.ts")),
    )
    values = {name: f"_typed.{name}" for name in EVENT_FIELDS} | {"ts": "_ts"}
    if convert:
        has_parse_error = F.col("_text").isNotNull()
        groups = {
            "_integers": (_INTEGER_FIELDS, _to_integer),
            "_doubles": (_DOUBLE_FIELDS, _to_double),
        }
        converted_cols = {}
        for group, (names, converter) in groups.items():
            raw_values = F.array(*[f"_text.{name}" for name in names])
            converted_cols[group] = F.when(
                has_parse_error, F.transform(raw_values, converter)
            )
            for i, name in enumerate(names):
                dtype = _NUMBER_TYPES[name].simpleString()
                values[name] = (
                    f"coalesce({values[name]}, try_cast(get({group}, {i}) AS {dtype}))"
                )
        parsed_df = _with_columns_evaluated_once(parsed_df, **converted_cols)

    is_object = "(_typed IS NOT NULL AND _text._fault IS NULL)"
    field_exprs = [
        f"IF({is_object}, {value}, NULL) AS {name}" for name, value in values.items()
    ]
    malformed_sql = "struct(string(NULL) AS field_name, 'malformed' AS error_kind)"
    errors_sql = f"""CASE
        WHEN NOT {is_object} THEN array({malformed_sql})
        WHEN NOT valid THEN array_compact(array({", ".join(map(_field_error_sql, EVENT_FIELDS))}))
        END AS faults"""
    return (
        parsed_df.selectExpr("*", *field_exprs)
        .withColumn("valid", F.expr(" AND ".join(map(has_value_sql, EVENT_FIELDS))))
        .select(*rows.columns, *EVENT_FIELDS, "valid", F.expr(errors_sql))
    )


def _field_error_sql(field: str) -> str:
    """Build SQL that returns a parsed field's validation error, or null if the field is valid."""
    error_kind = (
        f"IF(_typed.{field} IS NULL AND _text.{field} IS NULL, 'missing', 'ill_typed')"
    )
    error_struct = f"struct('{field}' AS field_name, {error_kind} AS error_kind)"
    return f"IF({has_value_sql(field)}, NULL, {error_struct})"


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so the optimizer does not duplicate them in filters."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased_cols))))


def _to_timestamp(text: Column) -> Column:
    with_timezone = F.when(
        text.rlike(rf"{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    )
    return with_timezone.when(
        text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def _to_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _to_integer(text: Column) -> Column:
    """Parse an integer, casting plain digits directly to bigint so IDs above 2**53 stay exact."""
    number = F.when(text.rlike("[eE]"), _to_double(text))
    return F.when(
        text.rlike(_WHOLE_NUMBER_PATTERN),
        F.regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1).try_cast("bigint"),
    ).when(
        (number == F.rint(number)) & (F.abs(number) < 2.0**53),
        number.try_cast("bigint"),
    )
