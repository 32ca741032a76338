"""Schemas for all tables and messages exchanged between jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Card transaction columns, in the same order as in the raw files.
_TRANSACTION_TYPES = {
    "transaction_id": BIGINT,
    "tx_datetime": TIMESTAMP,
    "customer_id": BIGINT,
    "terminal_id": BIGINT,
    "tx_amount": DOUBLE,
    "tx_time_seconds": BIGINT,
    "tx_time_days": BIGINT,
    "tx_fraud": BIGINT,
    "tx_fraud_scenario": BIGINT,
}

# Model features, in the same order as the model weights.
_FEATURE_TYPES = {
    "tx_amount": DOUBLE,
    "is_weekend": INT,
    "is_night": INT,
    "customer_id_nb_tx_1": BIGINT,
    "customer_id_avg_amount_1": DOUBLE,
    "customer_id_nb_tx_7": BIGINT,
    "customer_id_avg_amount_7": DOUBLE,
    "customer_id_nb_tx_30": BIGINT,
    "customer_id_avg_amount_30": DOUBLE,
    "terminal_id_nb_tx_1": BIGINT,
    "terminal_id_risk_1": DOUBLE,
    "terminal_id_nb_tx_7": BIGINT,
    "terminal_id_risk_7": DOUBLE,
    "terminal_id_nb_tx_30": BIGINT,
    "terminal_id_risk_30": DOUBLE,
}

TRANSACTION_SCHEMA = struct(**_TRANSACTION_TYPES)
TRANSACTION_COLUMNS = tuple(_TRANSACTION_TYPES)
FEATURES = tuple(_FEATURE_TYPES)

# Payload of a scoring message or prediction request.
EVENT_SCHEMA = struct(
    transaction_id=BIGINT, ts=TIMESTAMP, **_FEATURE_TYPES, tx_fraud=INT
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

# Payload published by the stream scorer; `probability` is [genuine, fraud].
RESULT_SCHEMA = struct(
    transaction_id=BIGINT,
    ts=TIMESTAMP,
    tx_fraud=INT,
    probability=ArrayType(DOUBLE),
    prediction=DOUBLE,
)

KEYED_MESSAGE_SCHEMA = struct(key=STRING, value=STRING)

# A message with its shard and offset in the topic.
DELIVERED_MESSAGE_SCHEMA = struct(
    message_id=BIGINT,
    msg_shard=INT,
    msg_offset=BIGINT,
    arrived_at=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
)

# A result with its shard and offset in the result topic, and an entry in the scorer's quarantine.
PUBLISHED_RESULT_SCHEMA = struct(
    result_id=BIGINT,
    msg_shard=INT,
    msg_offset=BIGINT,
    published_at=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
)
QUARANTINE_ENTRY_SCHEMA = struct(
    quarantine_id=BIGINT, message_id=BIGINT, quarantined_at=TIMESTAMP
)

FILE_LINE_SCHEMA = struct(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)
ARRIVAL_SCHEMA = struct(arrival_id=BIGINT, arrived_at=TIMESTAMP, **_TRANSACTION_TYPES)
SCORED_ARRIVAL_SCHEMA = struct(
    arrival_id=BIGINT,
    arrived_at=TIMESTAMP,
    **(_TRANSACTION_TYPES | _FEATURE_TYPES),
    fraud_probability=DOUBLE,
    prediction=DOUBLE,
)
REQUEST_SCHEMA = struct(request_id=BIGINT, received_at=TIMESTAMP, request_body=STRING)

FEATURE_ROW_SCHEMA = struct(
    transaction_id=BIGINT,
    ts=TIMESTAMP,
    customer_id=BIGINT,
    terminal_id=BIGINT,
    **_FEATURE_TYPES,
    tx_fraud=BIGINT,
    tx_fraud_scenario=BIGINT,
)

# `source` identifies the run or micro-batch that published the version, if known.
# A version has either an intercept and weights, or the path to a saved MLlib pipeline in `stages`.
MODEL_VERSION_SCHEMA = struct(
    model_version=BIGINT,
    registered_at=TIMESTAMP,
    intercept=DOUBLE,
    weights=ArrayType(DOUBLE),
    source=STRING,
    stages=STRING,
)

METRIC_ENTRY_SCHEMA = struct(
    entry_id=BIGINT,
    run_id=STRING,
    experiment=STRING,
    metric_name=STRING,
    metric_value=DOUBLE,
    logged_at=TIMESTAMP,
)
