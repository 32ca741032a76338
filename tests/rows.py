"""Builders for small test inputs. All payments, customers and messages in the tests are synthetic."""

import json
import math
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk import schemas
from txrisk.model import LinearModel
from txrisk.schemas import EVENT_FIELDS, FEATURES, TRANSACTION_COLUMNS

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NOON = datetime(2022, 11, 28, 12)


def make_model(intercept: float, **weights: float) -> LinearModel:
    return LinearModel(intercept, tuple(weights.get(name, 0.0) for name in FEATURES))


# By amount alone, version 2 flags payments above 128 and version 3 those above 64.
MODEL_VERSIONS = {
    2: make_model(-4.0, tx_amount=1 / 32, terminal_id_risk_7=2.0),
    3: make_model(-4.0, tx_amount=1 / 16, is_night=0.5),
}


def make_payment(
    number, at=NOON, customer=1, terminal=1, amount=10.0, fraud=0, **overrides
) -> dict:
    values = (number, at, customer, terminal, amount, 0, 0, fraud, fraud)
    return dict(zip(TRANSACTION_COLUMNS, values)) | overrides


def arrival(number: int, payload: dict, at: datetime | None = None) -> dict:
    return {
        "arrival_id": number,
        "arrived_at": at or NOON + 10 * DAY + number * SECOND,
        **payload,
    }


def line(row: dict) -> str:
    """Format a payment as a CSV line for a raw file."""
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in TRANSACTION_COLUMNS
    )


def make_feature_row(number, ts=NOON, amount=10.0, fraud=0, **overrides) -> dict:
    double_cols = [
        name
        for name in FEATURES
        if schemas.EVENT_SCHEMA[name].dataType == schemas.DOUBLE
    ]
    features = {
        name: 0.0 if name in double_cols else int("nb_tx" in name) for name in FEATURES
    }
    keys = {"transaction_id": number, "ts": ts, "customer_id": 1, "terminal_id": 1}
    labels = {"tx_fraud": fraud, "tx_fraud_scenario": fraud}
    return keys | features | {"tx_amount": amount} | labels | overrides


def make_event_json(row: dict, without: tuple[str, ...] = (), **raw_fields: str) -> str:
    """Serialise a feature row as a JSON event. `raw_fields` overrides fields with literal JSON."""
    fields = {
        name: json.dumps(row[name], default=str) for name in EVENT_FIELDS
    } | raw_fields
    return (
        "{"
        + ", ".join(f'"{k}": {v}' for k, v in fields.items() if k not in without)
        + "}"
    )


def make_message(number: int, payload: dict | str | None, **overrides) -> dict:
    is_row = isinstance(payload, dict)
    return {
        "message_id": number,
        "msg_shard": 0,
        "msg_offset": number,
        "arrived_at": NOON + number * SECOND,
        "msg_key": str(payload["transaction_id"]) if is_row else None,
        "msg_value": make_event_json(payload) if is_row else payload,
    } | overrides


def random_payments(
    count: int, seed: int, days: int = 50, first_id: int = 1
) -> list[dict]:
    """Generate valid payments, ending around `NOON`, that often fall on each other's window boundaries.

    The keys are skewed: customer 1 and terminal 1 each have about half of the payments.
    """
    rng = random.Random(seed)

    def sample_timestamp() -> datetime:
        offset = rng.randrange(days) * DAY + rng.choice([0, 0, 1, 12, 13]) * HOUR
        return NOON - offset + rng.choice([0, 0, 0.5, 1, -1, 1800]) * SECOND

    return [
        make_payment(
            transaction_id,
            sample_timestamp(),
            customer=rng.choice([1, rng.randint(2, 9)]),
            terminal=rng.choice([1, rng.randint(2, 6)]),
            amount=rng.randint(1, 30_000) / 100,
            fraud=int(rng.random() < 0.3),
        )
        for transaction_id in range(first_id, first_id + count)
    ]


def make_training_rows(count: int, seed: int, start: datetime, days: int) -> list[dict]:
    """Generate feature rows with noisy labels that depend on amount and terminal risk."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        ts = start + rng.randrange(days * 86400) * SECOND
        row = make_feature_row(seed * 10**6 + index, ts, rng.randint(1, 25_000) / 100)
        row["is_weekend"], row["is_night"] = int(ts.weekday() > 4), int(ts.hour < 7)
        for w in (1, 7, 30):
            row[f"customer_id_nb_tx_{w}"] = 1 + rng.randrange(3 * w)
            row[f"customer_id_avg_amount_{w}"] = rng.uniform(20, 120)
            row[f"terminal_id_nb_tx_{w}"] = rng.randrange(2000 * w)
            row[f"terminal_id_risk_{w}"] = rng.random() ** 3
        margin = -5 + row["tx_amount"] / 45 + 3 * row["terminal_id_risk_7"]
        row["tx_fraud"] = int(rng.random() < 1 / (1 + math.exp(-margin)))
        rows.append(row)
    return rows


def make_df(
    spark: SparkSession, rows: list[dict], schema=schemas.TRANSACTION_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def store(
    folder: Path, rows: list[dict], schema: StructType = schemas.TRANSACTION_SCHEMA
) -> str:
    """Write `rows` to a new Parquet file in `folder` and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    # Write to a hidden file, then rename, so a stream watching the folder never reads a partial file.
    pq.write_table(_to_arrow_table(rows, schema), folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)
    return str(folder)


def write_raw_file(folder: Path, lines: list[str], line_ending: str = "\n") -> str:
    """Write `lines` to a new raw file in `folder` and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    text = "".join(raw_line + line_ending for raw_line in lines)
    (folder / f"{uuid.uuid4().hex}.txt").write_bytes(text.encode())
    return str(folder)


def model_version_rows() -> list[dict]:
    return [
        {
            "model_version": n,
            "registered_at": NOON,
            "intercept": m.intercept,
            "weights": m.weights,
        }
        for n, m in MODEL_VERSIONS.items()
    ]


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
