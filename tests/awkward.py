"""Generate a small dataset with a high rate of edge cases.

All data is synthetic, and lines and messages are deliberately corrupted. The data is skewed: one
customer, one terminal, one transaction id and one shard each account for a large share of the
rows. Many timestamps fall exactly on a window or period boundary.
"""

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

from tests.rows import (
    DAY,
    HOUR,
    NOON,
    SECOND,
    arrival,
    make_event_json,
    make_training_rows,
    line,
    make_message,
    random_payments,
    store,
    model_version_rows,
)
from txrisk.schemas import EVENT_FIELDS, FEATURES, TRANSACTION_COLUMNS
from txrisk.sources.dataset import TABLE_SCHEMAS

BIG_ID = 2**53 + 1
PERIOD_BOUNDARIES = [
    datetime(2022, month, day)
    for month, day in [(10, 5), (11, 4), (11, 5), (11, 26), (12, 3), (12, 4)]
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{",
    '{"transaction_id": 1, "ts"',
    "[]",
    "[{}]",
    "7",
    "null",
    "{}",
]
EDGE_CASE_NUMBERS = [
    "null",
    '"12"',
    "4.0",
    "4.5",
    '"NaN"',
    '"many"',
    "[1]",
    '{"a": 1}',
    "-3",
    '""',
]
EDGE_CASE_TIMESTAMPS = [
    "null",
    '"2022-11-31 10:00:00"',
    '"2022-11-30 24:00:00"',
    '"2022-11-30T10:00:00.123456+03:00"',
    '"2022-11-30T23:59:59.999Z"',
    '"yesterday"',
]
EDGE_CASE_CELLS = [
    "",
    "Err",
    "1.5",
    "-1",
    "0",
    "+7",
    "99999999999999999999",
    "2022-02-30 10:00:00",
]


def write_dataset(data_dir: Path) -> Path:
    rng = random.Random(0)
    feature_rows = _feature_rows(rng)
    recent_rows = [row for row in feature_rows if row["ts"] > NOON - 6 * DAY]
    tables = {
        "card_transactions": _make_dirty_rows(
            rng, random_payments(500, 1, days=60, first_id=BIG_ID)
        ),
        "tx_arrivals": _arrivals(rng),
        "tx_file_lines": _lines(rng),
        "feature_rows": feature_rows,
        "scoring_messages": _messages(rng, recent_rows),
        "predict_requests": _requests(rng, recent_rows),
        "model_versions": model_version_rows(),
        "run_metrics": _metrics(rng),
        "scoring_quarantine": _quarantine_rows(rng),
    }
    unsent_messages = _messages(rng, feature_rows)[:50]
    tables["scoring_results"] = _result_messages(
        rng, tables["scoring_messages"] + unsent_messages
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            store(data_dir / f"{name}.parquet", rows[part::3], TABLE_SCHEMAS[name])
    return data_dir


def _make_dirty_rows(rng: random.Random, valid_rows: list[dict]) -> list[dict]:
    overrides = [
        *[{name: None} for name in TRANSACTION_COLUMNS],
        *[
            {"tx_amount": amount}
            for amount in (nan, 0.0, -0.0, -5.0, 0.001, 1e15, 77.0)
        ],
        *[{"customer_id": customer} for customer in (0, -1, 2)],
        *[{"terminal_id": terminal} for terminal in (0, -1)],
        *[{"tx_fraud": label} for label in (0, 1, 2)],
        {"tx_datetime": datetime(1969, 12, 31, 23, 59, 59)},
        {"tx_datetime": NOON - 70 * DAY},
        {"tx_time_days": -1},
        {},
    ]
    duplicates = [
        rng.choice(valid_rows) | rng.choice(overrides)
        for _ in range(len(valid_rows) // 2)
    ]
    hot_key_rows = [
        rng.choice(valid_rows) | {"transaction_id": BIG_ID}
        for _ in range(len(valid_rows) // 2)
    ]
    return valid_rows + duplicates + hot_key_rows


def _arrivals(rng: random.Random) -> list[dict]:
    corrected_rows = random_payments(40, 2, days=20, first_id=BIG_ID + 100)
    new_rows = random_payments(80, 3, days=12, first_id=BIG_ID + 1000)
    return [
        arrival(arrival_id, row, NOON + rng.randrange(-3, 12) * DAY)
        for arrival_id, row in enumerate(
            _make_dirty_rows(rng, corrected_rows + new_rows)
        )
    ]


def _lines(rng: random.Random) -> list[dict]:
    texts = [
        "",
        "   ",
        "# " + ",".join(TRANSACTION_COLUMNS),
        ",".join(TRANSACTION_COLUMNS),
        ",,",
    ]
    for row in _make_dirty_rows(rng, random_payments(200, 4, first_id=BIG_ID)):
        ts = row["tx_datetime"] and row["tx_datetime"].replace(microsecond=0)
        text = line(row | {"tx_datetime": ts})
        cells = text.split(",")
        cells[rng.randrange(9)] = rng.choice(EDGE_CASE_CELLS)
        corrupted_lines = [
            ",".join(cells),
            text.replace(" 00:", " 24:"),
            text.rsplit(",", 3)[0],
            "#" + text,
            text + ',"Größe # 大',
        ]
        texts.append(rng.choice(corrupted_lines) if rng.random() < 0.4 else text)
    return [
        {
            "line_id": n,
            "file_name": f"{n % 3}.txt",
            "line_no": n // 3 + 1,
            "line_text": text,
        }
        for n, text in enumerate(texts)
    ]


def _feature_rows(rng: random.Random) -> list[dict]:
    overrides = [
        *[{name: None} for name in (*FEATURES, "tx_fraud", "tx_fraud_scenario")],
        *[{"tx_amount": amount} for amount in (nan, inf, -inf, 1e5, -1e5)],
        *[
            {"ts": boundary + offset * SECOND}
            for boundary in PERIOD_BOUNDARIES
            for offset in (-1, 0, 1)
        ],
        {"terminal_id_risk_7": -1.0},
        {"tx_fraud": 2},
    ]
    rows = make_training_rows(900, 5, datetime(2022, 9, 30), days=68)
    shared_features = {name: rows[0][name] for name in FEATURES}
    for row in rows:
        row["customer_id"] = rng.choice([1, rng.randrange(2, 60)])
        row["tx_fraud_scenario"] = row["tx_fraud"] * rng.randint(1, 4)
        row |= rng.choice([shared_features, {}, rng.choice(overrides)])
    return rows


def _event(rng: random.Random, rows: list[dict]) -> tuple[dict, str | None]:
    row = rng.choice(rows) | {"tx_amount": float(rng.randint(1, 250))}
    row |= rng.choice([{}, {}, {"transaction_id": BIG_ID}])
    corrupted_payloads = [
        rng.choice(MALFORMED_PAYLOADS),
        make_event_json(row)[: rng.randrange(400)],
        make_event_json(row, without=tuple(rng.sample(EVENT_FIELDS, 2))),
        make_event_json(row, **{rng.choice(FEATURES): rng.choice(EDGE_CASE_NUMBERS)}),
        make_event_json(
            row, transaction_id=f'"{BIG_ID}"', is_night=rng.choice(EDGE_CASE_NUMBERS)
        ),
        make_event_json(row, ts=rng.choice(EDGE_CASE_TIMESTAMPS)),
        make_event_json(row, is_weekend=str(2**31)),
        make_event_json(row, extra='{"tx_amount": "大"}', TX_FRAUD="5").replace(
            ", ", ",\n"
        ),
    ]
    return row, (
        rng.choice(corrupted_payloads) if rng.random() < 0.5 else make_event_json(row)
    )


def _messages(rng: random.Random, rows: list[dict]) -> list[dict]:
    messages, offsets = [], [0, 5, 2**40]
    for message_id in range(500):
        (row, payload), shard = _event(rng, rows), rng.choice([0, 0, 1, 2])
        offsets[shard] += rng.choice([1, 1, 1, 1, 2, 1000])
        position = {"msg_shard": shard, "msg_offset": offsets[shard]}
        key = rng.choice([str(row["transaction_id"])] * 5 + [None, "007"])
        arrived_at = NOON + rng.randrange(12) * 12 * HOUR
        messages.append(
            make_message(
                message_id, payload, msg_key=key, arrived_at=arrived_at, **position
            )
        )
    return messages


def _result_messages(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Build scoring results that reuse the input payloads, since only a result's id is read."""
    latencies = [-HOUR, SECOND * 0, SECOND * 0.0019, 7 * SECOND, HOUR, 13 * HOUR]
    return [
        message
        | {
            "result_id": result_id,
            "published_at": message["arrived_at"] + rng.choice(latencies),
        }
        for result_id, message in enumerate(rng.choices(messages, k=520))
    ]


def _quarantine_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "quarantine_id": quarantine_id,
            "message_id": rng.choice([None, 7, rng.randrange(600), rng.randrange(600)]),
            "quarantined_at": NOON,
        }
        for quarantine_id in range(160)
    ]


def _requests(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "received_at": NOON + rng.randrange(400) * 7.5 * SECOND,
            "request_body": _event(rng, rows)[1],
        }
        for request_id in range(400)
    ]


def _metrics(rng: random.Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            "run_id": f"run {rng.randrange(8)}",
            "experiment": rng.choice(["train", "validate"]),
            "metric_name": rng.choice(["ROC-test", "roc-test", "ROC-test "]),
            "metric_value": rng.choice([rng.random()] * 4 + [nan, inf]),
            "logged_at": NOON + rng.randrange(6) * HOUR,
        }
        for entry_id in range(90)
    ]
