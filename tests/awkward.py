"""Generate a small warehouse of edge-case test data. All values, including the corrupted text, are synthetic.

The data is skewed: a third of the payments belong to one customer, many with the same timestamp. Missing values,
ties, duplicates and unusual strings are far more common than in real data, so every rule is exercised several times.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from payrisk.schema import HEADER_NAMES, REQUEST_FIELDS
from tests.support import INF, NAN, make_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "missing",
    "null",
    "NA",
    "tv",
    "TV",
    "tv ",
    "télé",
    "télé",
    "～",
    "\U0001f4b8",
    'a,"b"',
    "a.b`c",
    "line\nbreak\\",
    "it's",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T10:00:60Z",
    "2025-03-01T10:00:00",
    "2025-03-01t10:00:00z",
    " 2025-03-01T10:00:00Z",
    "2025-03-01T10:00:00Z\n",
    "2025-03-01T10:00:00.5Z",
    "2025-03-01T10:00:00+18:01",
    "2025-03-01T01:00:00+18:00",
    "2024-12-31T23:45:00-00:30",
    "2024-02-29T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "2025-07-02T02:14:00Z",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "false",
    '"true"',
    '"7"',
    '"-1.5e2"',
    '" 7"',
    '"07"',
    '""',
    '"x"',
    "[]",
    '{"a":1,"a":2}',
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "7",
    '"{}"',
    "[{}]",
    "{",
    "{} {}",
    "{'trans_day': 1}",
    '{"trans_day": 1} x',
]
EDGE_CASE_CSV_FIELDS = [
    "",
    "NA",
    '"NaN"',
    "null",
    "1.5e3",
    '"12,500"',
    " 1",
    "1.0",
    "+7",
    "1e999",
    "2147483648",
    'a"b',
    '"a""b"',
]
JUNE_START = datetime(2025, 6, 1, tzinfo=UTC)
# Synthetic malformed request bodies that would parse as valid JSON if embedded in a larger document.
JSON_INJECTION_BODIES = [
    '{"trans_day":3}],"x":[1',
    '{"trans_day":3}],"complete":true} junk',
    '{}],"documents":[{"trans_day":9}',
]


def make_payment(rng: random.Random, new: bool = False) -> dict:
    def maybe_edge_case(edge_cases: list, default, probability: float = 0.15):
        return rng.choice(edge_cases) if rng.random() < probability else default

    is_hot_key = rng.random() < 1 / 3
    started_at = JUNE_START + timedelta(
        seconds=rng.randrange(30 * 86400) if new else -rng.randrange(200 * 86400)
    )
    start_time = maybe_edge_case(
        ["2025-04-01T12:00:00Z"], f"{started_at:%Y-%m-%dT%H:%M:%S}Z", 0.4 * is_hot_key
    )
    amount = maybe_edge_case(
        [0.0, -0.0, -50.0, 1000.0, 2000.0], float(int(rng.lognormvariate(6, 2))), 0.5
    )
    return {
        "transaction_id": maybe_edge_case(
            EDGE_CASE_TEXTS, f"t{rng.randrange(700)}", 0.1
        ),
        "batch_id": maybe_edge_case(EDGE_CASE_TEXTS, "b"),
        "customer_id": (
            "busy"
            if is_hot_key
            else maybe_edge_case(
                [*EDGE_CASE_TEXTS, "x" * 3000], f"c{rng.randrange(90 + 30 * new)}"
            )
        ),
        "currency_code": maybe_edge_case([None, "KES" if new else "UGX"], "UGX"),
        "country_code": maybe_edge_case([None, 254 if new else None], 256),
        "provider_id": f"ProviderId_{rng.randrange(1, 4)}",
        "product_id": f"ProductId_{rng.choice([1, 2, 10, 11 if new else 1])}",
        "product_category": maybe_edge_case(EDGE_CASE_TEXTS, "airtime", 0.4),
        "channel_id": maybe_edge_case([None if new else "ChannelId_2"], "ChannelId_1"),
        "amount": maybe_edge_case([None, NAN, INF, -INF], amount),
        "txn_value": maybe_edge_case(
            [None, NAN, INF], abs(amount) + rng.choice([0, 0, 30])
        ),
        "transaction_start_time": maybe_edge_case(EDGE_CASE_TIMESTAMPS, start_time),
        "pricing_strategy": maybe_edge_case([None], rng.choice([0, 1, 2, 2, 4])),
        "fraud_result": maybe_edge_case(
            [None, 2, -1], int(rng.random() < (0.4 if amount > 1500 else 0.1))
        ),
    }


def request_body(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_BODIES)
    names = rng.choices(
        [*REQUEST_FIELDS, "TRANS_DAY", "Value", "note"], k=rng.randrange(8)
    )
    values = [
        (
            rng.choice(EDGE_CASE_JSON_VALUES)
            if rng.random() < 0.15
            else rng.randrange(-20, 20) / 4
        )
        for _ in names
    ]
    return (
        "{"
        + ",\n".join(
            f"{json.dumps(name)} : {value}" for name, value in zip(names, values)
        )
        + "}"
    )


def make_export_files(rng: random.Random) -> dict[str, list[str]]:
    names = list(HEADER_NAMES.values())
    headers = {
        "plain.csv": names,
        "shuffled + spaced.csv": [
            f'"{name}"' for name in rng.sample(names, len(names))
        ],
        "repeated.csv": [
            "Amount",
            "Note",
            "CustomerId",
            "Amount",
            "TransactionStartTime",
            "Note",
            "",
        ],
        "miscased.csv": ["customerid", "Amount", "TransactionStartTime"],
        "unclosed.csv": ["CustomerId", "Amount", '"TransactionStartTime'],
        "blank.csv": [""],
    }
    files = {"header_only.csv": ["CustomerId,Amount,TransactionStartTime,Lonely"]}
    for name, header in headers.items():
        files[name] = [",".join(header)]
        for _ in range(60):
            num_fields = max(1, len(header) + rng.choice([0] * 8 + [-2, 1]))
            line = ",".join(
                rng.choice(EDGE_CASE_CSV_FIELDS) if rng.random() < 0.15 else "12"
                for _ in range(num_fields)
            )
            files[name].append(
                rng.choice(
                    [line] * 12 + ["", files[name][0], line + ',"open', files[name][-1]]
                )
            )
    return files


def make_tree_nodes(rng: random.Random) -> list[dict]:
    nodes = []
    for tree_no in range(6):
        for node_index in range(1, 32):
            node = {
                "node_id": 100 * tree_no + node_index,
                "tree_no": tree_no,
                "node_depth": node_index.bit_length() - 1,
                "feature": rng.choice([*REQUEST_FIELDS, "Value"]),
                "threshold": rng.choice([-1.0, 0.0, 0.0, 0.5]),
                "left_id": 100 * tree_no + 2 * node_index,
                "right_id": 100 * tree_no + 2 * node_index + 1,
                "risk_share": rng.random(),
            }
            faults = [
                {"feature": None},
                {"threshold": NAN},
                {"left_id": None},
                {"left_id": 100 * tree_no + 1},
            ]
            nodes.append(node | rng.choice([*faults, {"risk_share": NAN}, *[{}] * 25]))
    return nodes


def make_snapshot_rows(rng: random.Random) -> list[dict]:
    rows = []
    for name, age_micros, num_rows in [
        ("z old", 1, 20),
        ("a/tied", 0, 20),
        ("b=new%", 0, 200),
        ("", 5, 5),
    ]:
        for _ in range(num_rows):
            features = [
                0.1,
                1e9 + rng.random(),
                1e-9 * rng.random(),
                *(float(rng.randrange(3)) for _ in range(54)),
            ]
            invalid_features = [
                None,
                features[1:],
                [None, *features[1:]],
                [NAN, *features[1:]],
                [*features[1:], -INF],
            ]
            row = {
                "snapshot_name": name,
                "modified_at": JUNE_START
                - timedelta(microseconds=age_micros + rng.randrange(2)),
                "customer_id": rng.choice([*EDGE_CASE_TEXTS, *map(str, range(20))]),
                "features": (
                    rng.choice(invalid_features) if rng.random() < 0.1 else features
                ),
                "is_high_risk": rng.choice(
                    [None, 3, *[int(features[3] + rng.random() > 2.2)] * 20]
                ),
            }
            rows.append(row)
    keys = rng.sample(range(-(2**61), 2**61), len(rows))
    return [{"example_id": key, **row} for key, row in zip(keys, rows)]


def write_warehouse(spark: SparkSession, folder: Path) -> None:
    rng = random.Random(7)
    history = [make_payment(rng) for _ in range(600)]
    feed = [make_payment(rng, new=True) for _ in range(240)]
    history, feed = history + history[:40], feed + feed[:30]
    requests = [
        {
            "request_id": request_id,
            "received_at": JUNE_START + timedelta(minutes=7 * request_id),
            "request_body": request_body(rng),
        }
        for request_id in range(300)
    ]
    feature_names = [
        "(intercept)",
        "Value",
        "CountryCode",
        "ProductCategory_tv",
        "Unknown",
        *REQUEST_FIELDS[1:],
    ]
    model_families = [
        "LogisticRegression",
        "DecisionTree",
        "RandomForest",
        "Another",
        "randomforest",
    ]
    keys = rng.sample(range(2**62, 2**62 + 5000), len(history))
    tables = {
        "payments": [{"row_key": key, **row} for key, row in zip(keys, history)],
        "payment_feed": [
            {"received_at": JUNE_START + timedelta(hours=rng.randrange(700)), **row}
            for row in feed
        ],
        "export_lines": [
            {"file_name": name, "line_no": line_no, "line_text": line}
            for name, lines in (
                make_export_files(rng) | {"headless.csv": [None, "1,2", ""]}
            ).items()
            for line_no, line in enumerate(lines, 1)
            if line is not None
        ],
        "score_requests": requests + requests[:20] + [requests[5]] * 100,
        "feature_snapshots": make_snapshot_rows(rng),
        "holdout_scores": [
            {
                "session_no": (session_no := rng.choice([1, 1, 1, 2, 5, 7, 9])),
                "model_family": rng.choice(model_families),
                "is_high_risk": {5: 0, 7: None, 9: 1}.get(
                    session_no, rng.choice([0, 0, 1, 1, 2, None])
                ),
                "probability": (
                    0.9
                    if session_no == 9
                    else rng.choice([None, NAN, 0.0, -0.0, 0.5, 7.0, rng.random()])
                ),
            }
            for _ in range(900)
        ],
        "model_weights": [
            {
                "feature": name,
                "slot": 3 * slot,
                "weight": NAN if slot == 7 else rng.choice([-1e-4, 1e-4, 2e-4]),
            }
            for slot, name in enumerate(feature_names)
        ],
        "model_nodes": make_tree_nodes(rng),
    }
    for name, records in tables.items():
        make_table(spark, name, records).repartition(3).write.parquet(
            str(folder / f"{name}.parquet")
        )
