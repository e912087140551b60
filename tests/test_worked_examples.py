"""Test queries on a small synthetic warehouse against results computed by hand or with NumPy."""

import json
import math
from datetime import UTC, date, datetime
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payrisk.models.scorecard import fit_scorecard
from payrisk.models.validation import backtest_scorecard
from payrisk.operators.temporal import TimeParts
from payrisk.queries import evidence, features, training
from payrisk.schema import BASELINE_FEATURES
from tests.support import (
    assert_same_rows,
    make_payments,
    make_table,
    compute_pairwise_auc,
)

AMOUNTS = [1, 10, 10, 100, 10_000, -10]
VALUES = [1, 12, 10, 90, 9000, None]
TRANSACTION_TIMESTAMPS = [
    "2025-05-30T10:00:00Z",
    "2025-06-01T01:30:00+03:00",
    "2025-05-01T10:59:59Z",
]
TRANSACTION_TIMESTAMPS += ["soon", "2024-07-02T02:13:00Z", None]
DAY, COUNT, UGX = (
    BASELINE_FEATURES.index(name)
    for name in ("trans_day", "trans_count", "CurrencyCode_UGX")
)
LN3 = math.log(3)


def make_example(day: float, count: float, ugx: float, label: int) -> dict:
    feature_values = [
        {DAY: day, COUNT: count, UGX: ugx}.get(slot, 0.0) for slot in range(57)
    ]
    snapshot_metadata = {
        "snapshot_name": "only",
        "modified_at": datetime(2025, 1, 1, tzinfo=UTC),
    }
    return snapshot_metadata | {"features": feature_values, "is_high_risk": label}


def predict_reference_tree(day: float = 0, count: float = 0) -> float:
    return 0.1 if day <= 1 else 0.4 if count <= 2 else 0.9


def split(depth: int, feature: str, threshold: float, left: int) -> dict:
    return {
        "node_depth": depth,
        "feature": feature,
        "threshold": threshold,
        "left_id": left,
        "right_id": left + 1,
    }


EXAMPLES = [(1, 1, 1, 0), (1, 2, 1, 0), (1, 3, 0, 0), (1, 4, 0, 1)]
EXAMPLES += [(2, 1, 0, 0), (2, 2, 1, 1), (2, 5, 1, 1), (2, 9, 0, 1)]
REQUESTS = [(1, 0), (2, 3), (2, 1), (5, 9)]
SCORES = [(1, 0.95), (1, 0.75), (0, 0.72), (1, 0.35), (0, 0.15)]
TABLES = {
    "payments": [
        {
            "transaction_id": f"t{n}",
            "customer_id": customer_id,
            "amount": amount,
            "txn_value": value,
        }
        | {
            "transaction_start_time": timestamp,
            "channel_id": channel,
            "fraud_result": fraud_label,
        }
        for n, (
            customer_id,
            amount,
            value,
            timestamp,
            channel,
            fraud_label,
        ) in enumerate(
            zip(
                [*"aaabc", None],
                AMOUNTS,
                VALUES,
                TRANSACTION_TIMESTAMPS,
                ["web"] * 3 + ["app"] * 3,
                [0, 1, None, 0, 0, 0],
            )
        )
    ],
    "payment_feed": [
        {
            "customer_id": customer_id,
            "channel_id": channel,
            "transaction_start_time": "2025-07-01T00:00:00Z",
        }
        for customer_id, channel in zip("aabz", ["web", "app", "app", "shop"])
    ],
    "export_lines": [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in {
            "a.csv": [
                "CustomerId,Amount,TransactionStartTime,note,Note,note",
                'c,1,,"x,y",NA,2',
                "",
                "c,2.5",
            ],
            "b.csv": ["Amount", "7"],
        }.items()
        for line_no, line in enumerate(lines, 1)
    ],
    "feature_snapshots": [make_example(*row) for row in EXAMPLES],
    "score_requests": [
        {"request_body": json.dumps({"trans_day": day, "trans_count": n})}
        for day, n in REQUESTS
    ],
    "holdout_scores": [
        {
            "session_no": session,
            "model_family": family,
            "is_high_risk": label * (session > 1),
            "probability": score,
        }
        for session, family in [
            (1, "DecisionTree"),
            (2, "RandomForest"),
            (2, "DecisionTree"),
        ]
        for label, score in SCORES
    ],
    "model_weights": [
        {
            "feature": name,
            "slot": slot,
            "weight": {"(intercept)": -3, "trans_day": 1, "trans_count": 0.75}.get(
                name, 0
            ),
        }
        for slot, name in enumerate(["(intercept)", *BASELINE_FEATURES])
    ],
    "model_nodes": [
        {"tree_no": 0, "risk_share": 0.5} | node
        for node in [
            split(0, "trans_day", 1, left=2),
            {"node_depth": 1, "risk_share": 0.1},
            split(1, "trans_count", 2, left=4),
            *({"node_depth": 2, "risk_share": risk_share} for risk_share in (0.4, 0.9)),
        ]
    ],
}


def compute_gaussian_kde(point: float) -> float:
    log_amounts = np.log10(AMOUNTS[:5])
    bandwidth = log_amounts.std(ddof=1) * 5**-0.2
    return float(
        np.exp(-0.5 * ((point - log_amounts) / bandwidth) ** 2).mean()
        / bandwidth
        / math.sqrt(2 * math.pi)
    )


def make_expected_shap_rows(request_id: int, day: float, count: float) -> list[tuple]:
    inputs = {"day": day, "count": count}
    shap_values = {"day": 0.0, "count": 0.0}
    for order in permutations(inputs):
        for i, name in enumerate(order):
            with_feature, without_feature = (
                predict_reference_tree(
                    **{feature: inputs[feature] for feature in order[:end]}
                )
                for end in (i + 1, i)
            )
            shap_values[name] += (with_feature - without_feature) / 2
    return [
        (
            request_id,
            f"trans_{name}",
            inputs[name],
            shap_values[name],
            0.1,
            predict_reference_tree(day, count),
        )
        for name in inputs
    ]


def write_warehouse(spark, data_dir, tables) -> str:
    for name, records in tables.items():
        pq.write_table(
            make_table(spark, name, records).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_single_class_input_returns_empty_result(spark, tmp_path):
    negative_labels = {"fraud_result": 0, "is_high_risk": 0}
    tables = {
        name: [row | negative_labels for row in TABLES[name]]
        for name in ("payments", "feature_snapshots")
    }
    data_dir = write_warehouse(spark, tmp_path, tables)
    assert evidence.fraud_scorecard_points(spark, data_dir).count() == 0
    assert training.split_leakage_check(spark, data_dir).count() == 0


def test_date_parts_use_configured_time_zone(spark):
    payments_df = make_payments(spark, transaction_start_time=["2024-12-31T21:30:00Z"])
    date_parts_df = TimeParts(zone="Africa/Nairobi").transform(payments_df)
    assert_same_rows(
        date_parts_df.select("trans_hour", "trans_day", "trans_month", "trans_year"),
        [(0, 1, 1, 2025)],
    )


def test_backtest_trains_only_on_prior_months(spark):
    months = [1] * 2 + [2] * 6 + [4] * 4
    fraud_labels = [0, 0, 1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
    timestamps = [f"2025-0{month}-15T12:00:00Z" for month in months]
    payments_df = make_payments(
        spark,
        transaction_start_time=timestamps,
        fraud_result=fraud_labels,
        channel_id=list("bbaaabbbaabb"),
    )
    is_last_month = F.col("row_key") > 8
    scored_pdf = (
        fit_scorecard(payments_df.where(~is_last_month))
        .transform(payments_df.where(is_last_month))
        .toPandas()
    )
    assert compute_pairwise_auc(
        scored_pdf.fraud_result, scored_pdf.risk_probability
    ) == pytest.approx(5 / 6)
    assert_same_rows(
        backtest_scorecard(payments_df),
        [
            (date(2025, 1, 1), 0, 0, 2, 0, None, None),
            (date(2025, 2, 1), 2, 0, 6, 3, None, None),
            (
                date(2025, 4, 1),
                8,
                3,
                4,
                1,
                float(scored_pdf.risk_probability.mean()),
                5 / 6,
            ),
        ],
    )
