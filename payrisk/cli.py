"""Run a job from the command line: ``python -m payrisk <job> --help``.

Arguments are derived from the job function's signature. Required parameters are positional; the others are options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from payrisk.plans import (
    cycle,
    features,
    fraud,
    ingest,
    labelling,
    maintenance,
    report,
    scoring,
    training,
)
from payrisk.runtime import build_session
from payrisk.streaming import payments, requests
from payrisk.streaming.sinks import await_all

JOBS = {
    "ingest": ingest.ingest_exports,
    "profile": report.write_profile_report,
    "fraud-features": features.build_fraud_table,
    "risk-features": features.build_risk_table,
    "export-features": features.build_export_table,
    "fit-preparation": features.save_preparation,
    "feed-features": features.build_feed_table,
    "merge": maintenance.merge_and_refresh,
    "backfill-rfm": maintenance.backfill_rfm,
    "fit-clustering": labelling.save_clustering,
    "label-customers": labelling.label_customers,
    "train": training.train_latest_snapshot,
    "train-table": training.train_feature_table,
    "refit": training.fit_and_register,
    "explain": training.explain_registered_run,
    "scorecard": fraud.write_scorecard,
    "train-detector": fraud.save_fraud_detector,
    "validate-requests": scoring.validate_request_log,
    "score-requests": scoring.score_request_log,
    "score-feed": scoring.score_feed,
    "score-payments": scoring.score_registered_feed,
    "cycle": cycle.run_cycle,
    "stream-requests": requests.start_request_scoring,
    "stream-monitor": requests.start_request_monitor,
    "stream-aggregates": payments.start_customer_aggregates,
    "stream-segments": payments.start_risk_segments,
    "stream-activity": payments.start_hourly_activity,
    "stream-fraud": payments.start_fraud_scoring,
}

_OPTIONS = {
    "strict": {"action": "store_true", "help": "stop at an unreadable start time"},
    "value_bins": {
        "action": "store_true",
        "help": "bin by value, so that its models can score raw payments",
    },
    "woe_label": {
        "choices": ["fraud_result", "is_high_risk"],
        "help": "the label of the weights of evidence",
    },
    "zone": {"help": "the time zone of the date parts"},
    "label": {"help": "the column to learn"},
    "test_share": {"type": float, "help": "the share of rows that is held out"},
    "seed": {"type": int, "help": "the seed of the split and of the trees"},
    "family": {"choices": list(training.FAMILIES), "help": "the kind of classifier"},
    "test_mode": {
        "action": "store_true",
        "help": "record the run but register nothing",
    },
    "by_customer": {
        "action": "store_true",
        "help": "hold out whole customers instead of rows",
    },
    "snapshot": {
        "type": datetime.fromisoformat,
        "help": "the instant, with zone, up to which recency is measured",
    },
    "snapshot_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "rebuild only these firsts of a month",
    },
    "source_table": {
        "choices": list(maintenance.SOURCE_KEYS),
        "help": "what the source is",
    },
    "version": {"type": int, "help": "a registered version other than the latest"},
    "interval": {
        "help": "keep running, with a micro-batch this often, such as '10 seconds'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payrisk", description="Payment risk jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.name in _OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **_OPTIONS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    job_name = args.pop("job")
    result = JOBS[job_name](spark, **args)
    if job_name in ("train", "train-table"):
        result.show(truncate=False)
    if job_name.startswith("stream-"):
        await_all(*(result if isinstance(result, tuple) else [result]))
