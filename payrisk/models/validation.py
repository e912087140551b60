"""Model validation on held-out labels: per-segment audits and out-of-time backtests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.literals import array_literal
from payrisk.functions.numeric import is_binary, is_finite
from payrisk.functions.timestamps import parse_start_time, utc_date
from payrisk.models.scorecard import fit_scorecard
from payrisk.operators.metrics import area_under_roc, confusion_metrics
from payrisk.operators.splits import RISK_LABEL
from payrisk.operators.woe import FRAUD_LABEL
from payrisk.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    create_scratch_dir,
    run_concurrently,
)
from payrisk.schema import CATEGORY_COLUMNS

MAX_MONTHS = 1_200
_CONCURRENT_FITS = 6


def audit_by_segment(
    examples: DataFrame,
    slots: Mapping[str, int],
    models: Mapping[str, Model],
    segments: Sequence[str],
) -> DataFrame:
    """Compute each model's error metrics, mean probability and ROC AUC overall (``all``) and per non-empty segment.

    ``slots`` maps feature names to 1-based positions in ``features``; any other model feature defaults to 0. Each
    segment is named after an indicator feature and contains the rows where that feature is 1.
    """

    def select_features(names: Sequence[str]) -> Column:
        indices = array_literal((slots.get(name, 0) - 1 for name in names), "int")
        return F.transform(
            indices, lambda index: F.coalesce(F.get("features", index), F.lit(0.0))
        )

    tags = F.zip_with(
        array_literal(segments, "string"),
        select_features(segments),
        lambda name, x: F.when(x == 1, name),
    )
    df = examples.select(
        RISK_LABEL,
        "features",
        F.array_append(F.array_compact(tags), "all").alias("segments"),
    )
    scored_dfs = (
        model.transform(
            df.withColumn("features", select_features(model.feature_names))
        ).select(
            F.lit(family).alias("model_family"),
            "segments",
            RISK_LABEL,
            F.col("risk_probability").alias("probability"),
        )
        for family, model in models.items()
    )
    scores = materialize(reduce(DataFrame.union, scored_dfs)).filter(
        is_finite(F.col("probability"))
    )
    scores = scores.withColumn("segment", F.explode("segments"))
    keys = ["model_family", "segment"]
    means = scores.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.avg("probability").alias("mean_probability")
    )
    return (
        means.join(confusion_metrics(scores, keys), keys)
        .join(area_under_roc(scores, keys), keys)
        .select(
            *(*keys, "row_count", "tp", "fp", "fn", "tn"),
            F.try_divide("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
            F.try_divide("fn", F.col("fn") + F.col("tp")).alias("false_negative_rate"),
            *("mean_probability", "roc_auc"),
        )
    )


def backtest_scorecard(payments: DataFrame) -> DataFrame:
    """Evaluate a scorecard on each UTC month of labelled payments, training only on earlier months.

    Metrics are null until the training data contains both classes. ``roc_auc`` is also null if the test month
    contains only one class.
    """
    spark = payments.sparkSession
    path = f"{create_scratch_dir(payments.sparkSession, 'backtest')}/months"
    month = F.col("month_start")
    is_fraud = F.col(FRAUD_LABEL) == 1
    df = payments.select(
        "transaction_start_time", "amount", *CATEGORY_COLUMNS, FRAUD_LABEL
    )
    df = df.withColumn("month_start", F.trunc(utc_date(parse_start_time()), "month"))
    valid_df = df.filter(is_binary(FRAUD_LABEL) & month.isNotNull())
    valid_df.hint("rebalance", "month_start").write.partitionBy("month_start").parquet(
        path
    )
    df = spark.read.schema(df.schema).parquet(path)

    folds, train_rows, train_frauds = [], 0, 0
    monthly_counts = df.groupBy(month).agg(F.count("*"), F.count_if(is_fraud))
    for start, test_rows, test_frauds in sorted(
        collect_bounded(monthly_counts, MAX_MONTHS, "months")
    ):
        folds.append((start, train_rows, train_frauds, test_rows, test_frauds))
        train_rows = train_rows + test_rows
        train_frauds = train_frauds + test_frauds

    def fit_and_score(start: date) -> DataFrame:
        scored_df = fit_scorecard(df.filter(month < start)).transform(
            df.filter(month == start)
        )
        return materialize(
            scored_df.select(
                month, FRAUD_LABEL, F.col("risk_probability").alias("probability")
            )
        )

    jobs = (
        partial(fit_and_score, start)
        for start, n_rows, n_frauds, *_ in folds
        if 0 < n_frauds < n_rows
    )
    empty_scores = create_local_df(
        spark, [], f"month_start date, {FRAUD_LABEL} int, probability double"
    )
    scores = reduce(
        DataFrame.union,
        run_concurrently(spark, *jobs, at_once=_CONCURRENT_FITS),
        empty_scores,
    )
    schema = "month_start date, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint"
    return (
        create_local_df(spark, folds, schema)
        .join(
            scores.groupBy(month).agg(F.avg("probability").alias("mean_probability")),
            "month_start",
            "left",
        )
        .join(
            area_under_roc(scores, ["month_start"], FRAUD_LABEL).select(
                month, "roc_auc"
            ),
            "month_start",
            "left",
        )
    )
