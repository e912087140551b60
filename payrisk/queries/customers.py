"""Customer queries: amount aggregates, RFM (recency, frequency, monetary value) and risk segments."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.timestamps import DEFAULT_SNAPSHOT
from payrisk.operators import segmentation
from payrisk.operators.aggregates import (
    CustomerAggregator,
    aggregate_customers,
    aggregates_before_each_payment,
)
from payrisk.operators.rfm import measure_rfm
from payrisk.operators.segmentation import (
    FixedSegmenter,
    KMeansSegmenter,
    with_start_time,
)
from payrisk.operators.stage import save_and_reload
from payrisk.plans.labelling import label_customers, save_clustering
from payrisk.plans.maintenance import (
    backfill_rfm,
    merge_payments,
    refresh_customer_aggregates,
)
from payrisk.runtime import materialize, create_scratch_dir
from payrisk.sources.tables import read_table, table_path, write_table

# Cutover time between the payment history and the feed.
FEED_START = datetime(2025, 6, 1, tzinfo=UTC)


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six amount aggregates for each customer."""
    return aggregate_customers(read_table(spark, data_dir, "payments"))


def attach_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed row with customer aggregates from a saved model fitted on the payment history."""
    model = CustomerAggregator().fit(read_table(spark, data_dir, "payments"))
    reloaded_model = save_and_reload(
        spark, model, f"{create_scratch_dir(spark, 'aggregates')}/model"
    )
    return reloaded_model.transform(
        read_table(spark, data_dir, "payment_feed").select("delivery_id", "customer_id")
    )


def point_in_time_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer aggregates for each payment from strictly earlier payments, to avoid data leakage."""
    return aggregates_before_each_payment(read_table(spark, data_dir, "payments"))


def customer_aggregates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history and two feed batches by transaction ID, refreshing the stored aggregates after each."""
    store_dir = create_scratch_dir(spark, "aggregates")
    required_cols = ("transaction_id", "customer_id", "amount")
    history = read_table(spark, data_dir, "payments").select("row_key", *required_cols)
    feed = read_table(spark, data_dir, "payment_feed").select(
        "delivery_id", *required_cols
    )
    is_early = F.col("delivery_id") <= feed.agg(F.avg("delivery_id")).first()[0]
    for source, df in [
        ("payments", history),
        *(("payment_feed", feed.filter(c)) for c in (is_early, ~is_early)),
    ]:
        merge_payments(df, source, store_dir)
        aggregates = refresh_customer_aggregates(spark, store_dir)
    return aggregates


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer."""
    return measure_rfm(read_table(spark, data_dir, "payments"))


def rfm_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end RFM snapshots for each customer, writing one partition per month."""
    return backfill_rfm(
        spark, table_path(data_dir, "payments"), create_scratch_dir(spark, "rfm")
    )


def _load_clusterable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(with_start_time(customer_rfm(spark, data_dir)))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three k-means clusters, label the least engaged cluster high risk and save the model."""
    customers = _load_clusterable_customers(spark, data_dir)
    model = save_and_reload(
        spark,
        KMeansSegmenter().fit(customers),
        f"{create_scratch_dir(spark, 'clusters')}/model",
    )
    return (
        model.transform(customers)
        .drop("distance")
        .withColumnRenamed("segment", "cluster")
    )


def rfm_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster assignments and profile the three clusters to explain the high-risk label."""
    customers = _load_clusterable_customers(spark, data_dir)
    model = KMeansSegmenter().fit(customers)
    assignments = write_table(
        model.transform(customers), f"{create_scratch_dir(spark, 'clusters')}/customers"
    )
    return segmentation.segment_profile(assignments, model).withColumnRenamed(
        "segment", "cluster"
    )


def rfm_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with two to six clusters to validate the choice of k."""
    return segmentation.cluster_count_sweep(
        _load_clusterable_customers(spark, data_dir)
    )


def assign_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a segment using fixed centroids, without reclustering."""
    customers = _load_clusterable_customers(spark, data_dir)
    return FixedSegmenter().fit(customers).transform(customers)


def attach_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its customer's proxy risk label from the fixed segmentation."""
    payments = read_table(spark, data_dir, "payments").select("row_key", "customer_id")
    return segmentation.with_risk_label(payments, assign_rfm_segments(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their segment before and after the feed is included."""
    history, feed = (
        read_table(spark, data_dir, name) for name in ("payments", "payment_feed")
    )
    return segmentation.migration_counts(
        history, feed, FixedSegmenter(), FEED_START, DEFAULT_SNAPSHOT
    )


def proxy_label_vs_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed fraud by fixed segment to validate the proxy label against a real outcome."""
    return segmentation.fraud_by_segment(
        read_table(spark, data_dir, "payments"), FixedSegmenter()
    )


def label_later_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label new and returning customers, including feed activity, with a clustering model fitted on the history."""
    work_dir = create_scratch_dir(spark, "labels")
    save_clustering(spark, table_path(data_dir, "payments"), f"{work_dir}/clustering")
    return label_customers(
        spark,
        f"{work_dir}/clustering",
        table_path(data_dir, "payment_feed"),
        f"{work_dir}/labels",
    )
