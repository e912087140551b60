"""Fit the risk clustering model once and reuse it to label new and returning customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.timestamps import DEFAULT_SNAPSHOT
from payrisk.operators.rfm import (
    RFM_COLUMNS,
    add_activity,
    customer_activity,
    with_recency,
)
from payrisk.operators.segmentation import (
    KMeansSegmenter,
    with_centres_at_means,
    with_start_time,
)
from payrisk.operators.stage import load_stage
from payrisk.runtime import materialize
from payrisk.sources.files import FilePath
from payrisk.sources.payments import read_raw_payments
from payrisk.sources.tables import read_with_schema, write_table


def save_clustering(
    spark: SparkSession,
    raw_path: str,
    clustering_path: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
) -> None:
    """Cluster historical customers and save the scaling, centroids, and each customer's activity and cluster."""
    customers = materialize(
        with_recency(customer_activity(read_raw_payments(spark, raw_path)), snapshot)
    )
    model = KMeansSegmenter().fit(customers)
    assignments = model.transform(customers).drop("distance", "is_high_risk")
    with FilePath(spark, clustering_path).publishing() as staging_dir:
        with_centres_at_means(model, assignments).write().session(spark).save(
            f"{staging_dir}/segmentation"
        )
        assignments.withColumnRenamed("segment", "fitted_cluster").write.parquet(
            f"{staging_dir}/customers"
        )


def label_customers(
    spark: SparkSession,
    clustering_path: str,
    feed_path: str,
    output_path: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Write risk labels for new and returning customers using a saved clustering model, without refitting it.

    Feed activity is added to the saved customer activity, so the payment history is not reread.
    """
    model = load_stage(spark, f"{clustering_path}/segmentation")
    feed_activity = customer_activity(
        read_with_schema(spark, feed_path, "payment_feed")
    )
    customers = with_recency(
        add_activity(
            spark.read.parquet(f"{clustering_path}/customers"), feed_activity, "full"
        ),
        snapshot,
    )
    labelled = model.transform(with_start_time(customers)).select(
        "customer_id",
        *RFM_COLUMNS,
        "fitted_cluster",
        F.col("segment").alias("cluster"),
        "distance",
        "is_high_risk",
    )
    return write_table(labelled, output_path)
