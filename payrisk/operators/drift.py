"""Measure data drift between new rows and the historical data that features were fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import bin_number, finite, finite_sql, sum_or_zero
from payrisk.operators.binning import DEFAULT_BINS, value_edges
from payrisk.operators.woe import class_counts, with_woe
from payrisk.runtime import create_local_df


def population_stability(
    history: DataFrame,
    feed: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute each column's population stability index (PSI) and the share of feed rows in bins unseen in history.

    Numeric columns are binned at the historical quantiles; each category, and null, gets its own bin. PSI is
    computed as the column's information value for distinguishing the two datasets, which is equivalent.
    """
    edges = value_edges(history, F.array(*map(finite, numeric)), bins)
    binned = [
        bin_number(finite_sql(c), edges.get(i, [])).cast("string").alias(c)
        for i, c in enumerate(numeric)
    ]
    binned_history, binned_feed = (
        df.select(*binned, *categorical, F.lit(is_new).alias("is_new"))
        for is_new, df in enumerate((history, feed))
    )
    columns = [*numeric, *categorical]
    unpivoted_df = binned_history.unionByName(binned_feed).unpivot(
        ["is_new"], columns, "column_name", "bin"
    )
    counts = unpivoted_df.groupBy("column_name", "bin").agg(*class_counts("is_new"))
    woe_df = with_woe(counts, "column_name", few_bins=False)
    return (
        create_local_df(
            history.sparkSession, [(name,) for name in columns], "column_name string"
        )
        .unionByName(woe_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("iv_term").alias("stability_index"),
            sum_or_zero(F.when(F.col("good_count") == 0, F.col("bad_rate"))).alias(
                "unseen_share"
            ),
        )
    )
