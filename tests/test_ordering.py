"""Tests for ranking, running totals, rank selection and joins against plain Python references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators.binning import with_rank_bins
from payrisk.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast, lookup
from payrisk.operators.ordering import with_rank, with_running_totals
from payrisk.operators.selection import exact_quantiles, select_ranks
from payrisk.runtime import create_local_df
from tests.support import (
    INF,
    NO_COALESCE_CONF,
    NAN,
    assert_same_rows,
    column,
    make_payments,
    settings,
)

EDGE_CASE_GENERATORS = {
    "one value": lambda rng: 7.0,
    "a third tied": lambda rng: (
        2000.0 if rng.random() < 1 / 3 else rng.lognormvariate(7, 3)
    ),
    "adjacent doubles": lambda rng: 1e9 + rng.randrange(500) * 2**-23,
    "every magnitude": lambda rng: rng.choice([-1, 0, 1])
    * 10.0 ** rng.uniform(-320, 308),
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.mark.parametrize("shape", EDGE_CASE_GENERATORS)
def test_select_ranks_matches_full_sort(spark, shape):
    rng = random.Random(shape)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(2**62, 2**62 + 1500),
        *(rng.randrange(-(2**62), 2**61) for _ in range(1500)),
    ]
    rows = [(EDGE_CASE_GENERATORS[shape](rng), key) for key in keys]
    ranks = [1, 2, 700, 1501, 1501, 2900, len(rows)]
    df = create_local_df(spark, [*rows, (None, 0)], "x double, k bigint")

    actual = select_ranks(df, F.array("x"), lambda sizes: {0: ranks}, "k")[0]

    assert actual.count == len(rows)
    assert actual.rows == [sorted(rows)[rank - 1] for rank in ranks]


def test_quantiles_interpolate_and_ignore_non_finite_values(spark):
    amounts = [5.0, -1.0, 2.5, 2.5, 100.0, 0.0]
    df = make_payments(
        spark,
        amount=[*amounts, None, NAN, INF],
        txn_value=[None] * 9,
        country_code=[4] + [None] * 8,
    )

    actual = exact_quantiles(
        df, ["amount", "txn_value", "country_code"], [0, 0.25, 0.9, 1]
    )

    assert actual == {
        "amount": pytest.approx(np.quantile(amounts, [0, 0.25, 0.9, 1])),
        "country_code": [4.0] * 4,
    }


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select("id", (F.col("id") * 7919 % 3).alias("x"))
    expected = sorted(range(5000), key=lambda key: (-(key * 7919 % 3), key))
    assert (
        column(with_rank(df, [F.desc("x"), "id"], "rank"), "id", order="rank")
        == expected
    )
    assert column(with_rank(df, ["id"], "rank"), "rank", order="id") == list(
        range(1, 5001)
    )


@pytest.mark.parametrize("amounts", [[1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0], [9.0] * 7])
def test_rank_binning_seven_rows_puts_remainder_in_outer_bins(spark, amounts):
    binned_df = with_rank_bins(
        make_payments(spark, amount=[*amounts, NAN]), {"amount": "amount"}
    )
    assert column(binned_df, "amount_bin") == [1, 1, 2, 3, 4, 5, 5, None]


def test_running_totals_for_skewed_group_spanning_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 5 + [None, None, str(i % 40)]), i, rng.randrange(9))
        for i in range(3000)
    ]
    group_totals, expected = Counter(), []
    for group, position, value in rows:
        group_totals[group] += value
        expected.append((group, position, value, group_totals[group]))

    totals_df = with_running_totals(
        create_local_df(spark, rows, "g string, at int, n bigint"), ["g"], ["at"], ["n"]
    )

    assert_same_rows(totals_df, [(*row, group_totals[row[0]]) for row in expected])


@pytest.mark.parametrize("counts_known", [False, True])
def test_lookup_returns_each_fact_row_exactly_once(spark, join_mode, counts_known):
    facts = [(i, ["hot", None, str(i % 50)][i % 3]) for i in range(900)]
    lookup_values = {"hot": -1, **{str(i): i for i in range(30)}}

    joined_df = lookup(
        create_local_df(spark, facts, "id int, k string"),
        create_local_df(spark, lookup_values.items(), "k string, v int"),
        "k",
        key_counts=(
            create_local_df(spark, [("hot", 300)], "k string, count bigint")
            if counts_known
            else None
        ),
    )

    assert_same_rows(
        joined_df, [(row_id, key, lookup_values.get(key)) for row_id, key in facts]
    )


def test_lookup_spreads_skewed_key_across_partitions(spark):
    facts_df = spark.range(0, 6000, numPartitions=12).select(
        F.greatest(F.col("id") - 3000, F.lit(0)).alias("k")
    )
    shuffle_join_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = lookup(
            facts_df, spark.range(3000).select(F.col("id").alias("k"), "id"), "k"
        )
        partitions_by_key = defaultdict(set)
        for key, partition_id, _ in joined_df.select(
            "k", F.spark_partition_id(), "id"
        ).collect():
            partitions_by_key[key].add(partition_id)
    assert len(partitions_by_key[0]) >= 3


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    def make_single_row_df(length: int):
        return spark.range(1).select(
            F.struct(F.array(F.repeat(F.lit("x"), length)).alias("texts")).alias(
                "nested"
            )
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(make_single_row_df(10))
        assert not fits_broadcast(make_single_row_df(2000))
