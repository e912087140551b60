"""Tests for feature transformers against hand-computed values, and for approximate query accuracy."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from payrisk.operators.columns import drop_identifiers
from payrisk.operators.encoding import IndicatorEncoder
from payrisk.operators.scaling import Standardizer
from payrisk.operators.temporal import with_local_start_time
from payrisk.operators.woe import RankWoeEncoder, ValueWoeEncoder
from payrisk.queries import evidence, profiling
from payrisk.queries.common_sql import clean_payments_sql
from tests.support import assert_same_rows, column, make_payments, run_sql

LN_3 = math.log(3)


def test_age_days_is_floored_before_and_after_snapshot(spark):
    timestamps = [
        "2025-07-01T02:14:00Z",
        "2025-07-01T05:13:00+03:00",
        "2025-07-02T03:00:00Z",
    ]
    result_df = with_local_start_time(
        make_payments(spark, transaction_start_time=timestamps)
    )
    assert column(result_df, "age_days") == [0, 1, -1]
    assert column(result_df, "local_time")[1] == datetime(2025, 7, 1, 5, 13)


def test_strict_parsing_reports_invalid_timestamp_and_allows_missing(spark):
    with_local_start_time(
        make_payments(spark, transaction_start_time=[None, ""]), strict=True
    )
    with pytest.raises(ValueError, match="'soon'.*row_key 2"):
        with_local_start_time(
            make_payments(spark, transaction_start_time=[None, "soon"]), strict=True
        )


def test_drops_identifiers_and_validates_required_columns(spark):
    payments_df = make_payments(spark, amount=[1.0]).drop("batch_id")
    assert "transaction_id" not in drop_identifiers(payments_df).columns
    with pytest.raises(ValueError, match="amount, customer_id"):
        drop_identifiers(payments_df.drop("amount", "customer_id"))


def test_standardizer_uses_population_stddev(spark):
    payments_df = make_payments(
        spark, amount=[1, 2, 3, None], txn_value=[0.1, 0.1, 0.1, None]
    )
    scaled_df = (
        Standardizer({"amount": "a", "txn_value": "v"})
        .fit(payments_df)
        .transform(payments_df)
    )
    assert column(scaled_df, "a") == pytest.approx([-1.224745, 0, 1.224745, None])
    assert column(scaled_df, "v") == [0, 0, 0, None]


@pytest.mark.parametrize(("shift_constant", "expected"), [(False, 0), (True, -2)])
def test_standardizer_handles_new_value_in_zero_variance_column(
    spark, shift_constant, expected
):
    model = Standardizer({"country_code": "c"}, shift_constant).fit(
        make_payments(spark, country_code=[256, 256])
    )
    assert column(model.transform(make_payments(spark, country_code=[254])), "c") == [
        expected
    ]


def test_indicators_sort_lexicographically_and_are_zero_for_unseen_category(spark):
    model = IndicatorEncoder(["product_id"]).fit(
        make_payments(spark, product_id=["p_2", "p_10", None])
    )
    encoded_df = model.transform(make_payments(spark, product_id=["p_3", "p_2"]))
    assert model.indicator_names == [
        "ProductId_missing",
        "ProductId_p_10",
        "ProductId_p_2",
    ]
    assert column(encoded_df, "indicators") == [[0, 0, 0], [0, 0, 1]]


def test_indicator_encoder_raises_on_too_many_categories(spark):
    with pytest.raises(ValueError, match="more than 2 categories"):
        IndicatorEncoder(["product_id"], max_indicators=2).fit(
            make_payments(spark, product_id=["a", "b", "c"])
        )


def test_bins_with_inverse_odds_have_opposite_woe(spark):
    df = make_payments(
        spark, amount=list(range(1, 9)), fraud_result=[0, 0, 0, 1, 0, 1, 1, 1]
    )
    assert_same_rows(
        RankWoeEncoder(["amount"], bins=2).information_values(df),
        [("amount", "ok", 8, 0, 2, LN_3)],
    )
    encoded_df = (
        ValueWoeEncoder(["amount"], bins=2)
        .fit(df)
        .transform(make_payments(spark, amount=[99, 4, -5, None]))
    )
    assert column(encoded_df, "amount_woe") == pytest.approx([-LN_3, LN_3, LN_3, 0])


@pytest.mark.parametrize(
    ("labels", "summary"),
    [
        ([0, 0, 1, 1], ("ok", 4, 0, 2)),
        ([0, 0, 0, None], ("one_class", 3, 1, 0)),
        ([None] * 4, ("no_rows", 0, 4, 0)),
    ],
)
def test_degenerate_woe_fits_encode_to_zero(spark, labels, summary):
    payments_df = make_payments(spark, amount=[1, 2, 3, 4], fraud_result=labels)
    rank_encoder = RankWoeEncoder(["amount"], bins=2)
    value_encoder = ValueWoeEncoder(["amount"], bins=2)
    assert_same_rows(
        rank_encoder.information_values(payments_df), [("amount", *summary, 0)]
    )
    for encoder in (rank_encoder, value_encoder):
        assert (
            column(encoder.fit(payments_df).transform(payments_df), "amount_woe")
            == [0] * 4
        )


def is_near_quantile(
    values: np.ndarray, estimate: float, q: float, tolerance: float
) -> bool:
    n_below = (values < estimate).sum()
    n_above = (values > estimate).sum()
    n = len(values)
    return (
        estimate in values
        and n_below <= (q + tolerance) * n + 1
        and n_above <= (1 + tolerance - q) * n + 1
    )


@pytest.mark.parametrize("warehouse", ["awkward_dir", "medium_dir"])
class TestSketches:
    @pytest.fixture
    def data_dir(self, request, warehouse):
        return request.getfixturevalue(warehouse)

    @pytest.fixture
    def payments(self, data_dir):
        return run_sql(data_dir, f"FROM {clean_payments_sql('payments')}").to_pandas()

    def test_numeric_summary(self, spark, data_dir, payments):
        summary = profiling.approx_numeric_summary(spark, data_dir).collect()
        assert len(summary) == 5
        for name, count, mean, stddev, min_value, *quartiles, max_value in summary:
            values = payments[name].dropna().to_numpy()
            expected = (
                len(values),
                values.mean(),
                values.std(ddof=1),
                values.min(),
                values.max(),
            )
            assert (count, mean, stddev, min_value, max_value) == pytest.approx(
                expected
            )
            assert all(
                is_near_quantile(values, value, q, 0.001)
                for value, q in zip(quartiles, (0.25, 0.5, 0.75))
            )

    def test_distinct_counts(self, spark, data_dir, payments):
        estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
        assert len(estimates) == 10
        for name, count, estimate in estimates:
            assert (count, estimate) == (
                payments[name].count(),
                pytest.approx(payments[name].nunique(), rel=0.02),
            )

    def test_woe_bins(self, spark, data_dir, payments):
        woe_df = evidence.approx_woe_table(spark, data_dir)
        for name in ("amount", "trans_hour"):
            valid_pdf = payments[
                payments[name].notna() & payments.fraud_result.isin([0, 1])
            ]
            values = valid_pdf[name].to_numpy()
            bins = sorted(woe_df.where(F.col("feature") == name).collect())
            edges = [row.upper_edge for row in bins[:-1]]
            for q in (0.2, 0.4, 0.6, 0.8):
                assert any(
                    is_near_quantile(values, edge, q, 0.005)
                    for edge in [*edges, values.max()]
                )
            bin_indices = np.searchsorted(edges, values)
            assert [row.total_count for row in bins] == np.bincount(
                bin_indices
            ).tolist()
            assert [row.bad_count for row in bins] == np.bincount(
                bin_indices, valid_pdf.fraud_result
            ).tolist()
