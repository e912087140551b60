"""Column names, types and roles shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class PaymentColumn(NamedTuple):
    name: str
    header: str
    data_type: str


# Payment schema: table column name, CSV header name and data type.
PAYMENT_COLUMNS = (
    PaymentColumn("transaction_id", "TransactionId", "string"),
    PaymentColumn("batch_id", "BatchId", "string"),
    PaymentColumn("account_id", "AccountId", "string"),
    PaymentColumn("subscription_id", "SubscriptionId", "string"),
    PaymentColumn("customer_id", "CustomerId", "string"),
    PaymentColumn("currency_code", "CurrencyCode", "string"),
    PaymentColumn("country_code", "CountryCode", "int"),
    PaymentColumn("provider_id", "ProviderId", "string"),
    PaymentColumn("product_id", "ProductId", "string"),
    PaymentColumn("product_category", "ProductCategory", "string"),
    PaymentColumn("channel_id", "ChannelId", "string"),
    PaymentColumn("amount", "Amount", "double"),
    PaymentColumn("txn_value", "Value", "double"),
    PaymentColumn("transaction_start_time", "TransactionStartTime", "string"),
    PaymentColumn("pricing_strategy", "PricingStrategy", "int"),
    PaymentColumn("fraud_result", "FraudResult", "int"),
)
PAYMENT_COLUMN_NAMES = tuple(column.name for column in PAYMENT_COLUMNS)
PAYMENT_DDL = ", ".join(
    f"{column.name} {column.data_type}" for column in PAYMENT_COLUMNS
)
HEADER_NAMES = {column.name: column.header for column in PAYMENT_COLUMNS}
# Holds any additional source columns as a map from column name to string value.
EXTRAS_COLUMN = "extras"

IDENTIFIER_COLUMNS = ("transaction_id", "batch_id", "account_id", "subscription_id")
NUMERIC_COLUMNS = ("amount", "txn_value", "country_code", "pricing_strategy")
MONEY_COLUMNS = ("amount", "txn_value")
CATEGORY_COLUMNS = (
    "currency_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
)
REQUIRED_COLUMNS = ("customer_id", "amount", "transaction_start_time")
AGGREGATE_COLUMNS = (
    "total_amount",
    "avg_amount",
    "trans_count",
    "amount_std",
    "min_amount",
    "max_amount",
)
SCALED_NAMES = {
    "amount": "amount_scaled",
    "txn_value": "value_scaled",
    "country_code": "country_scaled",
    "pricing_strategy": "pricing_scaled",
}

# Categories that are one-hot encoded in the baseline feature layout.
BASELINE_CATEGORIES = {
    "CurrencyCode": ["UGX"],
    "ProviderId": [f"ProviderId_{number}" for number in range(1, 7)],
    "ProductId": [
        f"ProductId_{number}" for number in (*range(1, 17), *range(19, 25), 27)
    ],
    "ProductCategory": [
        "airtime",
        "data_bundles",
        "financial_services",
        "movies",
        "other",
        "ticket",
        "transport",
        "tv",
        "utility_bill",
    ],
    "ChannelId": [f"ChannelId_{number}" for number in (1, 2, 3, 5)],
}
# Names of the 57 features, in order, for snapshots that store them as a positional array.
BASELINE_FEATURES = (
    "Value",
    "CountryCode",
    "PricingStrategy",
    *(
        f"{header}_{value}"
        for header, values in BASELINE_CATEGORIES.items()
        for value in sorted(values)
    ),
    "trans_day",
    "trans_month",
    "trans_year",
    *AGGREGATE_COLUMNS,
    "Amount_woe",
    "trans_hour_woe",
)
# 1-based positions of the one-hot indicators in BASELINE_FEATURES.
INDICATOR_SLOTS = range(4, 4 + sum(map(len, BASELINE_CATEGORIES.values())))

# Features accepted in a scoring request.
REQUEST_FIELDS = (
    "Amount_woe",
    "trans_hour_woe",
    "total_amount",
    "avg_amount",
    "trans_count",
    "amount_std",
    "trans_day",
    "trans_month",
    "trans_year",
    "CurrencyCode_UGX",
    "ProviderId_ProviderId_1",
    "ProductId_ProductId_1",
    "ProductCategory_airtime",
    "ChannelId_ChannelId_1",
)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str = "the input"
) -> None:
    """Raise a ``ValueError`` listing the missing required columns, if there are any."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(
            f"Required columns are absent from {source}: {', '.join(missing)}"
        )
