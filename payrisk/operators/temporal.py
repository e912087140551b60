"""Feature extraction and validation for payment start times."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.timestamps import (
    DEFAULT_SNAPSHOT,
    LOCAL_ZONE,
    elapsed_days,
    parse_start_time,
    utc_date,
    utc_hour,
    to_local_timestamp,
)
from payrisk.operators.stage import Stage
from payrisk.schema import require_columns


@dataclass(eq=False)
class TimeParts(Transformer, Stage):
    """Adds ``started_at`` and its hour, day, month and year in ``zone``. All are null if parsing fails."""

    column: str = "transaction_start_time"
    zone: str = "UTC"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, [self.column])
        local_timestamp = F.from_utc_timestamp("started_at", self.zone)
        local_date = utc_date(local_timestamp)
        return dataset.withColumn(
            "started_at", parse_start_time(self.column)
        ).withColumns(
            {
                "trans_hour": utc_hour(local_timestamp),
                "trans_day": F.dayofmonth(local_date),
                "trans_month": F.month(local_date),
                "trans_year": F.year(local_date),
            }
        )


def require_readable_start_times(payments: DataFrame, key: str = "row_key") -> None:
    """Raise ``ValueError`` with an example row if any non-empty start time cannot be parsed."""
    raw_time = F.col("transaction_start_time")
    invalid_row = (
        payments.filter((raw_time != "") & parse_start_time().isNull())
        .select(key, raw_time)
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"Unreadable start time {invalid_row[1]!r} in the row with {key} {invalid_row[0]}"
        )


def with_local_start_time(
    payments: DataFrame,
    zone: str = LOCAL_ZONE,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    strict: bool = False,
) -> DataFrame:
    """Add the start time's parse ``status`` (ok, missing or invalid), ``local_time`` and ``age_days``.

    If ``strict`` is set, an invalid start time raises ``ValueError``.
    """
    if strict:
        require_readable_start_times(payments)
    raw_time = F.col("transaction_start_time")
    status = (
        F.when(F.col("_started").isNotNull(), "ok")
        .when(raw_time.isNull() | (raw_time == ""), "missing")
        .otherwise("invalid")
    )
    derived_cols = {
        "status": status,
        "local_time": to_local_timestamp("_started", zone),
        "age_days": elapsed_days("_started", snapshot),
    }
    return (
        payments.withColumn("_started", parse_start_time())
        .withColumns(derived_cols)
        .drop("_started")
    )
