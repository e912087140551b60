"""End-to-end tests for the batch jobs: outputs, failure recovery and idempotency."""

import csv
import json
import re
from datetime import date

import pytest

from payrisk import cli
from payrisk.operators.examples import feature_names
from payrisk.operators.splits import with_test_rows
from payrisk.plans import ingest, maintenance
from payrisk.queries import customers_sql, loading_sql, scoring_sql
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.payments import read_raw_payments
from payrisk.sources.snapshots import read_snapshot
from payrisk.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    column,
    make_payments,
    make_table,
    run_sql,
)


def run_cli(*args) -> None:
    cli.main(list(map(str, args)))


def read_csv_records(directory) -> list[dict]:
    records = []
    for path in directory.glob("part-*"):
        with path.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_incremental_file_ingest_is_idempotent(spark, small_dir, tmp_path):
    (tmp_path / "raw").mkdir()
    files_sql = "SELECT file_name, list(line_text ORDER BY line_no) AS lines FROM export_lines GROUP BY file_name"
    exports = run_sql(small_dir, files_sql).to_pylist()

    for batch in (exports[:3], exports[3:], []):
        for export in batch:
            (tmp_path / "raw" / export["file_name"]).write_text(
                "\n".join(export["lines"])
            )
        run_cli("ingest", tmp_path / "raw", tmp_path / "out")

    parsed_sql = f"({loading_sql.INGEST_PAYMENT_EXPORTS}) JOIN export_lines USING (file_name, line_no)"
    valid = run_sql(
        small_dir,
        f"SELECT * EXCLUDE (status, line_id, line_text) FROM {parsed_sql} WHERE status = 'ok'",
    )
    invalid = run_sql(
        small_dir,
        f"SELECT file_name, line_no, status, line_text FROM {parsed_sql} WHERE status <> 'ok'",
    )
    assert_same_rows(
        BatchTable(spark, f"{tmp_path}/out/payments").read().drop("delivery", "extras"),
        valid,
    )
    assert_same_rows(
        BatchTable(spark, f"{tmp_path}/out/quarantine").read().drop("delivery"), invalid
    )


def test_ingest_loads_same_named_files_and_skips_processed_files(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def write_export(month: str, n_rows: int) -> str:
        (tmp_path / month).mkdir(exist_ok=True)
        lines = [
            "CustomerId,Amount,TransactionStartTime",
            *(f"{month}{n},1," for n in range(n_rows)),
        ]
        (tmp_path / month / "data [1].csv").write_text("\n".join(lines))
        return str(tmp_path / month)

    january_dir = write_export("jan", 3)
    february_dir = write_export("feb", 4)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "parse_payments", interrupt)
        ingest.ingest_exports(spark, january_dir, output_dir)
    ingest.ingest_exports(spark, february_dir, output_dir)
    monkeypatch.setattr(ingest, "read_export_lines", interrupt)
    ingest.ingest_exports(spark, january_dir, output_dir)

    customer_ids = column(
        read_raw_payments(spark, f"{output_dir}/payments"), "customer_id"
    )
    assert customer_ids == ["jan0", "jan1", "jan2", "feb0", "feb1", "feb2", "feb3"]
    with pytest.raises(ValueError, match="has changed"):
        ingest.ingest_exports(spark, write_export("jan", 5), output_dir)


def test_profile_writes_all_report_tables_and_input_copy(spark, small_dir, tmp_path):
    run_cli(
        "profile",
        table_path(small_dir, "payments"),
        tmp_path / "report",
        tmp_path / "copy",
    )
    tables = {
        "profile",
        "preview",
        "histogram",
        "density",
        "box",
        "correlation",
        "category_counts",
        "hourly_counts",
    }
    assert {path.parent.name for path in tmp_path.glob("report/*/_SUCCESS")} == tables
    assert (
        len(read_csv_records(tmp_path / "copy"))
        == read_table(spark, small_dir, "payments").count()
    )


def test_fraud_features_from_csv_have_one_column_per_indicator(spark, tmp_path):
    lines = ["CustomerId,Amount,TransactionStartTime,ChannelId,FraudResult,a.b,A.B"]
    lines += [
        f"c{i % 2},{i or ''},2025-01-0{i + 1}T10:00:00Z,{'web' if i else 'Web'},{i % 2},x{i},"
        for i in range(4)
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))

    run_cli("fraud-features", tmp_path / "raw.csv", tmp_path / "new/features")

    first, *rest = sorted(
        read_csv_records(tmp_path / "new/features"),
        key=lambda record: record["row_key"],
    )
    expected = {
        "ChannelId_Web": "1.0",
        "ChannelId_web": "0.0",
        "trans_day": "1",
        "trans_count": "1",
    }
    assert [record["FraudResult"] for record in (first, *rest)] == ["0", "1", "0", "1"]
    assert first.items() >= (expected | {"a.b": "x0", "A.B": ""}).items()
    assert (
        feature_names(
            read_snapshot(spark, str(tmp_path / "new/features"), "fraud_result")
        )[-1]
        == "trans_hour_woe"
    )


def test_strict_mode_fails_without_publishing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="Unreadable start time"):
        run_cli(
            "risk-features",
            table_path(awkward_dir, "payments"),
            f"{tmp_path}/risk_{{timestamp}}",
            "--strict",
        )
    assert not list(tmp_path.iterdir())


def test_out_of_order_and_repeated_merges_match_full_recompute(
    spark, awkward_dir, tmp_path, join_mode
):
    feed_df = read_table(spark, awkward_dir, "payment_feed")
    store_dir = str(tmp_path)
    early_df = feed_df.filter("delivery_id < 100")
    late_df = feed_df.filter("delivery_id >= 100")

    maintenance.merge_payments(late_df, "payment_feed", store_dir)
    run_cli(
        "merge",
        table_path(awkward_dir, "payments"),
        store_dir,
        "--source-table",
        "payments",
    )
    # Simulate two runs interrupted after the merge but before the aggregate refresh.
    maintenance.merge_payments(early_df, "payment_feed", store_dir)
    current_table = maintenance.merge_payments(late_df, "payment_feed", store_dir)

    assert current_table.changes(after=current_table.last_batch - 1).count() == 0
    assert_same_rows(
        current_table.read(), run_sql(awkward_dir, loading_sql.PAYMENTS_UPSERT)
    )
    for _ in range(2):
        refreshed_df = maintenance.refresh_customer_aggregates(spark, store_dir)
        assert_same_rows(
            refreshed_df, run_sql(awkward_dir, customers_sql.CUSTOMER_AGGREGATES_MERGE)
        )
    null_id_rows = run_sql(
        awkward_dir,
        f"FROM {customers_sql.HISTORY_AND_FEED} WHERE transaction_id IS NULL",
    )
    assert (
        BatchTable(spark, f"{store_dir}/quarantine").read().count()
        == null_id_rows.num_rows
        > 0
    )


def test_upsert_changing_customer_removes_stale_aggregate(spark, tmp_path):
    versions_df = make_payments(
        spark,
        transaction_id=["t", "u", "t"],
        customer_id=["a", "b", "b"],
        amount=[900, 1, 3],
    )
    for batch_df in (
        versions_df.filter("row_key < 3"),
        versions_df.filter("row_key = 3"),
    ):
        maintenance.merge_payments(batch_df, "payments", str(tmp_path))
        aggregates_df = maintenance.refresh_customer_aggregates(spark, str(tmp_path))
    assert_same_rows(aggregates_df.select("customer_id", "max_amount"), [("b", 3)])
    merged_df = read_raw_payments(spark, f"{tmp_path}/current")
    assert_same_rows(
        merged_df.select("row_key", "transaction_id", "amount"),
        [(1, "u", 1), (2, "t", 3)],
    )


def test_backfill_overwrites_only_requested_partition(spark, tmp_path):
    timestamps = ["2025-01-10T00:00:00Z", "2025-02-10T00:00:00Z"]
    for name, amount in [("old", 1), ("new", 5)]:
        df = make_payments(
            spark,
            customer_id=["a", "a"],
            amount=[amount] * 2,
            transaction_start_time=timestamps,
        )
        df.write.parquet(str(tmp_path / name))

    run_cli("backfill-rfm", tmp_path / "old", tmp_path / "rfm")
    run_cli(
        "backfill-rfm",
        tmp_path / "new",
        tmp_path / "rfm",
        "--snapshot-dates",
        "2025-03-01",
    )

    rfm_df = spark.read.parquet(str(tmp_path / "rfm")).select(
        "snapshot_date", "recency", "monetary"
    )
    assert_same_rows(rfm_df, [(date(2025, 2, 1), 22, 1), (date(2025, 3, 1), 19, 10)])


def test_scoring_writes_responses_and_rejects(spark, awkward_dir, tmp_path):
    requests_path = table_path(awkward_dir, "score_requests")
    with pytest.raises(FileNotFoundError, match="model"):
        run_cli("score-requests", tmp_path / "absent", requests_path, tmp_path)

    run_cli(
        "score-requests",
        table_path(awkward_dir, "model_weights"),
        requests_path,
        tmp_path / "out",
    )
    run_cli("validate-requests", requests_path, tmp_path / "invalid")

    def query_expected(columns: str, condition: str):
        results_sql = f"({scoring_sql.SCORE_REQUESTS_BATCH}) JOIN score_requests USING (request_id)"
        return run_sql(
            awkward_dir,
            f"SELECT DISTINCT request_id, {columns} FROM {results_sql} WHERE {condition}",
        )

    lines = [
        line
        for path in tmp_path.glob("out/responses/part-*")
        for line in path.read_text().splitlines()
    ]
    responses = [tuple(json.loads(line).values()) for line in lines]
    rejects_df, invalid_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("out/rejects", "invalid")
    )
    assert_same_rows(
        responses, query_expected("risk_probability, prediction", "status = 'scored'")
    )
    assert_same_rows(
        rejects_df, query_expected("status, request_body", "status <> 'scored'")
    )
    assert_same_rows(
        invalid_df.drop("bad_fields"),
        query_expected("status, request_body", "status LIKE 'bad%'"),
    )


def test_stored_tree_scores_feed_by_feature_name(spark, awkward_dir, tmp_path):
    root = {
        "tree_no": 0,
        "node_depth": 0,
        "risk_share": 0.5,
        "left_id": 2,
        "right_id": 3,
    }
    leaves = [
        {"tree_no": 0, "node_depth": 1, "risk_share": risk_share}
        for risk_share in (0.1, 0.9)
    ]
    df = make_table(
        spark,
        "model_nodes",
        [root | {"feature": "ProductCategory_airtime", "threshold": 0.5}, *leaves],
    )
    df.write.parquet(str(tmp_path / "tree"))

    run_cli("fit-preparation", table_path(awkward_dir, "payments"), tmp_path / "fitted")
    run_cli(
        "score-feed",
        tmp_path / "fitted",
        tmp_path / "tree",
        table_path(awkward_dir, "payment_feed"),
        tmp_path / "out",
    )

    feed_sql = (
        f"({scoring_sql.SCORE_FEED_PAYMENTS}) JOIN payment_feed USING (delivery_id)"
    )
    risk_sql = "if(product_category = 'airtime', 0.9, 0.1)::DOUBLE"
    scores_sql = f"SELECT delivery_id, status, {risk_sql}, ({risk_sql} > 0.5)::INT FROM {feed_sql} WHERE status = 'scored'"
    rejects_sql = f"SELECT delivery_id, status FROM {feed_sql} WHERE status <> 'scored'"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/scores")),
        run_sql(awkward_dir, scores_sql),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/rejects")),
        run_sql(awkward_dir, rejects_sql),
    )


def test_scorecard_output_includes_all_features_and_intercept(
    spark, awkward_dir, tmp_path
):
    run_cli("scorecard", table_path(awkward_dir, "payments"), tmp_path / "card")
    scorecard_df = spark.read.parquet(str(tmp_path / "card"))
    assert (
        scorecard_df.select("feature", "coefficient").dropna().distinct().count() == 8
    )
    assert [row.feature for row in scorecard_df.filter("woe IS NULL").collect()] == [
        "(intercept)"
    ]
