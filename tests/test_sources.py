import os
import random
import re
import shutil
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from payrisk.operators.examples import feature_names
from payrisk.runtime import create_local_df
from payrisk.sources import batch_table
from payrisk.sources.batch_table import BatchTable
from payrisk.sources.csv_files import (
    copy_as_csv,
    read_csv_as_strings,
    read_export_lines,
    write_csv,
)
from payrisk.sources.files import FilePath
from payrisk.sources.payments import read_raw_payments
from payrisk.sources.snapshots import (
    find_latest_snapshot_path,
    publish_snapshot,
    read_latest_snapshot,
    format_timestamped_path,
)
from payrisk.sources.tables import read_table
from tests.support import INF, NAN, assert_same_rows, settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}


class TestCsv:
    def test_round_trip_handles_special_characters_and_extreme_numbers(
        self, spark, tmp_path
    ):
        # Generate random strings from characters that need special handling in CSV.
        rng = random.Random(4)
        texts = [
            "".join(rng.choices('a ,"\\\n\r\t#é\0 ', k=rng.randrange(1, 7)))
            for _ in range(3000)
        ]
        rows = [
            (text, rng.choice([INF, -INF, 1e-300, rng.random()]), text[::-1])
            for text in [*texts, "x" * 50_000]
        ]
        df = create_local_df(
            spark,
            [*rows, ("", NAN, "null")],
            "first string, number double, last string",
        )
        assert_same_rows(
            copy_as_csv(df, str(tmp_path / "new/folder")), [*rows, (None, None, "null")]
        )

    def test_rerun_overwrites_previous_output(self, spark, tmp_path):
        copy_as_csv(spark.range(9), str(tmp_path))
        assert copy_as_csv(spark.range(3), str(tmp_path)).count() == 3

    def test_does_not_overwrite_unrelated_files(self, spark, tmp_path):
        (tmp_path / "precious.txt").write_text("keep")
        for path in (tmp_path, tmp_path / "precious.txt"):
            with pytest.raises(FileExistsError, match="something other"):
                write_csv(spark.range(1), str(path), replace=True)
        assert (tmp_path / "precious.txt").read_text() == "keep"

    def test_raw_payments_are_mapped_by_header_and_numbered_across_splits(
        self, spark, tmp_path
    ):
        header = "Remark,Amount,CustomerId,TransactionStartTime,FraudResult"
        for file_name, amounts in [
            ("b.csv", range(701, 901)),
            ("a.csv", range(1, 701)),
        ]:
            lines = [header, *(f'x,{n},"c,1",,NA' for n in amounts)]
            (tmp_path / file_name).write_text("\r\n".join(lines))
        with settings(spark, SMALL_SPLITS_CONF):
            payments_df = read_raw_payments(spark, str(tmp_path))
            actual_df = payments_df.select(
                "row_key", "amount", "customer_id", "fraud_result", "channel_id"
            )
            assert_same_rows(
                actual_df, [(n, n, "c,1", None, None) for n in range(1, 901)]
            )

    def test_raw_payments_round_trip(self, spark, awkward_dir, tmp_path):
        copied_df = copy_as_csv(
            read_table(spark, awkward_dir, "payments"), str(tmp_path)
        )
        assert_same_rows(read_raw_payments(spark, str(tmp_path)), copied_df)

    def test_multiline_file_is_read_in_multiple_partitions(self, spark, tmp_path):
        raw_fields = {
            100: '"two\r\nlines"',
            200: '5" disk',
            300: '"' + 'long ""\n\n' * 900 + '"',
            400: '"a,b"',
        }
        expected_fields = {
            100: "two\r\nlines",
            200: '5" disk',
            300: 'long "\n\n' * 900,
            400: "a,b",
        }
        lines = [
            "number,text",
            *(f"{n},{raw_fields.get(n, 'plain')}" for n in range(1, 900)),
        ]
        (tmp_path / "one.csv").write_text("\r\n".join(lines))
        with settings(spark, SMALL_SPLITS_CONF):
            records_df = read_csv_as_strings(spark, str(tmp_path), ["number", "text"])
            assert records_df.select(F.spark_partition_id()).distinct().count() > 3
            numbered_df = read_csv_as_strings(
                spark, str(tmp_path), ["number", "text"], numbered=True
            )
            assert_same_rows(
                numbered_df,
                [(n, str(n), expected_fields.get(n, "plain")) for n in range(1, 900)],
            )

    def test_rejects_files_with_mismatched_headers(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text(
            "CustomerId,Amount,TransactionStartTime\nc,1,\n"
        )
        (tmp_path / "b.csv").write_text(
            "Amount,CustomerId,TransactionStartTime\n1,2,\n"
        )
        with pytest.raises(PySparkException, match="does not fit the header"):
            read_raw_payments(spark, str(tmp_path))

    def test_missing_or_invalid_raw_payments_raise_descriptive_errors(
        self, spark, tmp_path
    ):
        with pytest.raises(FileNotFoundError, match="raw payment data"):
            read_raw_payments(spark, str(tmp_path / "absent.csv"))
        (tmp_path / "short.csv").write_text("customerid,Amount\nc,1\n")
        with pytest.raises(ValueError, match="CustomerId, TransactionStartTime"):
            read_raw_payments(spark, str(tmp_path / "short.csv"))
        (tmp_path / "wordy.csv").write_text(
            "CustomerId,Amount,TransactionStartTime\nc,ten,\n"
        )
        with pytest.raises(PySparkException, match="Amount is not a valid double: ten"):
            read_raw_payments(spark, str(tmp_path / "wordy.csv")).collect()

    def test_export_lines_are_numbered_per_file(self, spark, tmp_path, join_mode):
        lines_by_file = {
            "big + 1%.csv": [f"line {n}" if n % 9 else "" for n in range(1, 1200)],
            "small.csv": ["only"],
        }
        for name, lines in lines_by_file.items():
            (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected = [
            (name, n, line)
            for name, lines in lines_by_file.items()
            for n, line in enumerate(lines, 1)
        ]
        with settings(spark, SMALL_SPLITS_CONF):
            assert_same_rows(read_export_lines(spark, str(tmp_path)), expected)


def test_reads_raw_payments_from_partitioned_parquet(spark, awkward_dir, tmp_path):
    payments_df = read_table(spark, awkward_dir, "payments")
    payments_df.write.partitionBy("provider_id").parquet(str(tmp_path / "lake"))
    assert_same_rows(read_raw_payments(spark, str(tmp_path / "lake")), payments_df)


class TestSnapshots:
    def test_path_timestamp_is_local_time_truncated_to_minute(self):
        assert (
            format_timestamped_path(
                "out/r_{timestamp}", datetime(2025, 6, 30, 22, 5, 59, tzinfo=UTC)
            )
            == "out/r_20250701_0105"
        )

    def test_missing_or_empty_directory_raises(self, spark, tmp_path):
        for directory in (tmp_path / "absent", tmp_path):
            with pytest.raises(FileNotFoundError):
                find_latest_snapshot_path(spark, str(directory))

    def test_latest_snapshot_is_selected_by_modification_time(self, spark, tmp_path):
        (tmp_path / "z.csv").write_text("not,a,snapshot\n")
        os.utime(tmp_path / "z.csv", (1, 1))
        lines = [
            "feature1,feature2,is_high_risk",
            *(f"{i},{50 + i},{i % 2}" for i in range(50)),
        ]
        (tmp_path / "a.csv").write_text("\n".join(lines))
        expected = [(i + 1, None, [i, 50 + i], i % 2) for i in range(50)]
        assert_same_rows(read_latest_snapshot(spark, str(tmp_path)), expected)

    def test_preserves_case_and_special_characters_in_feature_names(
        self, spark, tmp_path
    ):
        names = ["tv", "TV", "tv ", 'a,"b"', "a.b`c", "line\nbreak"]
        df = (
            spark.range(1)
            .select("id", *map(F.lit, range(7)))
            .toDF("row_key", *names, "is_high_risk")
        )
        publish_snapshot(df, str(tmp_path / "first"))
        assert feature_names(read_latest_snapshot(spark, str(tmp_path))) == names

    def test_failed_write_does_not_publish_partial_snapshot(self, spark, tmp_path):
        publish_snapshot(spark.range(3), str(tmp_path / "z_first"))
        failing_df = spark.range(100).select(
            F.when(F.col("id") == 99, F.raise_error("stop")).otherwise(1)
        )
        with pytest.raises(PySparkException):
            publish_snapshot(failing_df, str(tmp_path / "second"))
        assert find_latest_snapshot_path(spark, str(tmp_path)).endswith("z_first")
        publish_snapshot(spark.range(3), str(tmp_path / "second"))
        assert find_latest_snapshot_path(spark, str(tmp_path)).endswith("second")
        with pytest.raises(FileExistsError):
            publish_snapshot(spark.range(3), str(tmp_path / "z_first"))


def test_keyed_table_upserts_idempotently_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "_BATCHES_PER_COMPACTION", 2)

    def make_df(**values: int):
        return create_local_df(spark, values.items(), "k string, v int")

    table = BatchTable.open_or_create(make_df(), str(tmp_path / "table"), ["k"])
    expected = {}
    assert table.read().count() == 0
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": 3}, {}, {"b": 5}, {"c": 6}]
    ):
        assert table.write(make_df(**updates), batch_id)
        assert not table.write(make_df(a=-1), batch_id)
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(as_of=1), [("a", 2), ("b", 1)])
    assert (tmp_path / "table/compacted/00/00/00/04").exists()


@pytest.mark.parametrize("keys", [["id"], []], ids=["keyed", "appended"])
def test_listings_and_file_scans_stay_bounded_after_many_batches(
    spark, tmp_path, monkeypatch, keys
):
    table = BatchTable.open_or_create(spark.range(0), str(tmp_path / "table"), keys)
    table.write(spark.range(1000))
    table.write(spark.range(1, numPartitions=1))
    for batch_id in range(2, 305):
        if batch_id % 100:
            # Copy a batch directory to simulate writing the same rows again.
            changes_dir = tmp_path / "table/changes/00/00"
            shutil.copytree(
                changes_dir / "00/01",
                changes_dir / f"{batch_id // 100:02}/{batch_id % 100:02}",
            )
        else:
            table.write(spark.range(1))
    listings, original_entries = [], FilePath.entries
    monkeypatch.setattr(
        FilePath,
        "entries",
        lambda path: listings.append(original_entries(path)) or listings[-1],
    )

    assert table.last_batch == 304
    assert sum(map(len, listings)) < 25
    df = table.read()
    assert df.count() == (1000 if keys else 1304)
    assert len({re.search(r"(/\d\d){4}", path)[0] for path in df.inputFiles()}) == (
        5 if keys else 8
    )
    assert max(map(len, listings)) <= 100
    if keys:
        pruned_df = table.read(as_of=300, near=spark.range(7, 8))
        assert 7 in {row.id for row in pruned_df.collect()}
        assert (
            pruned_df.select(F.input_file_name()).distinct().count()
            == 1
            < len(pruned_df.inputFiles())
        )
