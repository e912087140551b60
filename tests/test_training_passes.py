"""Test that training data preparation avoids extra scans and copies of wide rows."""

from pyspark.sql import functions as F

from payrisk.operators.splits import with_stratified_folds
from payrisk.sources.csv_files import read_csv_as_strings
from tests.support import assert_same_rows


def test_fold_boundaries_are_computed_in_single_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(600, numPartitions=2).selectExpr(
        "id AS example_id", "int(id % 2) AS is_high_risk"
    )
    folds_df = with_stratified_folds(df.mapInArrow(count_rows, df.schema))
    assert rows_read.value == 600
    assert_same_rows(
        folds_df.select("example_id", "fold"), [(i, i // 60) for i in range(600)]
    )


def test_csv_header_is_skipped_without_generate_node(spark, tmp_path, capsys):
    (tmp_path / "rows.csv").write_text("a,b\n1,2\n3,4\n")
    records_df = read_csv_as_strings(spark, str(tmp_path), ["a", "b"]).filter(
        F.col("c1").cast("int") > 2
    )
    records_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert_same_rows(records_df, [("3", "4")])
