"""Tests for the corpus queries against the sample tables."""

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from skyledger.llm import queries
from skyledger.llm.__main__ import main
from tests.support import assert_same_rows


def held_out_accuracy(predictions_df, truth_df, prediction_col, label_col):
    held_out_df = (
        predictions_df.filter("held_out")
        .join(truth_df, "doc_id")
        .filter(col(label_col).isNotNull())
    )
    return held_out_df.agg(
        avg((col(prediction_col) == col(label_col)).cast("int"))
    ).first()[0]


def test_benchmark_overlap_matches_reference_sql(spark, larger_data):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{larger_data}/{name}.parquet").create_view(name)
    expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL)
    result_df = queries.benchmark_overlap(spark, larger_data)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table", "predicted", "label", "least"),
    [
        (queries.quality_scores, "labels", "predicted", "quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted", "toxic", 0.95),
        (queries.predicted_languages, "documents", "lang_pred", "lang", 0.98),
    ],
)
def test_held_out_accuracy(spark, larger_data, query, table, predicted, label, least):
    result_df = query(spark, larger_data)
    truth_df = queries.read_table(spark, larger_data, table)
    assert (
        result_df.count() == queries.read_table(spark, larger_data, "documents").count()
    )
    assert held_out_accuracy(result_df, truth_df, predicted, label) >= least


def test_cli_writes_full_query_result(spark, sample_data, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(["rule_verdicts", "--data", sample_data, "--output", output_path])
    expected = queries.rule_verdicts(spark, sample_data).collect()
    assert_same_rows(spark.read.parquet(output_path), expected)
