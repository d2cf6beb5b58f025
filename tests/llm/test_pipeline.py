"""End-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

import corpus_pipeline
from skyledger.llm.queries import read_table
from skyledger.scratch import materialize
from tests.llm.corpus import collect_by_id, generate_text, with_clashing_columns
from tests.support import make_arrow_table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ITEM = generate_text(90, 20)
PASSAGE = generate_text(91, 60)


def write_corpus(data_dir, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    benchmark_table = make_arrow_table(
        [(1, ITEM), (None, None)], "item_id BIGINT, text STRING"
    )
    pq.write_table(benchmark_table, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = [
        *[(1, f"{generate_text(1, 100)}\n{PASSAGE}")] * 2,
        (2, f"{PASSAGE}\n{generate_text(2, 100)}"),
        (3, generate_text(3, 30_000)),
        (None, generate_text(4, 100)),
        (10, generate_text(5, 100).upper()),
        (11, None),
        (12, ""),
        (20, generate_text(3, 30_000)),
        (30, f"{generate_text(2, 100)} with more"),
        (40, f"{generate_text(6, 100)} {ITEM}"),
    ]
    data_dir = write_corpus(tmp_path, texts)
    docs_df = with_clashing_columns(
        read_table(spark, data_dir, "documents"), "kept", "length"
    )
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, result_df)
        )
        docs_df, dropped_ids_by_stage[name] = result_df, input_ids - output_ids
    assert dropped_ids_by_stage == {
        "quality_rules": {10, 11, 12},
        "line_dedup": {20},
        "near_dedup": {30},
        "decontamination": {40},
    }
    rows_by_id = collect_by_id(docs_df)
    assert (rows_by_id[2].text, rows_by_id[2].n_chars) == (
        generate_text(2, 100),
        len(generate_text(2, 100)),
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert (
        {row.doc_id for row in packed_df.collect()}
        == rows_by_id.keys()
        == {1, 2, 3, None}
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed_df.count() == 0 and {"sequence_id", "offset"} <= set(
        packed_df.columns
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", raise_error("out of disk").cast("string"))

    def patch_stages(rules_stage, packing_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("rules", rules_stage), ("packing", packing_stage)],
        )

    data_dir = write_corpus(tmp_path, [(1, generate_text(1, 50)), (2, "short")])
    output_dir = tmp_path / "out"
    patch_stages(corpus_pipeline.filter_by_quality_rules, failing_stage)
    with pytest.raises(PySparkException, match="out of disk"):
        corpus_pipeline.run_into(spark, data_dir, str(output_dir))
    assert [path.name for path in output_dir.iterdir() if path.is_dir()] == ["rules"]

    patch_stages(failing_stage, corpus_pipeline.pack)
    corpus_pipeline.main(["--data", data_dir, "--output", str(output_dir)])
    assert capsys.readouterr().out == "rules: 1 rows\npacking: 1 rows\n"

    write_corpus(tmp_path, [(3, generate_text(3, 50))])
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_into(spark, data_dir, str(output_dir))
