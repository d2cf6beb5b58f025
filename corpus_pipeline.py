"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All stages
except the last preserve their input columns, whatever their names. Empty input gives empty output.

    spark-submit corpus_pipeline.py --data hdfs:///corpus --output hdfs:///corpus/prepared
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.files import SharedPath
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality_rules import drop_rejected
from skyledger.llm.queries import packing_manifest, read_documents, read_table
from skyledger.llm.tables import (
    materialize_and_clean_up,
    publish_table,
    register_inputs,
)
from skyledger.scratch import materialize
from skyledger.session import build_session


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Keep duplicates."""
    return drop_rejected(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences and recompute `n_chars` if present.

    Duplicate rows and documents that lose all their words are dropped. Null and empty texts are kept.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark.

    Null texts, empty texts and uncontaminated duplicates are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text contributes only an end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and read back by the
    next stage. Only the final output is retained.
    """

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_clean_up(run_stages)


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline like `run`, saving each stage's output to `<output>/<stage name>`.

    An interrupted run resumes after its last completed stage, so earlier tables can be deleted.
    Raises ValueError if the documents or the benchmark have changed since the original run.
    """
    output_dir = SharedPath(spark, output)
    inputs = [read_table(spark, sf_dir, name) for name in ("documents", "benchmark")]
    register_inputs(output_dir, inputs)

    def get_or_compute_stage(stage_number: int) -> DataFrame:
        if not stage_number:
            return read_documents(spark, sf_dir)
        name, stage = STAGES[stage_number - 1]
        if not (output_dir / name).exists():
            publish_table(
                partial(stage, spark, get_or_compute_stage(stage_number - 1), sf_dir),
                output_dir,
                name,
            )
        return spark.read.parquet((output_dir / name).uri)

    return get_or_compute_stage(len(STAGES))


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline and print the row count of each stage's table."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the folder of the documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's table"
    )
    options = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    run_into(spark, options.data, options.output)
    for name, _ in STAGES:
        if (table_path := SharedPath(spark, options.output) / name).exists():
            print(f"{name}: {spark.read.parquet(table_path.uri).count()} rows")


if __name__ == "__main__":
    main()
