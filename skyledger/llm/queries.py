"""Run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html). Queries process full tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from skyledger.files import SharedPath
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.language_id import identify_languages
from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.near_duplicates import cluster_near_duplicates
from skyledger.llm.packing import pack_pieces
from skyledger.llm.personal_data import find_personal_data
from skyledger.llm.quality_ranking import rank_quality
from skyledger.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from skyledger.llm.tokenizing import tokenize_into_pieces
from skyledger.llm.toxicity import score_toxicity
from skyledger.llm.url_templates import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    is_thin_content,
)
from skyledger.sources.dataset import Dataset

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

QUALITY_CUTOFF = 0.3
TOXICITY_CUTOFF = 0.5

_SMALL_FILE_BYTES = 128 << 20

# DuckDB SQL equivalent of `benchmark_overlap`.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
),
items AS (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
ngrams AS (
    SELECT id::VARCHAR AS item_id, width, unnest(list_transform(range(len(words) - width + 1),
        lambda i: array_to_string(words[i + 1:i + width], ' '))) AS ngram
    FROM items
),
places AS (
    SELECT id, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM texts WHERE NOT is_item
),
ahead AS (
    SELECT id, place,
        list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
        AS words
    FROM places
),
windows AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM ahead),
hits AS (
    SELECT id, item_id, unnest(range(place, place + windows.width)) AS place
    FROM windows JOIN ngrams
        ON windows.width = ngrams.width AND array_to_string(words[:windows.width], ' ') = ngram
),
totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(Dataset(spark, sf_dir).path(table_name))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the `documents` table. A single small file yields one split, so it is repartitioned."""
    docs = read_table(spark, sf_dir, "documents")
    path = SharedPath(spark, Dataset(spark, sf_dir).path("documents"))
    if path.is_file() and path.file_size() < _SMALL_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to its URL template's thin-content rate."""
    is_thin = is_thin_content(col("html").cast("string"))
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES, label=is_thin)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    docs = read_documents(spark, sf_dir)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter("certain", lambda span: span["kind"] == kind)).cast("long")

    pii_df = find_personal_data(read_documents(spark, sf_dir))
    return pii_df.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(col("certain")), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality score, holding out 20% of the labels for evaluation."""
    docs = read_documents(spark, sf_dir)
    ranked_df = rank_quality(
        docs, _read_training_labels(spark, sf_dir, "quality"), cutoff=QUALITY_CUTOFF
    )
    return ranked_df.select(*_prediction_columns(QUALITY_CUTOFF), "strength")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity score and toxic spans, holding out 20% of the labels."""
    docs = read_documents(spark, sf_dir)
    scored_df = score_toxicity(docs, _read_training_labels(spark, sf_dir, "toxic"))
    formatted = transform(
        "spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return scored_df.select(
        *_prediction_columns(TOXICITY_CUTOFF), concat_ws(",", formatted).alias("spans")
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 25% of the documents."""
    docs = read_documents(spark, sf_dir)
    is_held_out = _in_fold(2, folds=4)
    return identify_languages(docs, docs.filter(~is_held_out)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_documents(spark, sf_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    The tokenizer is loaded from `tokenizer_dir`, or else the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed runs."""
    return remove_repeated_lines(read_documents(spark, sf_dir).select("doc_id", "text"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and rule results; `base_failed` flags short or repetitive text."""
    evaluated_df = apply_quality_rules(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    base_rules = lit([rule.signal for rule in BASE_THRESHOLDS])
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its lowest document id."""
    return cluster_near_duplicates(read_documents(spark, sf_dir))


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(0, folds=5))
    return labels.select("doc_id", col(label_column).alias("label"))


def _prediction_columns(cutoff: float) -> list[Column | str]:
    predicted = (col("score") >= cutoff).cast("int")
    return [
        "doc_id",
        _in_fold(0, folds=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
