"""Tests for detecting and removing benchmark contamination."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col, xxhash64

from skyledger.llm.decontamination import (
    _apply_bloom_filter,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import executed_plan, make_df, collect_sorted_rows

QUESTION = "Which of the nine moons of the red giant has the longest night?"


def benchmark(spark, items):
    return make_df(spark, list(items), "item_id BIGINT, text STRING")


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 10)
        ngrams = [
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_contamination_matches_reference_for_each_join_strategy(spark, limit, join):
    rng = Random(2)

    def make_text(length):
        return "".join(rng.choices(["a ", "A, ", "b\n", "b-", "É ", "é "], k=length))

    items = [
        (i, make_text(size))
        for i, size in enumerate([0, 4, 5, 6, 9, 10, 11, 40, 60, 60, 60, 60])
    ]
    items += [(None, "É é É"), (3, "b b b a a"), (20, None)]
    texts = [make_text(rng.randint(0, 150)) for _ in range(80)] + [
        item for _, item in items
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, items),
        max_broadcast_bytes=limit,
    )
    assert_no_python_udfs(result_df)
    assert join in executed_plan(result_df)
    assert collect_sorted_rows(result_df) == [
        (i, *reference_overlap(text, items)) for i, text in enumerate(texts)
    ]


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ngrams_df = spark.range(3_000_000).select(xxhash64("id").alias("ngram_hash"))
    starts_df = spark.range(2_900_000, 3_100_000).toDF("start")
    candidates_df = _apply_bloom_filter(
        starts_df.withColumn("window_hash", xxhash64("start")), ngrams_df
    )
    counts_by_hit = dict(
        candidates_df.groupBy(col("start") < 3_000_000).count().collect()
    )
    assert counts_by_hit[True] == 100_000 and counts_by_hit[False] < 1_000


def test_detects_contamination_at_end_of_long_document(spark):
    docs_df = documents(spark, [(1, f"{generate_text(0, 200_000)} {QUESTION.upper()}")])
    [row] = find_contamination(docs_df, benchmark(spark, [(7, QUESTION)])).collect()
    assert (row.hit_words, row.item_ids) == (list(range(200_000, 200_013)), ["7"])


def test_handles_fully_contaminated_long_document(spark):
    docs_df = documents(spark, [(1, f"{QUESTION} " * 20_000)])
    [row] = find_contamination(docs_df, benchmark(spark, [(7, QUESTION)])).collect()
    assert len(row.hit_words) == row.n_words == 260_000


def test_removes_contaminated_documents_or_spans(spark):
    contaminated_text = f"— Quiz: {QUESTION.replace(' ', '  ')} Answer below."
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (None, contaminated_text),
        (None, "fine"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "start", "ngram", "hit_words", "item_id"
    )
    benchmark_df = with_clashing_columns(
        benchmark(spark, [(1, QUESTION)] * 2), "doc_id"
    )
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    redacted_df = cut_contaminated_spans(docs_df, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == rows[3:]
    assert collect_sorted_rows(redacted_df.groupBy("text").count()) == [
        (None, 1),
        ("", 1),
        ("fine", 1),
        ("— Quiz: Answer below.", 3),
    ]
    assert find_contamination(docs_df, benchmark_df).count() == 5


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, QUESTION)])
    benchmark_df = benchmark(spark, [(1, QUESTION)])
    assert (
        collect_by_id(find_contamination(docs_df, benchmark(spark, [])))[1].hit_words
        == []
    )
    assert drop_contaminated(documents(spark, []), benchmark_df).count() == 0
