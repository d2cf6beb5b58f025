"""Tests for the rule-based quality filter."""

import re
from collections import Counter
from random import Random

import pytest

from skyledger.llm.quality_rules import Threshold, apply_quality_rules, drop_rejected
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import executed_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "\r\n", "#", "é😀\t", " ", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", "a a a a a", "a a a a a a", f"{generate_text(0, 40_000)} " * 2]
    counts_df = apply_quality_rules(documents(spark, enumerate(texts))).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert collect_sorted_rows(counts_df) == [
        (i, *reference_counts(text)) for i, text in enumerate(texts)
    ]


def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark):
    words = generate_text(1, 120).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    failing_texts = {
        "words": "too short to keep",
        "repeat_word_ratio": " ".join(words + words[:30]),
        "mean_word_length": " ".join(word * 5 for word in words),
        "symbols_per_word": " | ".join(words),
        "capital_ratio": " ".join(words).upper(),
        "non_letter_ratio": " ".join(
            f"{word} {10**6 + i}" for i, word in enumerate(words)
        ),
        "stop_word_ratio": " ".join(f"{word}x" for word in words),
        "duplicate_line_ratio": " ".join(words) + "\nHome" * 4,
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    rows_by_id = collect_by_id(
        apply_quality_rules(
            documents(
                spark, enumerate([*failing_texts.values(), generate_text(1, 120)])
            )
        )
    )
    for doc_id, signal in enumerate(failing_texts):
        assert signal in rows_by_id[doc_id].failed_rules and not rows_by_id[doc_id].kept
    assert rows_by_id[len(failing_texts)].kept


def test_thresholds_are_inclusive_and_configurable(spark):
    def make_repetitive_text(n_words):
        return " ".join([*"abcde", *(f"w{i}" for i in range(n_words - 10)), *"abcde"])

    docs_df = documents(
        spark, [(1, make_repetitive_text(50)), (2, make_repetitive_text(49))]
    )
    thresholds = [Threshold("repeat_word_ratio", most=0.2)]
    assert collect_sorted_rows(drop_rejected(docs_df, thresholds).select("doc_id")) == [
        (1,)
    ]
    assert drop_rejected(docs_df, []).count() == 2
    with pytest.raises(ValueError, match="unknown signals"):
        apply_quality_rules(docs_df, [Threshold("elegance", least=1)])


def test_handles_edge_case_rows_and_preserves_columns(spark):
    text = generate_text(2, 50)
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    docs_df = with_clashing_columns(documents(spark, rows), "kept", "n_words")
    filtered_df = drop_rejected(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "kept")) == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert apply_quality_rules(docs_df).filter("kept AND n_words = 50").count() == 3
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_plan_has_no_shuffle_or_python_udfs(spark, sample_data):
    result_df = apply_quality_rules(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    assert_no_python_udfs(result_df)
    assert "Exchange" not in executed_plan(result_df)
