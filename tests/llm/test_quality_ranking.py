"""Tests for Bradley-Terry quality ranking."""

import numpy as np
import pytest

from skyledger.llm.logistic import probability
from skyledger.llm.quality_ranking import fit_bradley_terry, rank_quality
from tests.llm.corpus import (
    collect_by_id,
    documents,
    labels,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ### "),
    lambda text: " ".join(text.split()[:2] * 40),
)


@pytest.fixture(scope="module")
def corpus():
    texts = [generate_text(seed, 40 + seed) for seed in range(200)]
    return [
        (TEXT_CORRUPTIONS[i % 3](text), 0) if i % 4 == 0 else (text, 1)
        for i, text in enumerate(texts)
    ]


def run_ranking(spark, corpus, **options):
    docs_df = documents(spark, ((i, text) for i, (text, _) in enumerate(corpus)))
    labels_df = labels(spark, ((i, label) for i, (_, label) in enumerate(corpus[:100])))
    return collect_by_id(rank_quality(docs_df, labels_df, pairs=5_000, **options))


def test_fit_recovers_weights_from_pairwise_comparisons():
    rng = np.random.default_rng(0)
    true_weights, (left, right) = np.array([1.5, -0.5]), rng.normal(size=(2, 20_000, 2))
    left_wins = (
        rng.random(20_000) < probability((left - right) @ true_weights)
    ).reshape(-1, 1)
    fitted_weights = fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left), ridge=0.1
    )
    assert np.allclose(fitted_weights, true_weights, atol=0.06)


def test_classifies_unlabelled_documents(spark, corpus):
    rows_by_id = run_ranking(spark, corpus, cutoff=0.3, sample_rows=80)
    assert [rows_by_id[i].kept for i in range(200)] == [
        bool(label) for _, label in corpus
    ]
    assert all(
        row.kept == (row.score >= 0.3) and 0 <= row.score <= 1
        for row in rows_by_id.values()
    )


def test_rejects_configured_share_of_lowest_ranked_documents(spark, corpus):
    ranked_rows = sorted(
        run_ranking(spark, corpus, reject_share=0.6).values(),
        key=lambda row: row.strength,
    )
    kept_flags = [row.kept for row in ranked_rows]
    assert kept_flags == sorted(kept_flags) and 114 <= kept_flags.count(False) <= 120


def test_handles_edge_case_rows_and_labels(spark, corpus):
    rows = [(i, text) for i, (text, _) in enumerate(corpus[:40])]
    rows += [
        rows[1],
        (None, rows[1][1]),
        (50, None),
        (51, ""),
        (52, generate_text(0, 400_000)),
    ]
    label_rows = [(i, label) for i, (_, label) in enumerate(corpus[:40])] * 2
    label_rows += [(None, 1), (50, None), (51, 0), (51, 1), (999, 1)]
    docs_df = with_clashing_columns(
        documents(spark, rows), "features", "strength", "kept"
    )
    result_df = rank_quality(docs_df, labels(spark, label_rows), pairs=2_000)
    scores = collect_sorted_rows(result_df.select("doc_id", "score"))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[None] == dict(scores)[1] and dict(scores)[50] == dict(scores)[51]
    )


def test_keeps_all_documents_when_no_training_pairs_exist(spark):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    assert rank_quality(docs_df, labels(spark, [(1, 0)])).filter("kept").count() == 2
    assert rank_quality(documents(spark, []), labels(spark, [])).count() == 0
