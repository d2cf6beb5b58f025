"""Tests for DartMinHash signatures, connected components and near-duplicate clustering."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.components import connected_components
from skyledger.llm.dart_minhash import (
    ShingleSets,
    paired_similarities,
    compute_signatures,
    similarity_matrix,
)
from skyledger.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows


def apply_random_edits(text, n_edits, seed):
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def reference_weights(text, shingle_size=5):
    words = text.lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    counts = Counter(tuple(words[i : i + shingle_size]) for i in starts)
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_similarity(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def reference_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def test_exact_similarities_match_reference():
    texts = [
        apply_random_edits(generate_text(1, 60), seed % 5, seed) + " la" * (seed % 9)
        for seed in range(40)
    ]
    texts += ["", "one", "ONE", "one two", "la " * 30]
    weights = [reference_weights(text) for text in texts]
    expected = np.array(
        [[reference_similarity(a, b) for b in weights] for a in weights]
    )
    shingle_sets, reversed_sets = (
        ShingleSets.of(pa.array(batch), 5) for batch in (texts, texts[::-1])
    )
    assert np.allclose(
        paired_similarities(shingle_sets, reversed_sets), np.fliplr(expected).diagonal()
    )
    np.fill_diagonal(expected, 0)
    assert np.allclose(similarity_matrix(shingle_sets), expected)


@pytest.mark.parametrize(
    "pair",
    [
        ("a " * 20 + "b c", "a a b " + "c " * 50),
        (generate_text(2, 3_000), generate_text(2, 30_000)),
        (generate_text(3, 40), apply_random_edits(generate_text(3, 40), 5, 0)),
    ],
    ids=["weights", "sizes", "edits"],
)
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    signatures = compute_signatures(ShingleSets.of(pa.array(pair), 1), 4_000)
    expected = reference_similarity(*(reference_weights(text, 1) for text in pair))
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.03)
    assert np.array_equal(
        compute_signatures(ShingleSets.of(pa.array(pair[1:]), 1), 4_000)[0],
        signatures[1],
    )


def test_connected_components_match_reference_on_chain_and_random_edges(spark):
    rng = Random(9)
    chain = rng.sample(range(25), 25)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(25, 90), k=2) for _ in range(35)),
    ]
    components_df = connected_components(
        make_df(spark, edges, "node BIGINT, other BIGINT")
    )
    roots = enumerate(reference_roots(90, edges))
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root in roots if root < node
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 10_000], ids=["one tile", "many tiles"]
)
def test_clusters_match_all_pairs_comparison(spark, block_bytes):
    texts = [
        apply_random_edits(generate_text(1, 120), 1 + seed % 5, seed)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(2, 80)} {generate_text(100 + seed, 6 + seed)}"
        for seed in range(40)
    ]
    texts += (
        [generate_text(3, 50)] * 30
        + [generate_text(200 + seed, 50) for seed in range(20)]
        + [generate_text(4, 100)]
    )
    for seed in range(12):
        texts.append(apply_random_edits(texts[-1], 2, seed))
    Random(0).shuffle(texts)
    weights = [reference_weights(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if reference_similarity(weights[a], weights[b]) >= 0.8
    ]
    docs_df = documents(spark, enumerate(texts))
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df, SimilaritySettings(block_bytes=block_bytes))
    ) == [
        (i, root, i == root)
        for i, root in enumerate(reference_roots(len(texts), edges))
    ]


def test_handles_edge_case_rows_and_long_documents(spark):
    long_text = generate_text(5, 150_000)
    short_text = generate_text(6, 40)
    rows = [
        *[(1, short_text)] * 3,
        (None, short_text.upper()),
        (None, "Without an id"),
        (2, None),
        (3, ""),
        (4, " "),
        (5, long_text),
        (6, apply_random_edits(long_text, 500, 0)),
        (7, f"{long_text[:400_000]} {generate_text(7, 80_000)}"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "node", "content", "class_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (None,),
        (1,),
        (2,),
        (4,),
        (5,),
        (7,),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
