"""Tests for the linear-chain CRF and toxicity scoring. The insults are made-up words."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa

from skyledger.llm.chain_crf import ChainCrf, Chains
from skyledger.llm.samples import sample_texts
from skyledger.llm.toxicity import SpanTagger, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    documents,
    labels,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ("grobnak", "zlurpface", "muckwit")


def generate_toxic_text(seed):
    rng = Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


CORPUS = [
    (generate_toxic_text(seed), 1) if seed % 4 == 0 else (generate_text(seed, 60), 0)
    for seed in range(240)
]
TEXTS = [(i, text) for i, (text, _) in enumerate(CORPUS)]
KNOWN_LABELS = [(i, toxic) for i, (_, toxic) in enumerate(CORPUS[:160])]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=4), -0.3, 2 * rng.normal(size=(2, 2)))
    lengths, expected = [1, 9, 2, 6], []
    codes = rng.integers(4, size=sum(lengths))
    for chain in np.split(codes, np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        transition_scores = crf.transitions[
            tag_sequences[:, :-1], tag_sequences[:, 1:]
        ].sum(axis=1)
        weights = np.exp(
            tag_sequences @ (crf.weights[chain] + crf.bias) + transition_scores
        )
        expected.extend(weights @ tag_sequences / weights.sum())
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert np.allclose(
        crf.marginals(Chains(np.arange(4).reshape(4, 1), codes, is_first)), expected
    )


def test_tags_ambiguous_word_from_context():
    neutral, insult, ambiguous = 0, 1, 2
    codes = np.array([neutral, insult, ambiguous, neutral, ambiguous, neutral] * 50)
    tags = np.array([0, 1, 1, 0, 0, 0] * 50)
    chains = Chains(np.arange(3).reshape(3, 1), codes, np.arange(300) % 6 == 0)
    assert np.array_equal(ChainCrf.fit(chains, tags, 3).marginals(chains) > 0.5, tags)


def test_span_offsets_use_code_points():
    texts, toxic_labels = zip(*CORPUS)
    tagger = SpanTagger.fit(pa.array(texts), np.array(toxic_labels, bool))
    texts = [
        "",
        "é😀 the «Grobnak» of it",
        "fine words",
        "muckwit, zlurpface and the muckwit",
    ]
    spans = tagger.tag(pa.array(texts))[-1].to_pylist()
    assert [
        [text[s["start"] : s["end"]] for s in text_spans]
        for text, text_spans in zip(texts, spans)
    ] == [
        [],
        ["«Grobnak»"],
        [],
        ["muckwit, zlurpface", "muckwit"],
    ]


def test_classifies_unlabelled_documents(spark):
    rows_by_id = collect_by_id(
        score_toxicity(documents(spark, TEXTS), labels(spark, KNOWN_LABELS))
    )
    assert [int(rows_by_id[i].score >= 0.5) for i in range(240)] == [
        toxic for _, toxic in CORPUS
    ]
    assert [int(bool(rows_by_id[i].spans)) for i in range(240)] == [
        toxic for _, toxic in CORPUS
    ]


def test_handles_edge_case_rows_and_labels(spark):
    long_text = generate_text(1, 300_000)
    edge_case_rows = [
        (None, generate_toxic_text(4)),
        (301, None),
        (302, ""),
        (303, long_text),
    ]
    edge_case_rows += [(304, f"{long_text} {generate_toxic_text(8)}")] * 2
    docs_df = with_clashing_columns(
        documents(spark, TEXTS + edge_case_rows), "spans", "tokens"
    )
    labels_df = labels(
        spark,
        [*KNOWN_LABELS, *KNOWN_LABELS, (None, 1), (301, None), (302, 0), (302, 1)],
    )
    scored_df = score_toxicity(docs_df, labels_df).filter(
        "doc_id > 300 OR doc_id IS NULL"
    )
    assert collect_sorted_rows(
        scored_df.selectExpr("doc_id", "score >= 0.5", "size(spans) > 0")
    ) == [
        (None, True, True),
        *((doc_id, False, False) for doc_id in (301, 302, 303)),
        *[(304, True, True)] * 2,
    ]


def test_sampling_shortens_long_texts_to_fit_budget_without_dropping_others(spark):
    short_texts = [generate_toxic_text(seed) for seed in range(40)]
    long_texts = [
        f"start{n} {generate_text(n, n)[:n]} end{n}" for n in (29_000, 29_900, 200_000)
    ]
    clean_text = generate_text(1, 9_000)[:30_000]
    rows = [(i, 1, text) for i, text in enumerate(short_texts + long_texts)] + [
        (50, 0, clean_text),
        (51, 0, None),
    ]
    labelled_df = make_df(spark, rows, "doc_id BIGINT, label INT, text STRING")
    clean_sample, *toxic_samples = sample_texts(labelled_df, 100, 30_000)[
        "text"
    ].to_pylist()
    assert clean_sample == clean_text and set(short_texts) <= set(toxic_samples)
    shortened = sorted(set(toxic_samples) - set(short_texts))
    assert [(t[:12], t[-12:]) for t in shortened] == [
        (t[:12], t[-12:]) for t in sorted(long_texts)
    ]
    assert len(set(map(len, shortened))) == 1
    assert 29_900 < sum(map(len, toxic_samples)) <= 30_000


def test_scores_are_zero_without_toxic_labels(spark):
    for label_rows in ([], [(0, 0), (1, 0)]):
        scored_df = score_toxicity(
            documents(spark, TEXTS[:3]), labels(spark, label_rows)
        )
        assert collect_sorted_rows(scored_df) == [(i, 0.0, []) for i in range(3)]
    assert (
        score_toxicity(documents(spark, []), labels(spark, KNOWN_LABELS)).count() == 0
    )
