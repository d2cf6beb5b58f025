"""Tests for tokenization, packing plans and training sequence packing."""

import math
import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.packing import assemble_sequences, pack_pieces
from skyledger.llm.packing_plan import plan_sequences
from skyledger.llm.queries import TOKENIZER_FILE
from skyledger.llm.tokenizing import TOKEN_ID, tokenize_into_pieces
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

PIECE_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's é ́a ΟΔΟΣ İ 😀 x\x1c1,50€ <|endoftext|>'S",
    "a" * 9_000,
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30) | st.just(10**12)))
def test_plan_assigns_each_piece_once_within_capacity(histogram):
    assigned_counts = Counter()
    for lengths, n_sequences in plan_sequences(histogram, 40):
        assert n_sequences > 0 and 0 < sum(lengths) <= 40
        for length in lengths:
            assigned_counts[length] += n_sequences
    assert assigned_counts == Counter(histogram)


def test_plan_finds_exact_fits_missed_by_best_fit():
    assert plan_sequences({4: 2, 3: 4}, 10) == [((4, 3, 3), 2)]
    assert plan_sequences({8: 2, 4: 1, 5: 2, 3: 2, 2: 2}, 20)[0].lengths == (8, 8, 4)
    assert sorted(plan_sequences({7: 1, 5: 1, 2: 1}, 10)) == [((5,), 1), ((7, 2), 1)]


def test_packs_realistic_corpus_with_minimal_padding():
    rng = Random(6)
    lengths = [int(rng.lognormvariate(6.2, 1)) % 2048 + 1 for _ in range(20_000)]
    n_sequences = sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), 2048)
    )
    assert n_sequences <= 1.001 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_match_tokenizer_output(spark, name, by_word):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, seed * 3) for seed in range(60)]
    texts += [generate_text(0, 30_000), "a " * 63]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    docs_df = with_clashing_columns(documents(spark, rows), "length", "piece")
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_file(name), 64, 0, by_word), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, TOKEN_ID).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) == 64


def test_per_word_encoding_matches_full_text_encoding(spark):
    rng = Random(7)
    characters = [
        *map(chr, range(0x250)),
        *"aeinst .,!' " * 40,
        "\u0301",
        "<|endoftext|>",
        "Σ",
    ]
    texts = ["".join(rng.choices(characters, k=200)) for _ in range(1_000)]
    per_word_df, full_text_df = (
        tokenize_into_pieces(
            documents(spark, enumerate(texts)), tokenizer_file(), 2048, 0, by_word
        )
        for by_word in (True, False)
    )
    assert collect_sorted_rows(per_word_df) == collect_sorted_rows(full_text_df)


def test_packs_duplicate_pieces_into_full_sequences(spark):
    pieces_df = make_df(spark, [(1, 0, 3)] * 1_000, PIECE_SCHEMA).repartition(7)
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df, "rank", "offset", "copies"), 12
    )
    assignments = collect_sorted_rows(packed_df.select("sequence_id", "offset", "rank"))
    assert assignments == [
        (sequence_id, offset, "mine")
        for sequence_id in range(250)
        for offset in (0, 3, 6, 9)
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer_file(), 8, 0), 8
        ).count()
        == 0
    )
    for length in (None, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            pack_pieces(make_df(spark, [(1, 0, length)], PIECE_SCHEMA), 8)
