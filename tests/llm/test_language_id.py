"""Tests for language identification by cross-parsing."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import concat, lit, unhex

from skyledger.llm.language_id import (
    count_phrases,
    identify_languages,
    build_parsing_automaton,
    build_symbol_table,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": "ka mi to ra ne su an er".split(),
    "bb": "ka um ol ri en sü ang ber".split(),
    "cc": "да не ли ко ра ст".split(),
}


def make_examples(spark, *extra_rows):
    rows = [
        (generate_text(seed, 80, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(8)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)] + list(extra_rows)
    return make_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")


def reference_phrases(text, sample):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def test_phrase_counts_match_reference_greedy_parse():
    rng = Random(5)
    samples = ["".join(rng.choices("abé", k=700)).encode(), b"abcabcabca", b"a" * 300]
    texts = ["".join(rng.choices("aaabbcéz", k=rng.randint(0, 900))) for _ in range(30)]
    texts += ["a" * 2_000, "abc" * 700, samples[0].decode(), ""]
    symbols = build_symbol_table(samples)
    automata = [build_parsing_automaton(sample, symbols) for sample in samples]
    expected = [
        [reference_phrases(text.encode(), sample) for sample in samples]
        for text in texts
    ]
    assert count_phrases(pa.array(texts), symbols, automata).tolist() == expected


def test_phrase_counts_ignore_case_digits_and_punctuation():
    symbols = build_symbol_table([b"one two three "])
    automata = [build_parsing_automaton(b"one two three ", symbols)]
    texts = pa.array(["One", "", "### one, 2025 TWO!! three.", "two one"])
    assert count_phrases(texts, symbols, automata).tolist() == [[1], [0], [1], [2]]


def test_parses_long_periodic_text_in_linear_time():
    symbols = build_symbol_table([b"aaa"])
    automata = [build_parsing_automaton(b"aaa", symbols)]
    assert count_phrases(pa.array(["a" * 3_000_000]), symbols, automata).tolist() == [
        [1_000_000]
    ]


def test_identifies_language_of_unseen_documents(spark):
    expected = list(LANGUAGES) * 20
    texts = [
        generate_text(100 + i, 5 + i, LANGUAGES[lang]).upper()
        for i, lang in enumerate(expected)
    ]
    rows_by_id = collect_by_id(
        identify_languages(
            documents(spark, enumerate(texts)), make_examples(spark), 5, 2_000
        )
    )
    assert [rows_by_id[i].language for i in range(60)] == expected
    assert all(0.5 < row.score <= 1 for row in rows_by_id.values())


def test_handles_edge_case_rows_and_long_mixed_language_document(spark):
    mostly_bb = f"{generate_text(50, 5_000, LANGUAGES['aa'])} {generate_text(51, 300_000, LANGUAGES['bb'])}"
    rows = [
        (None, "дане кора"),
        (1, None),
        (2, ""),
        (3, "12 ... 😀"),
        *[(4, mostly_bb)] * 2,
    ]
    edge_case_examples = [
        (None, "kamito", "aa"),
        (90, None, "dd"),
        (91, "404", "ee"),
        (92, "kami", None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "language", "lang")
    actual = collect_sorted_rows(
        identify_languages(
            docs_df, with_clashing_columns(make_examples(spark, *edge_case_examples))
        )
    )
    assert [row[1] for row in actual] == ["cc", "und", "und", "und", "bb", "bb"]
    assert [row[2] for row in actual[1:4]] == [0, 0, 0]


def test_samples_across_full_length_of_long_training_example(spark):
    mixed_text = f"{generate_text(60, 6_000, LANGUAGES['aa'])} {generate_text(61, 6_000, LANGUAGES['cc'])}"
    rows = [
        (1, mixed_text, "long"),
        (2, f"{generate_text(62, 80, LANGUAGES['bb'])} дане кора", "short"),
    ]
    examples_df = make_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    docs_df = documents(spark, [(1, generate_text(63, 50, LANGUAGES["cc"]))])
    assert identify_languages(docs_df, examples_df).first().language == "long"


def test_tolerates_invalid_utf8(spark):
    # Simulate corrupted text by appending an invalid UTF-8 byte.
    invalid_byte = unhex(lit("ff")).cast("string")
    corrupted_df = make_examples(spark).withColumn("text", concat("text", invalid_byte))
    assert (
        identify_languages(corrupted_df, corrupted_df).filter("language = 'cc'").count()
        == 8
    )


def test_handles_ties_and_empty_inputs(spark):
    docs_df = documents(spark, [(1, "abc")])
    schema = "doc_id BIGINT, text STRING, lang STRING"
    tied_examples_df = make_df(spark, [(1, "abc", "zz"), (2, "abc", "yy")], schema)
    assert collect_sorted_rows(identify_languages(docs_df, tied_examples_df)) == [
        (1, "yy", 0.5)
    ]
    assert collect_sorted_rows(
        identify_languages(docs_df, make_df(spark, [], schema))
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), tied_examples_df).count() == 0
