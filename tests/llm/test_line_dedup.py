"""Tests for the distributed suffix array and line-level deduplication."""

from itertools import takewhile
from random import Random

import pytest

from skyledger.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from skyledger.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.corpus import collect_by_id, documents, with_clashing_columns
from tests.support import make_df, collect_sorted_rows, settings


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that intervals span partition boundaries."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {**no_coalesce_conf, "spark.sql.shuffle.partitions": "5"}):
        yield


def shared(one, other):
    return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(one, other))))


def reference_runs(texts):
    seen_suffixes, runs = [], []
    for text in texts:
        lines, doc_runs = text.split("\n"), []
        for start in range(len(lines)):
            length = max(
                (shared(lines[start:], suffix) for suffix in seen_suffixes), default=0
            )
            if length and (not doc_runs or start + length > sum(doc_runs[-1])):
                doc_runs.append((start, length))
            seen_suffixes.append(lines[start:])
        runs.append(doc_runs)
    return runs


@pytest.mark.usefixtures("many_ranges")
def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = Random(7)
    strings = [rng.choices([1, 1, 2], k=rng.randint(1, 14)) for _ in range(40)]
    strings += [strings[0], [1] * 13]
    rows = [
        (doc_key, 0, *pos_and_symbol)
        for doc_key, string in enumerate(strings)
        for pos_and_symbol in enumerate(string)
    ]
    positions_df = make_df(
        spark, rows, "doc_key BIGINT, text_key BIGINT, pos INT, symbol BIGINT"
    )
    entries = (
        compute_lcp_array(build_suffix_array(positions_df)).orderBy("slot").collect()
    )
    suffixes = [strings[entry.doc_key][entry.pos :] for entry in entries]
    assert [entry.slot for entry in entries] == list(range(len(rows)))
    assert suffixes == sorted(suffixes)
    assert [entry.common for entry in entries] == list(
        map(shared, suffixes, [[], *suffixes])
    )


@pytest.mark.usefixtures("many_ranges")
def test_removed_lines_match_reference(spark):
    rng = Random(8)

    def generate_line():
        return rng.choice(["a", "a", "bb", "cccc", "", f"once {rng.random()}"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12))) for _ in range(70)
    ]
    rows_by_id = collect_by_id(
        remove_repeated_lines(documents(spark, enumerate(texts)), 5, min_lines=2)
    )
    for doc_id, (text, runs) in enumerate(zip(texts, reference_runs(texts))):
        lines = text.split("\n")
        runs = [
            (start, n)
            for start, n in runs
            if n >= 2 and len("".join(lines[start : start + n])) >= 5
        ]
        removed_positions = {start + offset for start, n in runs for offset in range(n)}
        expected_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        assert tuple(rows_by_id[doc_id]) == (
            doc_id,
            expected_text,
            len(lines),
            len(removed_positions),
            runs,
        )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    boilerplate = "Subscribe to our newsletter today!"
    long_line = "word " * 200_000
    rows = [
        *[(1, f"{boilerplate}\n\nYes.\n{long_line}")] * 2,
        (2, f"Yes.\nNews\n{boilerplate}"),
        (3, f"{long_line}\n "),
        (None, f"{boilerplate}\nWithout an id"),
        (4, None),
        (5, ""),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "runs", "outcome", "pos", "n_lines"
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, "Without an id"),
        rows[0],
        (2, "News"),
        (4, None),
        (5, ""),
    ]


def test_deduplicates_short_headers_and_footers_but_preserves_paragraph_breaks(spark):
    bodies = [f"one {n}\n\ntwo {n}\r\n\r\nthree {n}\n \t\nfour {n}" for n in range(30)]
    texts = [f"»\n{body}\nRead more" for body in bodies]
    docs_df = documents(spark, enumerate(texts))
    for deduplicate in (remove_repeated_lines, drop_repeated_lines):
        actual = collect_sorted_rows(deduplicate(docs_df).select("doc_id", "text"))
        assert actual == list(enumerate([texts[0], *bodies[1:]]))


def test_keeps_first_occurrence_of_line_repeated_within_document(spark):
    [row] = remove_repeated_lines(
        documents(spark, [(1, "\n".join(["again"] * 130))])
    ).collect()
    assert (row.text, row.removed_runs) == ("again", [(1, 129)])


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
