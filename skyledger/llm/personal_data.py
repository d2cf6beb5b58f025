"""Detect personal data (PII) with weak supervision, using only built-in Spark functions.

A single scan extracts candidate spans and applies regex, gazetteer and context labelers. Spark
counts the vote patterns across the corpus. From those counts, expectation-maximisation estimates
each labeler's reliability, and the resulting soft labels train a logistic span classifier. Text is
never shuffled, and matched values are never persisted.
"""

import codecs
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    right,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.llm.expressions import let, prefix_scan, sigmoid, text_or_empty
from skyledger.llm.label_model import estimate_reliabilities, posterior
from skyledger.llm.logistic import fit_logistic
from skyledger.llm.pii_labelers import FINDERS, LABELERS, SPAN_FEATURES, SpanFinder
from skyledger.scratch import materialize

PII_KINDS = list(dict.fromkeys(finder.kind for finder in FINDERS))

_CONTEXT_CHARS = 40
_EVIDENCE_BITS = len(LABELERS) + len(SPAN_FEATURES)


def find_personal_data(
    docs: DataFrame, min_probability: float = 0.5, prior: float = 0.2
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` found in its full text.

    A span has a `kind`, `start` and `end` (code points, end exclusive), the classifier's
    `probability`, and `certain`. E-mail addresses, valid IPv4 addresses, card numbers that pass the
    Luhn check and international phone numbers are certain and always reported. Secrets, names,
    street addresses, national ids and looser forms of the other kinds are reported if they score at
    least `min_probability` and are not nested in another span. `prior` is the probability of a span
    with no votes. Spans are sorted in `PII_KINDS` order, then by start offset.

    Null or empty text has no spans. Every row is scanned, including those with null or duplicate
    ids. Other columns are ignored.
    """
    candidates_df = materialize(
        docs.select("doc_id", _find_candidate_spans(text_or_empty()).alias("spans"))
    )
    log_odds = _fit_span_classifier(candidates_df, prior)
    scored = transform(
        "spans", lambda span: span.withField("p", sigmoid(log_odds(span)))
    )
    accepted = F.filter(
        scored, lambda span: span["certain"] | (span["p"] >= min_probability)
    )
    return candidates_df.select(
        "doc_id", _sort_spans(_drop_nested_spans(accepted)).alias("spans")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. `[email]`. Null text stays null."""

    def replace_spans(
        utf32_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = utf32_bytes.substr(
                4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = slice_text(prev_end, span["start"])
            return when(
                span["end"] > prev_end, concat(prefix, lit("["), span["kind"], lit("]"))
            )

        suffix = slice_text(coalesce(array_max(max_ends), lit(0)), length(valid_text))
        return concat(concat_ws("", transform(sorted_spans, redact_segment)), suffix)

    # UTF-32 gives constant-time access by offset; UTF-8 would rescan from the start for each one.
    valid_text = make_valid_utf8(text)
    return let(
        encode(valid_text, "UTF-32"),
        lambda encoded: _with_running_max_ends(spans, partial(replace_spans, encoded)),
    )


def _find_candidate_spans(text: Column) -> Column:
    """Extract candidate spans, prefiltering once per hint so most texts skip most patterns."""
    hints = list(dict.fromkeys(finder.hint for finder in FINDERS))

    def run_finders(has_hint: Column) -> Column:
        spans = (
            when(has_hint[hints.index(finder.hint)], _find_match_spans(text, finder))
            for finder in FINDERS
        )
        return flatten(array_compact(array(*spans)))

    return let(array(*(text.rlike(hint) for hint in hints)), run_finders)


def _find_match_spans(text: Column, finder: SpanFinder) -> Column:
    """Derive spans from match and gap lengths, since Spark does not return match offsets."""
    is_certain = finder.is_certain or (lambda value: lit(False))

    def build_span(span: Column, end: Column) -> Column:
        return struct(
            lit(FINDERS.index(finder)).alias("finder"),
            (end - length(span["value"])).alias("start"),
            end.alias("end"),
            span["certain"].alias("certain"),
            _evidence_bitmask(span, finder).alias("evidence"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def with_context(value: Column, i: Column) -> Column:
            context = right(gaps[i], lit(_CONTEXT_CHARS))
            return struct(
                value.alias("value"),
                context.alias("before"),
                is_certain(value).alias("certain"),
            )

        offset_deltas = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        end_offsets = prefix_scan(offset_deltas, lambda x, acc: x + acc)
        return zip_with(transform(matches, with_context), end_offsets, build_span)

    def locate_if_matched(matches: Column) -> Column:
        gaps_expr = split(text, finder.pattern)
        return when(
            size(matches) > 0,
            let(gaps_expr, lambda gaps: locate_matches(matches, gaps)),
        )

    return let(regexp_extract_all(text, lit(finder.pattern), 0), locate_if_matched)


def _evidence_bitmask(span: Column, finder: SpanFinder) -> Column:
    """Build a bitmask with one bit per labeler, followed by one bit per span feature."""
    predicates = [
        labeler.fires if finder.name in labeler.finders else None
        for labeler in LABELERS
    ]
    bits = enumerate([*predicates, *SPAN_FEATURES])
    return sum(
        shiftleft(predicate(span).cast("long"), bit)
        for bit, predicate in bits
        if predicate
    )


def _fit_span_classifier(
    candidates_df: DataFrame, prior: float
) -> Callable[[Column], Column]:
    """Fit on evidence pattern counts. A finder sets at most 12 bits, which bounds the collect."""
    patterns_df = (
        candidates_df.select(inline("spans")).groupBy("finder", "evidence").count()
    )
    finder_ids, evidence, counts = (
        np.array(sorted(patterns_df.collect()), np.int64).reshape(-1, 3).T
    )
    bits = evidence.reshape(-1, 1) >> np.arange(_EVIDENCE_BITS) & 1
    votes = bits[:, : len(LABELERS)] * np.array([labeler.vote for labeler in LABELERS])
    soft_labels = posterior(votes, estimate_reliabilities(votes, counts), prior)
    features = np.column_stack([bits, np.eye(len(FINDERS))[finder_ids]])
    weights = fit_logistic(features, soft_labels, ridge=0.01, counts=counts).tolist()

    def log_odds(span: Column) -> Column:
        terms = (
            getbit(span["evidence"], lit(bit)) * weights[bit]
            for bit in range(_EVIDENCE_BITS)
        )
        return sum(terms, lit(weights[_EVIDENCE_BITS:])[span["finder"]])

    return log_odds


def _with_running_max_ends(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call `func` with spans sorted by start (longest first on ties) and their running max end."""

    def with_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], ~span["certain"], span.alias("span"))

    return let(
        sort_array(transform(spans, with_sort_key))["span"],
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: func(ordered, max_ends),
        ),
    )


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["certain"] | (
                span["end"] > coalesce(get(max_ends, i - 1), lit(0))
            )

        return F.filter(sorted_spans, should_keep)

    return _with_running_max_ends(spans, filter_spans)


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        rank = lit([PII_KINDS.index(finder.kind) for finder in FINDERS])[span["finder"]]
        fields = [span[name].alias(name) for name in ("start", "end", "certain")]
        output_span = struct(
            lit(PII_KINDS)[rank].alias("kind"), *fields, span["p"].alias("probability")
        )
        return struct(rank, output_span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]
