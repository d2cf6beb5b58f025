"""Rule-based quality filtering: a table of thresholds compiled into one Spark projection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from skyledger.llm.expressions import let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by at this are from have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par au sur avec".split(),
    *"el y los se del las por con no una su para es al lo".split(),
)


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a quality signal, applied to texts with at least `from_words` words."""

    signal: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


BASE_THRESHOLDS = (
    Threshold("words", least=10),
    Threshold("repeat_word_ratio", most=0.2),
)

# Ratios over only a few words or lines are noisy, so some rules skip short texts.
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=2, most=15),
    Threshold("symbols_per_word", most=0.15),
    Threshold("capital_ratio", most=0.4),
    Threshold("non_letter_ratio", most=0.4, from_words=25),
    Threshold("stop_word_ratio", least=0.02, from_words=60),
    Threshold("duplicate_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9, from_words=60),
    Threshold("ellipsis_line_ratio", most=0.5, from_words=60),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules on each document's full text, without a shuffle or UDF.

    Words are runs of characters other than ASCII whitespace. Adds the following columns, replacing
    any with the same name:

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words inside a five-word window that occurs more than once;
    - `failed_rules`: the signals that are out of range, and `kept`: true if no rule failed.

    Null or empty text has no words, and its ratios are 0. Rows are evaluated independently, so
    duplicate rows get the same result and other columns may be null.
    """
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]

    def evaluate_rules(counts: Column) -> Column:
        failed = _failed_rules(counts, thresholds)
        return struct(
            *(counts[name].alias(name) for name in count_columns),
            failed.alias("failed_rules"),
            (size(failed) == 0).alias("kept"),
        )

    # Reuse an output column name for the temporary struct to avoid overwriting another column.
    evaluated_df = docs.withColumn(
        "kept", let(_compute_text_counts(text_or_empty(), stop_words), evaluate_rules)
    )
    return evaluated_df.withColumns(
        {name: col("kept")[name] for name in [*count_columns, "failed_rules", "kept"]}
    )


def drop_rejected(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with their original columns unchanged."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    return (
        apply_quality_rules(wrapped_df, thresholds, stop_words)
        .filter("kept")
        .select("row.*")
    )


def _failed_rules(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    signals = {
        "words": counts["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_ratio": ratio("n_capitals", "word_chars"),
        "non_letter_ratio": ratio("n_non_letters", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }
    if unknown := {rule.signal for rule in thresholds} - signals.keys():
        raise ValueError(
            f"unknown signals {sorted(unknown)}; choose from {sorted(signals)}"
        )

    def name_if_failed(rule: Threshold) -> Column:
        in_range = signals[rule.signal].between(rule.least, rule.most)
        return when((counts["n_words"] >= rule.from_words) & ~in_range, rule.signal)

    return array_compact(array(*map(name_if_failed, thresholds)).cast("array<string>"))


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    words_expr = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_expr = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(
        words_expr,
        lambda words: let(lines_expr, lambda lines: build_counts(words, lines)),
    )


def _is_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in duplicate windows, found by sorting. Skip the sort if all are distinct."""

    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(sorted_entries, i - 1)
            after = get(sorted_entries, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(covered_lengths, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        entries = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        starts = let(sort_array(entries), find_duplicate_starts)
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    last_start = size(words) - REPEAT_WINDOW
    windows_expr = transform(sequence(lit(0), last_start), window_at)
    return when(last_start > 0, let(windows_expr, count_repeated_words)).otherwise(0)
