"""Deduplicate runs of lines with a suffix array over line ids, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    inline,
    lag,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from skyledger.llm.documents import KEY, deduplicate_documents, fingerprint, key_columns
from skyledger.llm.expressions import let, prefix_scan
from skyledger.llm.suffix_array import (
    compute_lcp_array,
    find_longest_previous_matches,
    rank_values,
    build_suffix_array,
)
from skyledger.llm.tables import materialize_and_clean_up
from skyledger.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Remove each run of whole lines that also starts at an earlier position in the corpus.

    Positions are ordered by document id, then line number. Lines are split on "\\n" and compared
    exactly. By default, repeated runs of any length are removed unless they are whitespace-only,
    so a paragraph break is kept unless it is part of a longer duplicate. A maximal run must have
    at least `min_lines` lines and `min_chars` characters to be removed. Blank lines, line endings
    and leading or trailing spaces do not count as characters.

    Returns every document with the deduplicated `text`, `n_lines` (before removal),
    `n_removed_lines` and `removed_runs` (zero-based `first_line`, and `lines`; runs may overlap).
    These overwrite columns of the same name, and all others pass through. A null text has no lines
    and stays null; a text with all lines removed becomes empty. Rows with the same id and text are
    deduplicated. Null ids sort last, and different texts with the same id are ordered by hash.
    """
    row = col("row")
    for name in ("text", "n_lines", "n_removed_lines", "removed_runs"):
        row = row.withField(name, col("outcome")[name])
    return (
        _remove_repeated_runs(docs, min_chars, min_lines)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Deduplicate lines like `remove_repeated_lines`, but return only the input columns.

    Documents left empty or whitespace-only by the removal are dropped.
    """
    is_emptied = (col("outcome.n_removed_lines") > 0) & ~col("outcome.text").rlike(
        r"\S"
    )
    updated_row = col("row").withField("text", col("outcome.text"))
    # A filter would be pushed down below the text rewrite and evaluate it twice.
    retained_rows = when(~is_emptied, array(updated_row))
    return _remove_repeated_runs(docs, min_chars, min_lines).select(
        inline(retained_rows)
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return the `KEY` and maximal repeated `runs` of each document that repeats earlier lines."""
    matches = find_longest_previous_matches(
        compute_lcp_array(build_suffix_array(_find_repeated_lines(docs)))
    )
    end = col("pos") + col("length")
    is_run_suffix = end.eqNullSafe(
        lag(end).over(Window.partitionBy(*KEY).orderBy("pos"))
    )
    run = struct(col("pos").alias("first_line"), col("length").alias("lines"))
    return (
        matches.withColumn("run", when(~is_run_suffix, run))
        .groupBy(*KEY)
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Assign ids to lines that occur more than once. No repeated run can span a unique line."""
    lines = materialize(
        docs.select(
            *key_columns(), transform(split("text", "\n"), fingerprint).alias("lines")
        )
        .dropDuplicates(KEY)
        .select(*KEY, posexplode("lines").alias("pos", "line"))
    )
    repeated = lines.groupBy("line").count().filter("count > 1").select("line")
    return lines.join(rank_values(repeated, ["line"], "symbol"), "line").drop("line")


def _remove_repeated_runs(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Return each document's `row` and line deduplication `outcome`, shuffling texts only once."""
    text, runs = col("row.text"), col("runs")

    def select_runs(lines: Column) -> Column:
        def filter_by_length(cumulative_chars: Column) -> Column:
            def count_chars(run: Column) -> Column:
                chars_before = coalesce(
                    get(cumulative_chars, run["first_line"] - 1), lit(0)
                )
                return cumulative_chars[_last_line(run)] - chars_before

            return F.filter(
                runs,
                lambda run: (run["lines"] >= min_lines)
                & (count_chars(run) >= min_chars),
            )

        line_lengths = transform(lines, _content_length)
        return let(prefix_scan(line_lengths, lambda x, y: x + y), filter_by_length)

    def drop_runs(lines: Column, removed: Column) -> Column:
        ranges = transform(
            removed, lambda run: sequence(run["first_line"], _last_line(run))
        )
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), flatten(ranges))
        return let(
            transform(kept_indices, lambda i: lines[i]),
            lambda kept_lines: _dedup_result(
                concat_ws("\n", kept_lines),
                size(lines),
                size(lines) - size(kept_lines),
                removed,
            ),
        )

    all_lines = split(text, "\n")
    unchanged = _dedup_result(
        text, coalesce(array_size(all_lines), lit(0)), lit(0), array()
    )
    deduplicated = let(
        all_lines,
        lambda lines: let(
            select_runs(lines), lambda removed: drop_runs(lines, removed)
        ),
    )
    return (
        deduplicate_documents(docs)
        .join(materialize_and_clean_up(lambda: find_repeated_runs(docs)), KEY, "left")
        .select(
            "row",
            when(runs.isNull(), unchanged).otherwise(deduplicated).alias("outcome"),
        )
    )


def _content_length(line: Column) -> Column:
    return when(line.rlike(r"\S"), length(trim(line))).otherwise(0)


def _last_line(run: Column) -> Column:
    return run["first_line"] + run["lines"] - 1


def _dedup_result(
    text: Column, n_lines: Column, n_removed: Column, runs: Column
) -> Column:
    return struct(
        text.alias("text"),
        n_lines.cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed_lines"),
        runs.alias("removed_runs"),
    )
