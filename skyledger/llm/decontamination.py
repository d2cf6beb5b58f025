"""Detect and remove benchmark passages in training documents using only built-in functions.

The hashes of all benchmark word n-grams are broadcast. Each document's sliding windows probe them
during the scan, and matches are verified against the n-gram text to rule out hash collisions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.documents import KEY, key_columns
from skyledger.llm.expressions import ascii_lower, let, text_or_empty
from skyledger.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_ENTRY = 80

# A Bloom filter of this many 64-bit blocks takes about 50 MB as a broadcast table.
_BLOOM_BLOCKS = 1 << 20
_BLOOM_BITS_PER_HASH = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `item_ids` for each document.

    `benchmark` must have `item_id` and `text` columns. Matching ignores ASCII case and punctuation.
    Each item is split into n-grams of `window_words` words; a shorter item forms a single n-gram.
    `hit_words` holds the zero-based positions of words covered by a matching n-gram, and
    `item_ids` holds the distinct ids of the matched items, sorted as strings. If the n-grams
    exceed `max_broadcast_bytes`, only a Bloom filter of their hashes is broadcast, and candidate
    windows are verified with a shuffle join. The result is the same either way.

    Null and empty texts have no words. Items with a null id match but are omitted from `item_ids`.
    Rows with the same id and text are reported once, and other columns are ignored.
    """
    return _match_benchmark_ngrams(
        docs, benchmark, window_words, max_broadcast_bytes
    ).drop(*KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows with no `find_contamination` match, unchanged and including duplicates."""
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    return keyed_docs.join(
        materialize(contaminated.select(*KEY)), KEY, "left_anti"
    ).select("row.*")


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove each matched word and its trailing separators from `text`, keeping every row.

    Texts without a match (including nulls) and all other columns are unchanged.
    """
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    text = col("row.text")
    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    all_words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)

    def remove_hit_words(words: Column) -> Column:
        clean_positions = array_except(sequence(lit(0), size(words) - 1), "hit_words")
        return concat_ws(
            "", leading_separators, transform(clean_positions, lambda i: words[i])
        )

    cleaned = when(col("hit_words").isNull(), text).otherwise(
        let(all_words, remove_hit_words)
    )
    return (
        docs.select(*key_columns(), struct("*").alias("row"))
        .join(materialize(contaminated.select(*KEY, "hit_words")), KEY, "left")
        .select(col("row").withField("text", cleaned).alias("row"))
        .select("row.*")
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    return _match_benchmark_ngrams(docs, benchmark, width, max_bytes).filter(
        size("hit_words") > 0
    )


def _match_benchmark_ngrams(
    docs: DataFrame, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    """Join document windows to benchmark n-grams and aggregate the matches per document.

    Only matches and each document's first window are shuffled. The first window keeps documents
    without a match in the output.
    """
    ngrams = _build_benchmark_ngrams(benchmark, width)
    entry_bytes = octet_length(concat_ws("", "ngram", "item_id")) + _BYTES_PER_ENTRY
    widths, estimated_bytes = ngrams.agg(
        collect_set("width"), F.sum(entry_bytes)
    ).first()
    ngrams = ngrams.drop("width")

    start, n_words = col("start"), size("words")
    # Use a generator so Spark hashes each text once rather than once per match.
    key = inline(array(struct(*key_columns())))
    windows = (
        docs.select(key, "doc_id", _extract_words().alias("words"))
        .withColumn("width", explode(lit(sorted(widths) or [width])))
        .withColumn("start", explode(_window_starts(n_words, col("width"))))
        .select(
            *KEY,
            "doc_id",
            n_words.cast("long").alias("n_words"),
            "start",
            "width",
            _window_hash(width).alias("window_hash"),
            _window_text().alias("window"),
        )
    )
    if (estimated_bytes or 0) <= max_bytes:
        ngrams = broadcast(ngrams)
    else:
        windows = _apply_bloom_filter(windows, ngrams)
        ngrams = ngrams.hint("merge")
    # An equality would become part of the join key, forcing Spark to build every window's text.
    same_text = col("window").between(col("ngram"), col("ngram"))
    is_hit = col("ngram").isNotNull()
    positions = sequence(
        start, least(start + col("width"), col("n_words").cast("int")) - 1
    )
    return (
        windows.join(
            ngrams, (col("window_hash") == col("ngram_hash")) & same_text, "left"
        )
        .filter(is_hit | (start == 0))
        .groupBy(*KEY, "doc_id", "n_words")
        .agg(
            flatten(collect_set(when(is_hit, positions))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit_words", sort_array(array_distinct("hit_words")))
    )


def _apply_bloom_filter(windows: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Prefilter windows with a broadcast Bloom filter of bounded size.

    Keeps every match, each document's first window and a few false positives.
    """

    def block_id(hash_col: str) -> Column:
        return pmod(shiftright(hash_col, 6 * _BLOOM_BITS_PER_HASH), lit(_BLOOM_BLOCKS))

    def bit_mask(hash_col: str) -> Column:
        shifts = range(0, 6 * _BLOOM_BITS_PER_HASH, 6)
        bits = (
            expr(f"shiftleft(1L, int(shiftright({hash_col}, {n}) & 63))")
            for n in shifts
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

    bloom_filter = ngrams.groupBy(block_id("ngram_hash").alias("block")).agg(
        bit_or(bit_mask("ngram_hash")).alias("bits")
    )
    probe_mask = bit_mask("window_hash")
    return (
        windows.join(
            broadcast(bloom_filter), block_id("window_hash") == col("block"), "left"
        )
        .filter(
            (probe_mask.bitwiseAND(col("bits")) == probe_mask) | (col("start") == 0)
        )
        .drop("block", "bits")
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    return (
        benchmark.select(
            col("item_id").cast("string").alias("item_id"),
            _extract_words().alias("words"),
        )
        .filter(size("words") > 0)
        .withColumn("width", least(size("words"), lit(width)))
        .withColumn("start", explode(_window_starts(size("words"), col("width"))))
        .select(
            "item_id",
            "width",
            _window_hash(width).alias("ngram_hash"),
            _window_text().alias("ngram"),
        )
        .distinct()
    )


def _extract_words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(f"[^{_SEPARATORS}]+"), 0
    )


def _window_starts(n_words: Column, width: Column) -> Column:
    return sequence(lit(0), greatest(n_words - width, lit(0)))


def _window_hash(max_width: int) -> Column:
    """Hash the window's words without concatenating them.

    Positions beyond the window's width are null, which `xxhash64` skips.
    """
    start, width = col("start"), col("width")
    return xxhash64(
        *(when(width > i, get("words", start + i)) for i in range(max_width))
    )


def _window_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start") + 1, col("width")))
