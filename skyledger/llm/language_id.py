"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a suffix automaton that accepts exactly the substrings of its sample. A text is
greedily parsed into the longest phrases the automaton accepts, each costing the logarithm of the
sample size. The lower the total cost, the closer the text is to that language.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.llm.batches import select_id_and_text, map_slices, utf8_bytes
from skyledger.llm.expressions import text_or_empty
from skyledger.llm.samples import sample_texts, sample_passages

UNDETERMINED = "und"

_MAX_MODEL_BYTES = 256 << 20
_PASSAGE_BYTES = 200
_LANE_LENGTH = 256
_UNKNOWN_SYMBOL = 0


def identify_languages(
    docs: DataFrame,
    examples: DataFrame,
    sample_texts_per_language: int = 200,
    sample_bytes_per_language: int = 30_000,
) -> DataFrame:
    """Return each row's `doc_id`, the `language` of its whole text, and a `score` from 0 to 1.

    `examples` must have `doc_id`, `text` and `lang` columns. Each automaton is built from passages
    of at most `sample_texts_per_language` examples, up to `sample_bytes_per_language` in total.
    Raises ValueError if the combined automata would be too large to broadcast. The score is the
    predicted language's softmax probability over the negated parsing costs. Case, digits and ASCII
    punctuation are ignored, and ties are broken by language name.

    Texts that are null or contain no letters are `UNDETERMINED` with score 0, as are all texts if
    no example is usable. A usable example has a language and at least one letter. Every row is
    classified, including rows with null or duplicate ids. Other columns are ignored.
    """
    samples = _sample_by_language(
        examples, sample_texts_per_language, sample_bytes_per_language
    )
    symbols = build_symbol_table(samples.values())
    if (
        2 * sum(map(len, samples.values())) * (int(symbols.max()) + 1) * 4
        > _MAX_MODEL_BYTES
    ):
        raise ValueError("the automata are too large; lower sample_bytes_per_language")
    automata = docs.sparkSession.sparkContext.broadcast(
        [build_parsing_automaton(sample, symbols) for sample in samples.values()]
    )
    languages = np.array([*samples, UNDETERMINED])
    bits_per_phrase = np.log2([len(sample) + 256 for sample in samples.values()])

    def classify_batch(batch: pa.RecordBatch) -> list:
        predictions = np.full(batch.num_rows, -1)
        scores = np.zeros(batch.num_rows)
        has_letters = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        if automata.value and has_letters.any():
            n_phrases = count_phrases(
                batch["text"].filter(has_letters), symbols, automata.value
            )
            costs = n_phrases * bits_per_phrase / bits_per_phrase.max()
            predictions[has_letters] = costs.argmin(axis=1)
            scores[has_letters] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        return [batch["doc_id"], languages[predictions], scores]

    return map_slices(
        select_id_and_text(docs),
        classify_batch,
        "doc_id long, language string, score double",
    )


def build_symbol_table(samples: Sequence[bytes]) -> np.ndarray:
    """Map bytes seen in the samples to ids starting at 1, and all others to `_UNKNOWN_SYMBOL`."""
    alphabet = sorted(set().union(*samples))
    symbols = np.full(256, _UNKNOWN_SYMBOL, np.uint8)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    return symbols


def build_parsing_automaton(sample: bytes, symbols: np.ndarray) -> np.ndarray:
    """Build a complete state-by-symbol transition table from the sample's suffix automaton.

    When a phrase cannot be extended, the transition points to one of the first rows, which
    represent a new phrase after its first symbol. Entries are row indices times the table width.
    """
    width = int(symbols.max()) + 1
    transitions = _build_suffix_automaton(
        symbols[np.frombuffer(sample, np.uint8)].tolist()
    )
    table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
    for state, outgoing in enumerate(transitions):
        for symbol, target in outgoing.items():
            table[width + state, symbol] = width + target
    for symbol, target in transitions[0].items():
        table[symbol] = table[width + target]
    return table * np.int32(width)


def count_phrases(
    texts: pa.Array, symbols: np.ndarray, tables: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each text by each automaton.

    Texts are prefixed with the unknown symbol, concatenated and split into lanes for vectorized
    parsing. Each lane is then corrected to start from the previous lane's final state, so the
    counts match a sequential parse.
    """
    data, offsets = _normalize_texts(texts)
    stream = np.insert(symbols[data], offsets[:-1], _UNKNOWN_SYMBOL)
    lanes = (
        np.pad(stream, (0, -len(stream) % _LANE_LENGTH))
        .reshape(-1, _LANE_LENGTH)
        .T.copy()
    )
    starts = offsets[:-1] + np.arange(len(texts))
    counts = []
    for table in tables:
        is_phrase_start = _run_automaton(lanes, table.ravel()) < table.shape[1] ** 2
        stream_flags = is_phrase_start.T.ravel()[: len(stream)]
        counts.append(np.add.reduceat(stream_flags, starts, dtype=np.int32) - 1)
    return np.column_stack(counts)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased `utf8_bytes`, collapsing each run of non-letter ASCII to one space."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    after_word = np.append(False, in_word)
    after_word[offsets] = False
    keep_mask = in_word | after_word[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(in_word, data, ord(" "))[keep_mask], offsets - dropped_before


def _run_automaton(lanes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the automaton state after each symbol.

    Parses from different start states converge quickly, except on periodic text.
    """
    states = np.empty(lanes.shape, np.int32)
    state = np.zeros(lanes.shape[1], np.int32)
    for step, step_symbols in enumerate(lanes):
        states[step] = state = table.take(state + step_symbols)

    start_states = np.roll(states[-1], 1)
    stale_lanes = np.arange(1, lanes.shape[1])
    state = start_states[stale_lanes]
    for step, step_symbols in enumerate(lanes):
        state = table.take(state + step_symbols[stale_lanes])
        differs = state != states[step, stale_lanes]
        stale_lanes, state = stale_lanes[differs], state[differs]
        states[step, stale_lanes] = state

    transitions = memoryview(table)
    for lane in stale_lanes + 1:
        while lane < lanes.shape[1] and start_states[lane] != states[-1, lane - 1]:
            start_states[lane] = state = int(states[-1, lane - 1])
            states[:, lane] = [
                state := transitions[state + sym] for sym in lanes[:, lane].tolist()
            ]
            lane += 1
    return states


def _build_suffix_automaton(sample: list[int]) -> list[dict[int, int]]:
    """Build the sample's minimal suffix automaton incrementally and return its transitions."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _sample_by_language(
    examples: DataFrame, max_texts: int, max_bytes: int
) -> dict[str, bytes]:
    """Build a sample per language from distinct passages spaced evenly across its sampled texts."""
    excerpts = examples.filter(col("lang").isNotNull()).select(
        "doc_id",
        col("lang").cast("string").alias("label"),
        sample_passages(text_or_empty(), lit(max_bytes)).alias("text"),
    )
    sampled = sample_texts(excerpts, max_texts, 16 * max_bytes)
    sampled = sampled.filter(pc.match_substring_regex(sampled["text"], r"\pL"))
    samples = {}
    for language in sampled["label"].unique().to_pylist():
        texts = sampled["text"].filter(pc.equal(sampled["label"], language)).to_pylist()
        joined = _normalize_texts(pa.array([" ".join(texts)]))[0].tobytes()
        stride = max(_PASSAGE_BYTES, len(joined) * _PASSAGE_BYTES // max_bytes)
        passages = (
            joined[i : i + _PASSAGE_BYTES] for i in range(0, len(joined), stride)
        )
        samples[language] = b"".join(dict.fromkeys(passages))[:max_bytes]
    return samples
