"""Tag toxic spans with a linear-chain CRF and score documents from its marginals."""

import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest, least, lit, log1p, when

from skyledger.llm.batches import (
    WHITE_SPACE,
    Words,
    sizes_to_offsets,
    select_id_and_text,
    map_slices,
    utf8_bytes,
)
from skyledger.llm.chain_crf import ChainCrf, Chains
from skyledger.llm.expressions import sigmoid
from skyledger.llm.logistic import fit_logistic
from skyledger.llm.samples import get_consistent_labels, bounded_sample, sample_texts
from skyledger.scratch import materialize

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„–—… "
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Minimum precision, document frequency and significance for a cue to label a token as toxic.
_MIN_PRECISION = 0.8
_MIN_TOXIC_TEXTS = 2
_MIN_LOG_LIKELIHOOD_RATIO = 12.0
_MAX_OCCURRENCES_PER_TEXT = 4

_SUMMARY_COLUMNS = ["confident_tokens", "peak_odds", "tokens"]
_TAGGED_SCHEMA = (
    "doc_id long, confident_tokens double, peak_odds double, tokens long,"
    " spans array<struct<start: long, end: long, probability: double>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Collection[str] = (),
    sample_texts_per_label: int = 2_000,
    sample_chars_per_label: int = 2_500_000,
    calibration_rows: int = 50_000,
) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and the toxic `spans` in its full text.

    `labels` has `doc_id` and `label` (1 is toxic). The tagger is fitted on a sample of labelled
    texts within both per-label limits; see `SpanTagger.fit`. A span is a run of tokens with a toxic
    probability of at least 0.5, given as `start` and `end` (exclusive) in code points, and its
    maximum `probability`. The score is a logistic regression on the sum of squared marginals, the
    peak odds and the token count, fitted on at most `calibration_rows` labelled documents.

    Texts without tokens, including null texts, score 0. If no label is toxic, all texts score 0.
    Every row is scored, including those with null or duplicate ids. Null and conflicting labels,
    and other columns, are ignored.
    """
    texts = select_id_and_text(docs)
    valid_labels = materialize(get_consistent_labels(labels))
    clean, toxic = (
        bounded_sample(
            valid_labels.filter(col("label") == label),
            ["doc_id"],
            sample_texts_per_label,
        )
        for label in (0, 1)
    )
    labelled = texts.join(broadcast(materialize(clean.union(toxic))), "doc_id")
    sample = sample_texts(labelled, sample_texts_per_label, sample_chars_per_label)
    tagger = SpanTagger.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, seed_words
    )
    tagged = materialize(
        map_slices(
            texts,
            lambda batch: [batch["doc_id"], *tagger.tag(batch["text"])],
            _TAGGED_SCHEMA,
        )
    )
    calibration_labels = broadcast(
        bounded_sample(valid_labels, ["doc_id"], calibration_rows)
    )
    examples = (
        tagged.join(calibration_labels, "doc_id")
        .select("doc_id", "label", *_SUMMARY_COLUMNS)
        .distinct()
    )
    score = _fit_calibrated_score(
        examples.orderBy(examples.columns).limit(calibration_rows).toArrow()
    )
    return tagged.select("doc_id", score.alias("score"), "spans")


@dataclass(frozen=True)
class SpanTagger:
    """A CRF whose features are `cues`: lowercased words and their 4- to 8-character prefixes."""

    cues: pa.Array
    crf: ChainCrf

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, seed_words: Collection[str] = ()
    ) -> "SpanTagger":
        """Derive token labels from document labels and fit the CRF to them.

        A token in a toxic text is labelled toxic if it is in `seed_words` or has a cue that is
        significantly overrepresented in toxic texts. All other tokens are labelled clean.
        """
        words = Words.of(texts, _SEPARATORS)
        encoded_cues = _extract_cues(words).dictionary_encode()
        vocab_cues = (
            encoded_cues.indices.to_numpy().reshape(1 + len(_STEM_LENGTHS), -1).T
        )
        seeds = pa.array(
            [f"{word.lower()} " for word in seed_words], encoded_cues.dictionary.type
        )
        is_seed = pc.is_in(encoded_cues.dictionary, seeds).to_numpy(
            zero_copy_only=False
        )
        is_toxic_cue = is_seed | _select_discriminative_cues(
            words, vocab_cues, len(is_seed), is_toxic
        )
        tags = (
            is_toxic_cue[vocab_cues].any(axis=1)[words.codes] & is_toxic[words.owners]
        )
        cues = encoded_cues.dictionary.take(np.unique(vocab_cues[words.codes[tags]]))
        return cls(
            cues,
            ChainCrf.fit(_build_chains(words, cues), tags.astype(np.int64), len(cues)),
        )

    def tag(self, texts: pa.Array) -> list:
        """Return each text's sum of squared marginals, peak odds, token count and toxic spans."""
        words = Words.of(texts, _SEPARATORS)
        chains = _build_chains(words, self.cues)
        text_indices = words.owners
        marginals = self.crf.marginals(chains)
        max_marginals = np.zeros(len(texts))
        np.maximum.at(max_marginals, text_indices, marginals)

        is_toxic = marginals >= 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~chains.is_first
        first_tokens = np.flatnonzero(is_toxic & ~continues_span)
        last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        data, text_offsets = utf8_bytes(texts)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_code_point_offsets(text_offsets[text_indices[first_tokens]])
        spans = pa.StructArray.from_arrays(
            [
                to_code_point_offsets(words.first_bytes[first_tokens]) - text_starts,
                to_code_point_offsets(words.end_bytes[last_tokens]) - text_starts,
                np.maximum.reduceat(marginals, first_tokens),
            ],
            ["start", "end", "probability"],
        )
        span_offsets = sizes_to_offsets(
            np.bincount(text_indices[first_tokens], minlength=len(texts))
        )
        return [
            np.bincount(text_indices, marginals**2, len(texts)),
            max_marginals / np.maximum(1 - max_marginals, 1e-6),
            words.counts,
            pa.ListArray.from_arrays(span_offsets, spans),
        ]


def _fit_calibrated_score(examples: pa.Table) -> Column:
    """Fit a logistic score, clipping features to the training range to avoid extrapolation."""
    is_toxic = examples["label"].to_numpy()
    if not is_toxic.any():
        return lit(0.0)
    log_features = {
        name: np.log1p(examples[name].to_numpy()) for name in _SUMMARY_COLUMNS
    }
    centred = [values - values.mean() for values in log_features.values()]
    features = np.column_stack([np.ones(len(is_toxic)), *centred])
    log_odds, *weights = fit_logistic(features, is_toxic, ridge=0.3).tolist()
    for (name, values), weight in zip(log_features.items(), weights):
        clipped = least(greatest(log1p(name), lit(values.min())), lit(values.max()))
        log_odds += weight * (clipped - float(values.mean()))
    return when(col("tokens") > 0, sigmoid(log_odds)).otherwise(0.0)


def _extract_cues(words: Words) -> pa.Array:
    """Return all vocabulary words with a trailing space, followed by their stems of each length."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _OTHER_PUNCTUATION)
    full_words = pc.binary_join_element_wise(
        normalized, *pa.array(["", " "], normalized.type)
    )
    stems = (pc.utf8_slice_codeunits(full_words, 0, length) for length in _STEM_LENGTHS)
    return pa.concat_arrays([full_words, *stems])


def _build_chains(words: Words, cues: pa.Array) -> Chains:
    features = pc.index_in(_extract_cues(words), cues).fill_null(-1).to_numpy()
    is_first = np.zeros(len(words.codes) + 1, bool)
    is_first[words.bounds] = True
    return Chains(
        features.reshape(1 + len(_STEM_LENGTHS), -1).T, words.codes, is_first[:-1]
    )


def _select_discriminative_cues(
    words: Words, vocab_cues: np.ndarray, n_cues: int, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of cues that predict toxicity, capping per-text counts so no text dominates."""
    toxic_counts, clean_counts, toxic_doc_freq = np.zeros((3, n_cues))
    for cues in vocab_cues.T:
        keys, counts = np.unique(
            words.owners * n_cues + cues[words.codes], return_counts=True
        )
        text_indices, cue_ids = np.divmod(keys, max(n_cues, 1))
        counts = np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT)
        in_toxic = is_toxic[text_indices]
        # A short word is its own stem, with the same counts in each column.
        toxic_counts = np.maximum(
            toxic_counts, np.bincount(cue_ids, counts * in_toxic, n_cues)
        )
        clean_counts = np.maximum(
            clean_counts, np.bincount(cue_ids, counts * ~in_toxic, n_cues)
        )
        toxic_doc_freq = np.maximum(
            toxic_doc_freq, np.bincount(cue_ids, in_toxic, n_cues)
        )
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    precision = (toxic_counts + base_rate / 10) / (toxic_counts + clean_counts + 1 / 10)
    log_likelihood_ratio = toxic_counts * np.log(precision / base_rate)
    log_likelihood_ratio += clean_counts * np.log((1 - precision) / (1 - base_rate))
    return (
        (precision >= base_rate + _MIN_PRECISION * (1 - base_rate))
        & (toxic_doc_freq >= _MIN_TOXIC_TEXTS)
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
