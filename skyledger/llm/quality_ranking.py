"""Score document quality with a pairwise Bradley-Terry model and threshold at a quantile."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, least, lit, rint

from skyledger.llm.batches import (
    WHITE_SPACE,
    Words,
    select_id_and_text,
    map_slices,
    utf8_bytes,
)
from skyledger.llm.expressions import sigmoid
from skyledger.llm.logistic import fit_logistic
from skyledger.llm.samples import get_consistent_labels, bounded_sample
from skyledger.scratch import materialize

# All remaining bytes, such as symbols and control characters, share one additional class.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    WHITE_SPACE,
    b".,;:'\"()-",
    b"!?",
)
_NUM_RATIO_FEATURES = len(_BYTE_CLASSES) + 7
_NUM_FEATURES = 2 * _NUM_RATIO_FEATURES + 2

_STRENGTH_BIN_WIDTH = 0.01
_MAX_STRENGTH = 200.0


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    cutoff: float = 0.5,
    sample_rows: int = 50_000,
    pairs: int = 100_000,
) -> DataFrame:
    """Score each document's full text and reject the lowest-ranked `reject_share` of the corpus.

    `labels` has `doc_id` and `label` (1 is good, 0 is poor). Training draws `pairs` (good, poor)
    preference pairs from at most `sample_rows` labelled documents. A document's `strength` is
    linear in its text features, fitted with logistic loss on the pairwise feature differences. The
    threshold is a quantile of all document strengths. The quantile level defaults to the expected
    fraction of poor documents in the corpus, as estimated from the labels.

    Returns `doc_id`, `strength`, `score` (0 to 1, increasing with strength and equal to `cutoff` at
    the threshold) and `kept`. Ties at the threshold are kept, so all documents are kept if the
    labels yield no pairs. Null text is scored as empty. Every row is scored, including those with
    null or duplicate ids. Null labels, conflicting labels and other columns are ignored.
    """
    features_df = materialize(
        map_slices(
            select_id_and_text(docs),
            _featurize_batch,
            "doc_id long, features array<float>",
        )
    )
    sampled_labels_df = broadcast(
        bounded_sample(get_consistent_labels(labels), ["doc_id"], sample_rows)
    )
    training_df = features_df.join(sampled_labels_df, "doc_id").distinct()
    sample = training_df.orderBy("doc_id", "features").limit(sample_rows).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    model = Ranking.fit(features.astype(float), sample["label"].to_numpy(), pairs)

    ranked_df = features_df.select(
        "doc_id", model.strength(col("features")).alias("strength")
    )
    margin = col("strength") - _compute_reject_threshold(ranked_df, model, reject_share)
    score = sigmoid(margin + math.log(cutoff / (1 - cutoff)))
    return ranked_df.withColumns({"score": score, "kept": score >= cutoff})


def fit_bradley_terry(
    winners: np.ndarray, losers: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights so the log odds of preferring feature row a to b are weights · (a - b)."""
    return fit_logistic(winners - losers, np.ones(len(winners)), ridge)


@dataclass(frozen=True)
class Ranking:
    """Bradley-Terry weights and a linear calibration from strength to log odds of a good label."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, pairs: int) -> "Ranking":
        """Fit on random (good, poor) pairs, using the rows of each class about equally often."""
        if labels.all() or not labels.any():
            return cls(np.zeros(features.shape[1]), 0.0, _MAX_STRENGTH)
        scale = features.std(axis=0) + 0.05
        rng = np.random.default_rng(0)
        winners, losers = (
            (features / scale)[
                rng.permutation(np.resize(np.flatnonzero(class_mask), pairs))
            ]
            for class_mask in (labels == 1, labels == 0)
        )
        weights = fit_bradley_terry(winners, losers, ridge=pairs / len(labels)) / scale
        design_matrix = np.column_stack([features @ weights, np.ones(len(labels))])
        return cls(weights, *fit_logistic(design_matrix, labels, ridge=0.01).tolist())

    def strength(self, features: Column) -> Column:
        """Return the strength as the dot product of the features and weights."""
        return sum(
            features[i] * weight for i, weight in enumerate(self.weights.tolist())
        )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute language-agnostic character, word and repetition features for each text."""
    n = len(texts)
    data, offsets = utf8_bytes(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.int32)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    num_classes = len(_BYTE_CLASSES) + 1
    bin_ids = (
        np.repeat(np.arange(n, dtype=np.int32) * num_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    class_counts = np.bincount(bin_ids, minlength=n * num_classes).reshape(
        n, num_classes
    )

    words = Words.of(texts)
    lines = Words.of(texts, b"\n")
    row_ids = words.owners
    codes = words.codes
    word_lengths = words.end_bytes - words.first_bytes
    bigram_ends = np.flatnonzero(row_ids[1:] == row_ids[:-1]) + 1
    bigrams = (
        codes[bigram_ends - 1].astype(np.int64) * len(words.vocabulary)
        + codes[bigram_ends]
    )
    word_repeats, top_word_repeats = _count_repeats(row_ids, codes, n)
    per_word_stats = np.column_stack(
        [
            word_repeats,
            top_word_repeats,
            _count_repeats(row_ids[bigram_ends], bigrams, n)[0],
            np.bincount(
                row_ids[bigram_ends], codes[bigram_ends - 1] == codes[bigram_ends], n
            ),
            np.bincount(row_ids, word_lengths <= 3, n),
            np.bincount(row_ids, word_lengths, n),
        ]
    ) / np.maximum(words.counts, 1).reshape(n, 1)
    ratios = np.column_stack(
        [
            class_counts / np.maximum(np.diff(offsets), 1).reshape(n, 1),
            per_word_stats[:, :-1],
            _count_repeats(lines.owners, lines.codes, n)[0]
            / np.maximum(lines.counts, 1),
        ]
    )
    log_lengths = np.log1p(np.column_stack([per_word_stats[:, -1], words.counts]))
    return np.column_stack([ratios, np.sqrt(ratios), log_lengths]).astype(np.float32)


def _count_repeats(
    row_ids: np.ndarray, values: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each row's duplicate values, in total and for its most frequent value."""
    stride = int(values.max(initial=0)) + 1
    keys, counts = np.unique(row_ids * stride + values, return_counts=True)
    max_repeats = np.zeros(n, np.int64)
    np.maximum.at(max_repeats, keys // stride, counts - 1)
    return np.bincount(keys // stride, counts - 1, n), max_repeats


def _featurize_batch(batch: pa.RecordBatch) -> list:
    values = extract_text_features(batch["text"]).ravel()
    return [
        batch["doc_id"],
        pa.ListArray.from_arrays(range(0, len(values) + 1, _NUM_FEATURES), values),
    ]


def _compute_reject_threshold(
    ranked_df: DataFrame, model: Ranking, reject_share: float | None
) -> float:
    """Estimate the rejection quantile from a strength histogram of at most 40,001 bins."""
    strength = col("strength")
    clipped = greatest(least(strength, lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    poor_probability = sigmoid(-(model.slope * strength + model.intercept))
    expected_rejects = F.sum(
        poor_probability if reject_share is None else lit(float(reject_share))
    )
    bins = (
        ranked_df.groupBy(rint(clipped / _STRENGTH_BIN_WIDTH))
        .agg(count("*"), expected_rejects)
        .collect()
    )
    if not bins:
        return 0.0
    bin_ids, counts, reject_counts = np.array(sorted(bins)).T
    num_rejected_bins = np.searchsorted(
        np.cumsum(counts), round(reject_counts.sum()), side="right"
    )
    edges = np.concatenate([[bin_ids[0] - 1], bin_ids, [bin_ids[-1] + 1]])
    return float(
        edges[num_rejected_bins : num_rejected_bins + 2].mean() * _STRENGTH_BIN_WIDTH
    )
