"""Weighted shingle sets, their DartMinHash signatures (Christiani, 2020) and exact similarities.

A shingle that occurs c times in a text has weight 1 + ln c. Texts are compared by weighted Jaccard
similarity: the sum of the minimum weights divided by the sum of the maximum weights. Without
repeated shingles this is plain Jaccard. The log weighting keeps one heavily repeated phrase from
dominating the similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import Words, expand_group_indices, hash_strings

_ELEMENT_BITS = 50
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max
_DENSE_THRESHOLD = 24
_DENSE_COLUMNS = 1024

# Lookup table for the Poisson(1) dart count of a unit cell, indexed by the top 16 bits of its hash.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(10)])
_DART_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of up to 16,384 texts, with their occurrence counts.

    `keys` is sorted, and each key packs a text index and a shingle hash.
    """

    size: int
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of `width` lowercased words. A shorter text with any words yields one."""
        if len(texts) > 1 << (64 - _ELEMENT_BITS):
            raise ValueError("too many texts for one batch of shingle sets")
        words = Words.of(texts)
        padding = np.arange(len(texts)) * (width - 1)
        padded = np.zeros(len(words.codes) + (len(texts) + 1) * (width - 1), np.uint64)
        word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
        padded[np.arange(len(words.codes)) + padding[words.owners]] = word_hashes[
            words.codes
        ]
        shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes * _STEP + padded[offset : offset + len(shingle_hashes)]
            )
        text_idx, positions = expand_group_indices(
            np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        )
        elements = mix(
            shingle_hashes[(words.bounds[:-1] + padding)[text_idx] + positions]
        ) >> (64 - _ELEMENT_BITS)
        keys = text_idx.astype(np.uint64) << _ELEMENT_BITS | elements
        return cls(len(texts), *np.unique(keys, return_counts=True))

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> _ELEMENT_BITS).astype(np.int64)

    @property
    def elements(self) -> np.ndarray:
        return self.keys & ((1 << _ELEMENT_BITS) - 1)

    @property
    def weights(self) -> np.ndarray:
        return 1 + np.log(self.counts)

    @property
    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.size)


def mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def compute_signatures(sets: ShingleSets, num_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature of `num_hashes` values for each set.

    Two signatures match at each position with probability equal to the similarity of their sets.

    Each element's hash seeds a Poisson process of points ("darts") on a weight-by-rank plane, with
    one dart per unit cell on average. A set accepts the darts below each element's weight. Every
    dart hashes to one signature bucket, which keeps the lowest rank. The rank range grows until all
    buckets are filled, so the cost per set is its size plus num_hashes * log(num_hashes) darts,
    rather than their product.
    """
    weights, total_weights = sets.weights, sets.totals
    element_idx, weight_levels = expand_group_indices(np.ceil(weights).astype(np.int64))
    strip_set_idx = sets.owners[element_idx]
    weight_thresholds = (weights[element_idx] - weight_levels) * 4096
    strip_hashes = mix(
        sets.elements[element_idx] + (weight_levels.astype(np.uint64) << _ELEMENT_BITS)
    )

    signatures = np.full((sets.size, num_hashes), _EMPTY)
    rank_offsets = np.zeros(sets.size, np.int64)
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    while (
        has_empty_bucket := (signatures == _EMPTY).any(axis=1) & (total_weights > 0)
    ).any():
        rank_spans = (
            np.ceil(target_darts / np.maximum(total_weights, 1)).astype(np.int64)
            * has_empty_bucket
        )
        strip_idx, cell_ranks = expand_group_indices(rank_spans[strip_set_idx])
        cell_ranks = (cell_ranks + rank_offsets[strip_set_idx[strip_idx]]).astype(
            np.uint64
        )
        cell_hashes = mix(strip_hashes[strip_idx] + cell_ranks * _STEP)
        cell_idx, dart_idx = expand_group_indices(_DART_COUNT_TABLE[cell_hashes >> 48])
        darts = mix(cell_hashes[cell_idx] + dart_idx.astype(np.uint64) * _STEP)
        strip_idx = strip_idx[cell_idx]
        bucket_idx = ((darts >> 44) * num_hashes >> 20).astype(np.int64)
        is_accepted = (darts >> 32 & 4095) < weight_thresholds[strip_idx]
        dart_ranks = np.where(
            is_accepted, cell_ranks[cell_idx] << 32 | darts & 0xFFFFFFFF, _EMPTY
        )
        np.minimum.at(
            signatures.reshape(-1),
            strip_set_idx[strip_idx] * num_hashes + bucket_idx,
            dart_ranks,
        )
        rank_offsets += rank_spans
        target_darts = 2 * num_hashes
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding by band number so keys differ across bands."""
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix(keys * _STEP + row)
    return keys.view(np.int64)


def paired_similarities(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the exact similarity of each set in `left` to the set at the same index in `right`."""
    _, left_idx, right_idx = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weights[left_idx], right.weights[right_idx])
    intersection = np.bincount(left.owners[left_idx], min_weights, left.size)
    return intersection / np.maximum(left.totals + right.totals - intersection, 1)


def similarity_matrix(sets: ShingleSets) -> np.ndarray:
    """Return exact pairwise similarities for a bounded number of sets, with 0 on the diagonal.

    Each occurrence of a shingle becomes a feature weighted by its increment to the shingle's
    weight, so the minimum of two weights equals the sum over shared features. Rare features are
    accumulated pair by pair, and frequent ones by dense matrix multiplication.
    """
    element_idx, occurrence_idx = expand_group_indices(sets.counts)
    features = sets.elements[element_idx] + occurrence_idx.astype(np.uint64) * _STEP
    order = np.argsort(features)
    features = features[order]
    set_idx = sets.owners[element_idx[order]]
    occurrence_idx = occurrence_idx[order]
    weights = np.where(
        occurrence_idx == 0, 1, np.log1p(1 / np.maximum(occurrence_idx, 1))
    )
    _, doc_freq = np.unique(features, return_counts=True)
    doc_freq = np.repeat(doc_freq, doc_freq)

    intersection = np.zeros((sets.size, sets.size))
    rare_idx = np.flatnonzero((doc_freq > 1) & (doc_freq < _DENSE_THRESHOLD))
    for offset in range(1, doc_freq[rare_idx].max(initial=0)):
        match_idx = rare_idx[:-offset][
            features[rare_idx[:-offset]] == features[rare_idx[offset:]]
        ]
        np.add.at(
            intersection,
            (set_idx[match_idx], set_idx[match_idx + offset]),
            weights[match_idx],
        )
    intersection = intersection + intersection.T
    frequent_idx = np.flatnonzero(doc_freq >= _DENSE_THRESHOLD)
    chunk_ids, column_idx = np.divmod(
        np.unique(features[frequent_idx], return_inverse=True)[1], _DENSE_COLUMNS
    )
    for chunk_id in np.unique(chunk_ids):
        entry_idx = frequent_idx[chunk_ids == chunk_id]
        chunk_columns = column_idx[chunk_ids == chunk_id]
        dense = np.zeros((sets.size, chunk_columns.max() + 1))
        dense[set_idx[entry_idx], chunk_columns] = np.sqrt(weights[entry_idx])
        intersection += dense @ dense.T
    np.fill_diagonal(intersection, 0)
    total_weights = sets.totals
    return intersection / np.maximum(
        np.add.outer(total_weights, total_weights) - intersection, 1
    )
