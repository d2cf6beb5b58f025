"""A linear-chain conditional random field (CRF) with binary tags, vectorized over many chains.

Chains are concatenated into flat arrays, and `is_first` marks the start of each. Messages are stored
as the odds of tag 1 against tag 0, so no rescaling is needed regardless of chain length.
"""

from dataclasses import dataclass

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-10
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Chains:
    """Token sequences as word-type `codes`, plus each type's feature indices, padded with -1."""

    type_features: np.ndarray
    codes: np.ndarray
    is_first: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with feature weights and a bias for tag 1, and a 2x2 transition weight matrix."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Chains,
        tags: np.ndarray,
        n_features: int,
        l2_penalty: float = 0.3,
        n_iterations: int = 50,
    ) -> "ChainCrf":
        """Maximize the L2-regularized log-likelihood with resilient gradient ascent (Rprop)."""
        transition_idx = np.flatnonzero(~chains.is_first)
        observed_transitions = np.bincount(
            2 * tags[transition_idx - 1] + tags[transition_idx], minlength=4
        )
        feature_mask = chains.type_features >= 0
        type_idx = np.nonzero(feature_mask)[0]
        feature_idx = chains.type_features[feature_mask]
        prior = np.zeros(n_features + 5)
        prior[-5] = np.log((tags.sum() + 1) / (len(tags) + 2))

        def unpack_params(params: np.ndarray) -> "ChainCrf":
            return cls(params[:-5], params[-5], params[-4:].reshape(2, 2))

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            marginals, expected_transitions = unpack_params(params)._expectations(
                chains, transition_idx
            )
            type_residuals = np.bincount(
                chains.codes, tags - marginals, len(feature_mask)
            )
            feature_gradient = np.bincount(
                feature_idx, type_residuals[type_idx], n_features
            )
            gradients = [
                feature_gradient,
                [type_residuals.sum()],
                observed_transitions - expected_transitions,
            ]
            return np.concatenate(gradients) - l2_penalty * (params - prior)

        params = prior.copy()
        step_sizes = np.full(len(params), 0.2)
        prev_signs = np.zeros(len(params))
        for _ in range(n_iterations):
            signs = np.sign(compute_gradient(params))
            sign_changed = signs * prev_signs < 0
            step_sizes = np.minimum(step_sizes * np.where(sign_changed, 0.5, 1.2), 1.0)
            prev_signs = np.where(sign_changed, 0, signs)
            params += step_sizes * prev_signs
        return unpack_params(params)

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token, given its whole chain."""
        forward, emissions, backward = self._forward_backward(chains)
        odds = forward * emissions * backward
        return odds / (1 + odds)

    def _forward_backward(
        self, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = (
            np.append(self.weights, 0)[chains.type_features].sum(axis=1) + self.bias
        )
        emissions = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))[chains.codes]
        transition_potentials = np.exp(self.transitions)
        is_last = np.roll(chains.is_first, -1)
        backward = _compute_forward_messages(
            emissions[::-1].copy(), transition_potentials.T, is_last[::-1]
        )[::-1]
        return (
            _compute_forward_messages(
                emissions, transition_potentials, chains.is_first
            ),
            emissions,
            backward,
        )

    def _expectations(
        self, chains: Chains, transition_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token marginals and the expected count of each tag transition."""
        forward, emissions, backward = self._forward_backward(chains)
        left = (forward * emissions)[transition_idx - 1]
        right = (emissions * backward)[transition_idx]
        trans_00, trans_01, trans_10, trans_11 = np.exp(self.transitions).ravel()
        joint = (trans_00, trans_01 * right, trans_10 * left, trans_11 * left * right)
        normalizer = sum(joint)
        odds = forward * emissions * backward
        return odds / (1 + odds), np.array(
            [np.sum(potential / normalizer) for potential in joint]
        )


def _compute_forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return each token's forward message: the odds contributed by all earlier tokens in its chain.

    The forward recursion is applied to every position at once. After k iterations a message covers
    the previous k tokens. Their influence decays geometrically, so it converges in a few iterations.
    """
    chain_starts = np.flatnonzero(is_first)
    messages = np.ones(len(emissions))
    while True:
        odds = np.roll(messages * emissions, 1)
        updated = (transitions[0, 1] + transitions[1, 1] * odds) / (
            transitions[0, 0] + transitions[1, 0] * odds
        )
        updated[chain_starts] = 1
        update_ratio = updated / messages
        if (
            update_ratio.max(initial=1) - update_ratio.min(initial=1)
            < _CONVERGENCE_TOLERANCE
        ):
            return updated
        messages = updated
