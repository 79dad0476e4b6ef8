"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

FeatureSequence = Sequence[Sequence[str]]

# Split long training sequences into chunks so that one long page does not add padding to every row of the batch.
_CHUNK_LENGTH = 48


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF defined by per-feature emission weights for label 1 and a matrix of transition scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, sequence: FeatureSequence) -> list[bool]:
        """Return the most likely labels for a sequence of any length using Viterbi. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        emissions = [
            sum([self.weights.get(feature, 0.0) for feature in item])
            for item in sequence
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [score_1 > score_0]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[FeatureSequence, Sequence[bool]]],
    prior: LinearChainCRF,
    stiffness: float,
    steps: int = 150,
) -> LinearChainCRF:
    """Maximize mean log-likelihood using AdaGrad, with L2 regularization of strength ``stiffness`` toward ``prior``."""
    chunks = [
        (sequence[start : start + _CHUNK_LENGTH], labels[start : start + _CHUNK_LENGTH])
        for sequence, labels in examples
        for start in range(0, len(sequence), _CHUNK_LENGTH)
    ]
    if not chunks:
        return prior
    items = [item for sequence, _ in chunks for item in sequence]
    feature_names = sorted(
        {*prior.weights, *(feature for item in items for feature in item)}
    )
    feature_to_id = {name: feature_id for feature_id, name in enumerate(feature_names)}
    feature_ids = np.array(
        [feature_to_id[feature] for item in items for feature in item], int
    )
    item_indices = np.repeat(np.arange(len(items)), [len(item) for item in items])
    mask = np.arange(_CHUNK_LENGTH) < np.array(
        [[len(sequence)] for sequence, _ in chunks]
    )
    targets = np.zeros(mask.shape, int)
    targets[mask] = [label for _, labels in chunks for label in labels]
    observed_transitions = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    prior_params = np.array(
        [
            *(prior.weights.get(name, 0.0) for name in feature_names),
            *np.ravel(prior.transitions),
        ]
    )
    params = prior_params.copy()
    squared_grad_sum = np.full(len(prior_params), 1e-8)
    emissions = np.zeros(mask.shape)
    for _ in range(steps):
        emissions[mask] = np.bincount(item_indices, params[feature_ids], len(items))
        marginals, expected_transitions = _compute_marginals(
            emissions, mask, params[-4:].reshape(2, 2)
        )
        feature_grad = np.bincount(
            feature_ids, (targets - marginals)[mask][item_indices], len(feature_names)
        )
        gradient = np.concatenate(
            [feature_grad, observed_transitions - expected_transitions]
        ) / len(items) - stiffness * (params - prior_params)
        squared_grad_sum += gradient**2
        params += 0.3 * gradient / np.sqrt(squared_grad_sum)
    params = params.round(6)
    return LinearChainCRF(
        dict(zip(feature_names, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )


def _compute_marginals(
    emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward in log-odds; return each item's probability of label 1 and expected transition counts."""

    def compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        return np.logaddexp(
            transitions[0, 1], log_odds + transitions[1, 1]
        ) - np.logaddexp(transitions[0, 0], log_odds + transitions[1, 0])

    forward = emissions.copy()
    backward = emissions.copy()
    for t in range(1, emissions.shape[1]):
        forward[:, t] += compute_message(forward[:, t - 1], transitions)
        backward[:, -t - 1] += (
            compute_message(backward[:, -t], transitions.T) * mask[:, -t]
        )
    left = forward[:, :-1][mask[:, 1:]]
    right = backward[:, 1:][mask[:, 1:]]
    pair_scores = transitions.reshape(4, 1) + np.array(
        [np.zeros(len(left)), right, left, left + right]
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    return (1 + np.tanh((forward + backward - emissions) / 2)) / 2, (
        pair_scores / pair_scores.sum(axis=0)
    ).sum(axis=1)
