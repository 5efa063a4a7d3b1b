"""A linear-chain conditional random field with the labels 0 and 1, over named binary features.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, parent_indices

Features = Sequence[str]
Example = tuple[Sequence[Features], Sequence[bool]]


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    Feature ``weights`` apply to label 1, and ``transitions[a][b]`` scores a transition from label ``a`` to ``b``.
    """

    weights: dict[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, sequence: Sequence[Features]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to 0."""
        if not sequence:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_1, *emissions = [
            sum(map(self.weights.get, features, repeat(0.0))) for features in sequence
        ]
        score_0, backpointers = 0.0, []
        for emission in emissions:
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
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def train_crf(
    examples: Sequence[Example], *, l2: float = 1.0, steps: int = 60
) -> ChainCrf:
    """Maximise the regularised conditional likelihood with Rprop, which needs no learning rate."""
    batch = _SequenceBatch([example for example in examples if example[0]])
    parameters = np.zeros(len(batch.names) + 4)
    step_sizes = np.full_like(parameters, 0.1)
    prev_sign = np.zeros_like(parameters)
    for _ in range(steps):
        grad_sign = np.sign(
            batch.gradient(parameters[4:], parameters[:4].reshape(2, 2))
            - l2 * parameters
        )
        sign_product = grad_sign * prev_sign
        step_sizes = (
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1)
        ).clip(max=1)
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        parameters += step_sizes * prev_sign
    return ChainCrf(
        dict(zip(batch.names, parameters[4:].tolist())),
        parameters[:4].reshape(2, 2).tolist(),
    )


class _SequenceBatch:
    """Training sequences concatenated into flat arrays, so each time step is vectorised across sequences."""

    def __init__(self, examples: Sequence[Example]):
        items = [features for sequence, _ in examples for features in sequence]
        self.names = sorted({name for features in items for name in features})
        feature_index = {name: idx for idx, name in enumerate(self.names)}
        self._features = np.array(
            [feature_index[name] for features in items for name in sorted(features)],
            np.int64,
        )
        self._items = parent_indices(
            lengths_to_offsets([len(features) for features in items])
        )
        self._labels = np.array(
            [label for _, labels in examples for label in labels], np.int64
        )

        lengths = np.array([len(sequence) for sequence, _ in examples], np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        self._steps = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        self._later = np.concatenate([starts[:0], *self._steps])

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient with the forward-backward algorithm.

        The result holds observed minus expected counts: transitions first, then features.
        """
        scores = np.bincount(
            self._items, weights[self._features], len(self._labels)
        ).clip(-60, 60)
        exp_emissions = np.exp(np.outer(scores, [-0.5, 0.5]))
        exp_transitions = np.exp(transitions)
        forward = _normalise_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        for idx in self._steps:
            forward[idx] = _normalise_rows(
                forward[idx - 1] @ exp_transitions * exp_emissions[idx]
            )
        for idx in reversed(self._steps):
            backward[idx - 1] = _normalise_rows(
                (backward[idx] * exp_emissions[idx]) @ exp_transitions.T
            )

        next_idx, labels = self._later, self._labels
        pair_scores = (
            forward[next_idx - 1, :, None]
            * exp_transitions
            * (backward * exp_emissions)[next_idx, None, :]
        )
        expected_transitions = _normalise_rows(pair_scores.reshape(-1, 4)).sum(axis=0)
        residuals = labels - _normalise_rows(forward * backward)[:, 1]
        return np.concatenate(
            [
                np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4)
                - expected_transitions,
                np.bincount(self._features, residuals[self._items], len(self.names)),
            ]
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
