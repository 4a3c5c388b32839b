"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights of the items labelled 1, plus
``transitions[link_type, previous, label]`` for each item after the first. ``link_type`` describes how an item is
linked to the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from classwright.llm.adam import minimise

NUM_LINK_TYPES = 2


@dataclass(frozen=True)
class LabelledSequences:
    """Concatenated training sequences: each item's ``position`` in its sequence, ``link`` type and ``label``.

    Features are stored sparsely: feature index ``features[i]`` belongs to item ``items[i]``.
    """

    position: np.ndarray
    link: np.ndarray
    label: np.ndarray
    items: np.ndarray
    features: np.ndarray

    def loss_and_gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood and its gradients in one forward-backward pass over all sequences."""
        num_items = len(self.label)
        non_initial = np.flatnonzero(self.position > 0)
        emissions = np.bincount(self.items, weights.take(self.features), num_items)[
            :, None
        ] * [0, 1]
        log_potentials = transitions[self.link] + emissions[:, None, :]
        by_position = np.split(
            np.argsort(self.position), np.cumsum(np.bincount(self.position))[:-1]
        )
        forward = emissions.copy()
        backward = np.zeros((num_items, 2))
        for idx in by_position[1:]:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1, :, None] + log_potentials[idx], axis=1
            )
        for idx in by_position[:0:-1]:
            backward[idx - 1] = np.logaddexp.reduce(
                log_potentials[idx] + backward[idx, None, :], axis=2
            )

        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        errors = np.exp(forward[:, 1] + backward[:, 1] - log_z) - self.label
        pair_grads = np.exp(
            forward[non_initial - 1, :, None]
            + log_potentials[non_initial]
            + (backward - log_z[:, None])[non_initial, None, :]
        )
        label_pairs = (self.label[non_initial - 1], self.label[non_initial])
        pair_grads[(np.arange(len(non_initial)), *label_pairs)] -= 1
        loss = (
            log_z[by_position[0]].sum()
            - emissions[:, 1] @ self.label
            - transitions[(self.link[non_initial], *label_pairs)].sum()
        )
        transition_grads = np.stack(
            [
                pair_grads[self.link[non_initial] == link_type].sum(axis=0)
                for link_type in range(NUM_LINK_TYPES)
            ]
        )
        return (
            loss,
            np.bincount(self.features, errors.take(self.items), len(weights)),
            transition_grads,
        )

    def fit(self, num_steps: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Fit the feature weights and transitions by maximum likelihood with an L2 ``penalty``."""
        parameters = np.zeros(self.features.max() + 1), np.zeros((NUM_LINK_TYPES, 2, 2))

        def compute_gradients() -> list[np.ndarray]:
            _, *loss_grads = self.loss_and_gradients(*parameters)
            return [
                gradient + penalty * param
                for gradient, param in zip(loss_grads, parameters, strict=True)
            ]

        minimise(parameters, compute_gradients, num_steps, rate=0.3)
        return parameters


def viterbi(
    scores: Sequence[float], links: Sequence[int], transitions: Sequence
) -> list[int]:
    """Return the highest-scoring labels for one sequence. ``links`` starts at the second item; ties resolve to 0."""
    if not scores:
        return []
    best, backpointers = (0.0, scores[0]), []
    for score, link in zip(scores[1:], links, strict=True):
        (trans_00, trans_01), (trans_10, trans_11) = transitions[link]
        to_zero = (best[0] + trans_00, best[1] + trans_10)
        to_one = (best[0] + trans_01, best[1] + trans_11)
        backpointers.append((to_zero[1] > to_zero[0], to_one[1] > to_one[0]))
        best = max(to_zero), max(to_one) + score
    labels = [int(best[1] > best[0])]
    for backpointer in reversed(backpointers):
        labels.append(int(backpointer[labels[-1]]))
    return labels[::-1]
