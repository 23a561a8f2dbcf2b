"""A skip-chain conditional random field (Sutton and McCallum) with loopy belief propagation.

Nodes are tokens. Chain edges connect adjacent tokens, and skip edges connect distant tokens that are equal or similar,
so that evidence propagates between mentions. A skip edge from a token to another that it contains, such as
from an address to a name, has separate potentials. Multiple documents are batched into a single graph.
"""

from dataclasses import dataclass

import numpy as np

EDGE_KINDS = CHAIN, SKIP, PART = range(3)

_MAX_SWEEPS = 30
_TRAINING_SWEEPS = 6
_TOLERANCE = 1e-2
# Rarer features would only overfit the training nodes.
_MIN_FEATURE_COUNT = 3


@dataclass(frozen=True)
class Graph:
    """One row of feature ids per node, and one row (first node, second node, one of `EDGE_KINDS`) per edge."""

    features: np.ndarray
    edges: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(groups, row, count) for row in values], dtype=float)


@dataclass(frozen=True)
class SkipChainField:
    """A CRF with log-potentials `weights[label, known feature]` and `couplings[edge kind, first label, second label]`."""

    known_features: np.ndarray
    weights: np.ndarray
    couplings: np.ndarray

    def _columns(self, features: np.ndarray) -> np.ndarray:
        """Map each feature to its weight column. Out-of-vocabulary features map to one past the last column."""
        columns = np.searchsorted(self.known_features, features)
        return np.where(
            np.append(self.known_features, -1)[columns] == features,
            columns,
            len(self.known_features),
        )

    def _propagate(
        self, columns: np.ndarray, edges: np.ndarray, max_sweeps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-beliefs `[label, node]` and cavity log-beliefs `[label, endpoint, edge]`, which exclude that edge.

        A message is resent only while its sender's belief changes, so each document converges as it would on its own.
        """
        first, second, kinds = edges.T
        senders = np.concatenate([first, second])
        receivers = np.concatenate([second, first])
        reverse_idx = np.roll(np.arange(len(senders)), len(kinds))
        # Forward messages use the edge's transposed potential matrix; backward messages use the original.
        potentials = np.exp(
            np.concatenate([self.couplings.transpose(0, 2, 1), self.couplings])
        )
        potential_ids = np.concatenate([kinds, kinds + len(self.couplings)])
        weights = np.pad(self.weights, ((0, 0), (0, 1)))
        beliefs = sum(weights.take(column, axis=1) for column in columns.T)
        messages = np.zeros((len(self.weights), len(senders)))
        pending = np.arange(len(senders))
        for _ in range(max_sweeps):
            outgoing = _softmax(
                beliefs[:, senders[pending]] - messages[:, reverse_idx[pending]]
            )
            for potential_id, potential in enumerate(potentials):
                indices = np.flatnonzero(potential_ids[pending] == potential_id)
                outgoing[:, indices] = potential @ outgoing[:, indices]
            deltas = np.log(outgoing / outgoing.max(axis=0)) - messages[:, pending]
            messages[:, pending] += deltas
            beliefs += _sum_by_group(receivers[pending], deltas, len(columns))
            has_changed = np.zeros(len(columns), bool)
            has_changed[receivers[pending[np.abs(deltas).max(axis=0) > _TOLERANCE]]] = (
                True
            )
            if not len(pending := np.flatnonzero(has_changed[senders])):
                break
        return beliefs, (beliefs[:, senders] - messages[:, reverse_idx]).reshape(
            len(self.weights), 2, len(kinds)
        )

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (row) at each node (column)."""
        return _softmax(
            self._propagate(self._columns(graph.features), graph.edges, _MAX_SWEEPS)[0]
        )

    def _gradients(
        self, columns: np.ndarray, edges: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and couplings: observed minus expected counts."""
        beliefs, cavity_beliefs = self._propagate(columns, edges, _TRAINING_SWEEPS)
        residuals = np.eye(len(self.weights))[:, labels] - _softmax(beliefs)
        weight_grad = sum(
            _sum_by_group(column, residuals, len(self.known_features) + 1)
            for column in columns.T
        )[:, :-1]
        coupling_grad = np.zeros_like(self.couplings)
        first, second, kinds = edges.T
        np.add.at(coupling_grad, (kinds, labels[first], labels[second]), 1)
        for kind, potential in enumerate(np.exp(self.couplings)):
            left, right = (
                _softmax(cavity_beliefs[:, endpoint, kinds == kind])
                for endpoint in (0, 1)
            )
            coupling_grad[kind] -= potential * (
                (left / (left * (potential @ right)).sum(axis=0)) @ right.T
            )
        return weight_grad, coupling_grad

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        label_count: int,
        steps: int = 120,
        penalty: float = 0.3,
    ) -> "SkipChainField":
        """Maximize the likelihood of the node labels under an L2 `penalty`, using Adam with learning rate decay."""
        feature_ids, counts = np.unique(graph.features, return_counts=True)
        vocabulary = feature_ids[counts >= _MIN_FEATURE_COUNT]
        model = cls(
            vocabulary,
            np.zeros((label_count, len(vocabulary))),
            np.zeros((len(EDGE_KINDS), label_count, label_count)),
        )
        columns = model._columns(graph.features)
        moments = [
            (np.zeros_like(params), np.zeros_like(params))
            for params in (model.weights, model.couplings)
        ]
        for step in range(steps):
            gradients = model._gradients(columns, graph.edges, labels)
            for params, gradient, (first_moment, second_moment) in zip(
                (model.weights, model.couplings), gradients, moments
            ):
                gradient -= penalty * params
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                params += (
                    0.3
                    * (1 - step / steps)
                    * first_moment
                    / np.sqrt(second_moment + 1e-8)
                )
        return model
