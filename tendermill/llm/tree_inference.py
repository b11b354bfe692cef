"""Exact marginals in a forest of tree-structured graphical models, by sum-product message passing."""

import numpy as np


class Forest:
    """A batch of trees. Message passing is vectorized across all nodes at the same depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self._levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]

    def marginals(
        self, node_scores: np.ndarray, edge_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals of each node and the pairwise marginals of each (parent, node) edge.

        The log potentials are ``node_scores[node, state]`` and ``edge_scores[node, parent_state, state]``.
        A root has no parent edge, so its pairwise marginals are 0.
        """
        subtree_scores = node_scores.copy()
        edge_marginals = np.zeros(edge_scores.shape)
        for level in reversed(self._levels):
            joint = (
                np.exp(edge_scores[level]) * _softmax(subtree_scores[level])[:, None, :]
            )
            messages = joint.sum(axis=2)
            edge_marginals[level] = joint / messages[:, :, None]
            np.add.at(subtree_scores, self.parents[level], np.log(messages))

        # Downward pass: multiply P(state | parent state) by the parent's final marginal.
        node_marginals = _softmax(subtree_scores)
        for level in self._levels:
            edge_marginals[level] *= node_marginals[self.parents[level]][:, :, None]
            node_marginals[level] = edge_marginals[level].sum(axis=1)
        return node_marginals, edge_marginals


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
