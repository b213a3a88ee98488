"""Exact inference on trees of binary variables using two-pass sum-product belief propagation."""

from collections.abc import Sequence

import numpy as np


def compute_pair_marginals(
    parents: np.ndarray, levels: Sequence[np.ndarray], log_potentials: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return ``P(parent state, node state)`` for every node, and the log partition function.

    ``log_potentials`` is indexed by ``[node, parent state, node state]``. ``levels`` groups the
    nodes by depth. The first level holds the roots, whose virtual parent is fixed in state 0.
    """
    # In log space: the summed child messages per node state, and the message sent to the parent.
    incoming, upward = np.zeros((2, len(parents), 2))
    for depth, nodes in reversed(list(enumerate(levels))):
        joint = log_potentials[nodes] + incoming[nodes, None, :]
        upward[nodes] = np.logaddexp(joint[..., 0], joint[..., 1])
        for state in (0, 1) if depth else ():
            np.add.at(incoming[:, state], parents[nodes], upward[nodes, state])

    pair_marginals = np.exp(log_potentials + incoming[:, None, :] - upward[:, :, None])
    marginals = np.zeros((len(parents) + 1, 2))
    marginals[-1, 0] = 1
    for nodes in levels:
        pair_marginals[nodes] *= marginals[parents[nodes], :, None]
        marginals[nodes] = pair_marginals[nodes, 0] + pair_marginals[nodes, 1]
    return pair_marginals, float(upward[levels[0], 0].sum())
