"""Exact marginals of binary node labels in a forest, using two-pass belief propagation."""

from typing import NamedTuple

import numpy as np


class Marginals(NamedTuple):
    """Each node's probability of label 1, and the joint distribution of (parent, node) labels."""

    nodes: np.ndarray
    pairs: np.ndarray


def compute_marginals(
    parents: np.ndarray, depths: np.ndarray, log_odds: np.ndarray, couplings: np.ndarray
) -> Marginals:
    """Run the sum-product algorithm on all trees at once, one level at a time.

    `log_odds` is each node's unary potential for label 1 over label 0. `couplings[n, a, b]` is the
    log potential of node n having label b while its parent has label a. Roots have depth 0, and
    their `pairs` are 0. All messages are log odds.
    """
    by_depth = np.argsort(depths, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1)[1:]

    upward_beliefs = log_odds.astype(float)
    upward_messages = np.zeros(len(parents))
    for level in reversed(levels):
        upward_messages[level] = _compute_message(
            couplings[level], upward_beliefs[level]
        )
        np.add.at(upward_beliefs, parents[level], upward_messages[level])

    beliefs = upward_beliefs.copy()
    cavity_beliefs = np.zeros(len(parents))
    for level in levels:
        cavity_beliefs[level] = beliefs[parents[level]] - upward_messages[level]
        beliefs[level] += _compute_message(
            couplings[level].swapaxes(1, 2), cavity_beliefs[level]
        )

    log_joint = couplings.astype(float)
    log_joint[:, 1, :] += cavity_beliefs[:, None]
    log_joint[:, :, 1] += upward_beliefs[:, None]
    pairs = np.exp(log_joint - log_joint.max(axis=(1, 2), keepdims=True))
    pairs *= ((depths > 0) / pairs.sum(axis=(1, 2)))[:, None, None]
    return Marginals(np.exp(-np.logaddexp(0, -beliefs)), pairs)


def _compute_message(couplings: np.ndarray, sender_log_odds: np.ndarray) -> np.ndarray:
    """Sum out the sender's label, which is the last axis of `couplings`."""
    log_message = np.logaddexp(
        couplings[:, :, 0], couplings[:, :, 1] + sender_log_odds[:, None]
    )
    return log_message[:, 1] - log_message[:, 0]
