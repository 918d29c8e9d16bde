"""Generative model of noisy, correlated labeling functions (LFs) voting on a latent binary label.

Given the label, each LF depends on one parent LF in the spanning tree that maximizes mutual
information (Chow and Liu, 1968). This avoids double-counting correlated LFs. The tree and its
probabilities are fitted by expectation-maximization (EM) on vote pattern counts.
"""

import logging
from dataclasses import dataclass

import numpy as np

log = logging.getLogger(__name__)

_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where ``joint[y, i, a, j, b]`` is P(label = y, LF i = a, LF j = b).

    State 1 is a vote and 0 an abstention. LF 0 is the root of the tree and its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray
    polarity: np.ndarray

    @property
    def prior(self) -> float:
        """The prior probability of label 1."""
        return float(self._single[1, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each LF when it does not abstain."""
        vote_probs = self._single[..., 1]
        return np.where(
            self.polarity > 0, vote_probs[1], vote_probs[0]
        ) / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LF votes after controlling for the label."""
        vote_probs = self._single[..., 1]
        priors = self._single[:, 0].sum(axis=1)
        expected = np.einsum("yi,yj,y->ij", vote_probs, vote_probs, 1 / priors)
        covariance = self.joint[:, :, 1, :, 1].sum(axis=0) - expected
        std = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a matrix indicating which LFs voted."""
        states = votes.astype(np.intp)
        log_odds = np.log(self._single[1, 0] / self._single[0, 0])[states[:, 0]]
        for child, parent in list(enumerate(self.parents))[1:]:
            conditional = (
                self.joint[:, child][:, :, parent] / self._single[:, parent, None, :]
            )
            log_odds += np.log(conditional[1] / conditional[0])[
                states[:, child], states[:, parent]
            ]
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @property
    def _single(self) -> np.ndarray:
        return np.einsum("yiaia->yia", self.joint)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    polarity: np.ndarray,
    gold_probs: np.ndarray | None = None,
    tolerance: float = 1e-7,
    max_iterations: int = 2000,
) -> LabelModel:
    """Fit the model to vote patterns, weighted by their document ``counts``.

    ``polarity`` is 1 for an LF that votes for label 1 and -1 for one that votes against it.
    ``gold_probs`` holds each pattern's ground-truth fraction of label 1, or NaN if unknown. EM runs
    until the mean absolute change in the posterior is within ``tolerance``, for at most
    ``max_iterations``. With no patterns, both labels are equally likely.
    """
    gold_probs = np.full(len(votes), np.nan) if gold_probs is None else gold_probs
    posterior = np.where(
        np.isnan(gold_probs), 0.5 + 0.5 * np.tanh(votes @ polarity - 1.5), gold_probs
    )
    for _ in range(max_iterations):
        joint = _estimate_joint_distribution(
            votes, counts * np.stack([1 - posterior, posterior])
        )
        model = LabelModel(joint, _build_chow_liu_tree(joint), polarity)
        previous = posterior
        posterior = np.where(np.isnan(gold_probs), model.posterior(votes), gold_probs)
        if counts @ np.abs(posterior - previous) <= tolerance * counts.sum():
            return model
    log.warning("The label model was still moving after %d passes", max_iterations)
    return model


def _estimate_joint_distribution(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    n_lfs = votes.shape[1]
    states = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * n_lfs).astype(float)
    )
    priors = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
    # Smooth with pseudocounts from independent, uniform votes, weighted by the class priors.
    uniform_joint = np.full((2 * n_lfs,) * 2, 0.25) + np.kron(
        np.eye(n_lfs), np.eye(2) / 2 - 0.25
    )
    joint = np.stack(
        [
            (states.T * weight) @ states + _SMOOTHING * prior * uniform_joint
            for weight, prior in zip(weights, priors, strict=True)
        ]
    )
    return joint.reshape(2, n_lfs, 2, n_lfs, 2) / (weights.sum() + _SMOOTHING)


def _build_chow_liu_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the spanning tree of maximum conditional mutual information."""
    marginals = np.einsum("yiaia->yia", joint)
    independent = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    mutual_info = (joint * np.log(np.where(joint > 0, joint / independent, 1))).sum(
        axis=(0, 2, 4)
    )
    parents = np.zeros(len(mutual_info), np.intp)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(
            in_tree[:, None] & ~in_tree, mutual_info.round(12), -np.inf
        )
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
