"""Generative label model for weak supervision, fitted to the vote pattern counts of noisy labelling functions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.25
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Models the binary vote of each labelling function (LF) given a latent label and the vote of one parent LF.

    The dependencies form a Chow-Liu tree that maximises mutual information conditional on the label, so correlated
    LFs are not double-counted. `joint[label, i, j, a, b]` is the joint probability of that label, LF i voting a
    and LF j voting b. `parents[i]` is the parent of LF i; the root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit by expectation maximisation on 0/1 `votes` rows weighted by `counts`. `labels` is NaN where unknown.

        Unlabelled rows are initialised as positive if at least two LFs fire. With no labels at all, correlated LFs
        can be mistaken for the true label, so EM is also restarted from each LF's votes and the most likely model wins.
        """
        initial_guesses = [votes.sum(axis=1) >= 2]
        if np.isnan(labels).all():
            initial_guesses += [lf_votes for lf_votes in votes.T if lf_votes.any()]
        models = (
            cls._refined(votes, counts, labels, guess) for guess in initial_guesses
        )
        return max(
            models,
            key=lambda model: round(
                counts @ np.logaddexp(*model._log_probabilities(votes))
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_p_clean, log_p_toxic = self._log_probabilities(votes)
        return np.exp(log_p_toxic - np.logaddexp(log_p_clean, log_p_toxic))

    @property
    def accuracies(self) -> np.ndarray:
        """Probability that each labelling function's vote matches the label."""
        return self._marginals[0, :, 0] + self._marginals[1, :, 1]

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between labelling functions, controlling for the label."""
        p_fire = self._marginals[:, :, 1]
        prior = self._marginals.sum(axis=2)
        covariance = (
            self.joint[..., 1, 1] - p_fire[:, :, None] * (p_fire / prior)[:, None, :]
        ).sum(axis=0)
        std = np.sqrt((p_fire * (1 - p_fire / prior)).sum(axis=0))
        return np.where(np.eye(len(std)), 1, covariance / np.outer(std, std))

    @classmethod
    def _refined(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        guess: np.ndarray,
    ) -> LabelModel:
        posteriors = np.where(np.isnan(labels), guess, labels)
        one_hot = np.eye(2)[votes].reshape(len(votes), -1)
        for _ in range(_MAX_ITERATIONS):
            expected_counts = [
                one_hot.T @ (one_hot * (counts * p)[:, None])
                for p in (1 - posteriors, posteriors)
            ]
            joint = np.reshape(
                expected_counts, (2, votes.shape[1], 2, votes.shape[1], 2)
            ).transpose(0, 1, 3, 2, 4)
            joint = (joint + _PSEUDO_COUNT) / (counts.sum() + 8 * _PSEUDO_COUNT)
            model = cls(joint, _build_dependency_tree(joint))
            previous, posteriors = posteriors, np.where(
                np.isnan(labels), model.posterior(votes), labels
            )
            if np.allclose(previous, posteriors, atol=1e-6):
                break
        return model

    def _log_probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        children = np.arange(1, votes.shape[1])
        conditionals = self.joint / self.joint.sum(axis=3, keepdims=True)
        factors = conditionals[
            :,
            children,
            self.parents[children],
            votes[:, children],
            votes[:, self.parents[children]],
        ]
        return np.log(self._marginals[:, 0, votes[:, 0]]) + np.log(factors).sum(axis=2)

    @property
    def _marginals(self) -> np.ndarray:
        return self.joint[:, :, 0].sum(axis=3)


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Build the maximum spanning tree by conditional mutual information, using Prim's algorithm from node 0."""
    independent = (
        joint.sum(3, keepdims=True)
        * joint.sum(4, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
