"""A generative model of noisy labelling functions (LFs), fitted by expectation maximisation on vote pattern counts.

Each LF's firing probability depends on the latent label. Assuming independence would double-count LFs with
correlated errors, so each LF may also depend on one parent LF. The strongest correlations conditional on the
label form a forest (Chow and Liu, 1968), for which fitting and inference are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Correlations weaker than this are treated as zero.
MIN_CORRELATION = 0.2

# Additive smoothing pseudocount per outcome, which keeps probabilities away from 0 and 1.
SMOOTHING = 0.05

ITERATIONS = 100


@dataclass(frozen=True)
class VotePatterns:
    """Distinct patterns of which LFs ``fired``, each with a ``weight`` and a ``label`` (0 to 1, NaN if unlabelled)."""

    fired: np.ndarray
    weight: np.ndarray
    label: np.ndarray


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``fires[lf, label, parent fired]`` is an LF's firing probability; roots have parent -1."""

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    # P(label = 1 | LF fired) for each LF, and the correlations between LFs conditional on the label.
    precisions: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(cls, votes: VotePatterns, is_positive_lf: np.ndarray) -> LabelModel:
        """Fit the model, initially assuming the LFs marked by ``is_positive_lf`` are correct. Known labels stay fixed.

        The total weight of unlabelled patterns is capped at that of labelled ones, if any. Otherwise a large corpus
        could make the latent label drift towards an unrelated feature that some LFs share.
        """
        is_labelled = ~np.isnan(votes.label)
        weight = votes.weight.astype(float)
        if 0 < weight[is_labelled].sum() < weight[~is_labelled].sum():
            weight[~is_labelled] *= (
                weight[is_labelled].sum() / weight[~is_labelled].sum()
            )

        def run_em(parents: np.ndarray, label_probs: np.ndarray) -> LabelModel:
            for _ in range(ITERATIONS):
                model = cls._estimate(
                    votes.fired,
                    weight,
                    np.where(is_labelled, votes.label, label_probs),
                    parents,
                )
                label_probs = model.posterior(votes.fired)
            return model

        vote_margin = votes.fired @ np.where(is_positive_lf, 1, -1)
        independent_model = run_em(
            np.full(len(is_positive_lf), -1), 1 - 0.5 ** vote_margin.clip(0)
        )
        return run_em(
            _maximum_spanning_forest(independent_model.correlations),
            independent_model.posterior(votes.fired),
        )

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        parent_fired = _parent_fired(fired, self.parents)
        p_fire_neg, p_fire_pos = (
            self.fires[lf_indices, label, parent_fired] for label in (0, 1)
        )
        log_likelihood_ratio = np.log(
            np.where(
                fired, p_fire_pos / p_fire_neg, (1 - p_fire_pos) / (1 - p_fire_neg)
            )
        ).sum(axis=1)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_likelihood_ratio)

    @classmethod
    def _estimate(
        cls,
        fired: np.ndarray,
        weight: np.ndarray,
        label_probs: np.ndarray,
        parents: np.ndarray,
    ) -> LabelModel:
        def estimate_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
            return (successes + SMOOTHING) / (trials + 2 * SMOOTHING)

        fire_probs = np.empty((len(parents), 2, 2))
        covariance = np.zeros((len(parents),) * 2)
        for label, label_weight in enumerate(
            [weight * (1 - label_probs), weight * label_probs]
        ):
            marginal_rate = estimate_rate(label_weight @ fired, label_weight.sum())
            for parent_state in (0, 1):
                # Add one pseudo-observation at the marginal rate, so unseen parent states fall back to independence.
                mask = _parent_fired(fired, parents) == parent_state
                fire_probs[:, label, parent_state] = (
                    label_weight @ (fired & mask) + marginal_rate
                ) / (label_weight @ mask + 1)
            residuals = fired - marginal_rate
            covariance += residuals.T * label_weight @ residuals
        std_dev = np.sqrt(covariance.diagonal() + SMOOTHING)
        return cls(
            prior=float(estimate_rate(weight @ label_probs, weight.sum())),
            parents=parents,
            fires=fire_probs,
            precisions=estimate_rate((weight * label_probs) @ fired, weight @ fired),
            correlations=covariance / np.outer(std_dev, std_dev),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (fired[:, parents] & (parents >= 0)).astype(int)


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Build a maximum spanning forest with Prim's algorithm and return each LF's parent."""
    parents = np.full(len(correlations), -1)
    visited = np.zeros(len(correlations), bool)
    while not visited.all():
        edge_weights = np.abs(correlations) * np.outer(visited, ~visited)
        parent, node = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        if edge_weights[parent, node] >= MIN_CORRELATION:
            parents[node] = parent
        else:
            node = visited.argmin()
        visited[node] = True
    return parents
