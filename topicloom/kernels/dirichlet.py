"""Maximum-likelihood Dirichlet-multinomial priors from count histograms (Minka, 2000; Wallach, 2008)."""

from __future__ import annotations

import math

import numpy as np

MAX_STEPS = 200
TOLERANCE = 1e-12
# Log-priors are clipped to these bounds because the likelihood may have no finite maximum.
LOG_BOUNDS = (-25.0, 15.0)
_RECURRENCE_SHIFT = 20

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``lgamma`` by shifting to a large argument and applying the asymptotic series."""
    y = x + _RECURRENCE_SHIFT
    series = (
        np.log(y)
        - 1 / (2 * y)
        - 1 / (12 * y**2)
        + 1 / (120 * y**4)
        - 1 / (252 * y**6)
        + 1 / (240 * y**8)
    )
    return series - sum(1 / (x + step) for step in range(_RECURRENCE_SHIFT))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``digamma``."""
    y = x + _RECURRENCE_SHIFT
    series = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)
    return series + sum(1 / (x + step) ** 2 for step in range(_RECURRENCE_SHIFT))


def fit_priors(
    topic_ids: np.ndarray, token_counts: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Estimate maximum-likelihood priors from a histogram using Newton's method in log space.

    ``doc_counts[i]`` documents have ``token_counts[i]`` tokens in topic ``topic_ids[i]``. Topic IDs are
    zero-based, and the highest ID is reserved for total document lengths. Zero counts may be omitted.
    """
    n_topics = topic_ids.max()
    signed_weights = (
        np.where(topic_ids == n_topics, -doc_counts, doc_counts)
        / doc_counts[topic_ids == n_topics].sum()
    )

    def sum_by_topic(func, priors: np.ndarray) -> np.ndarray:
        row_priors = np.append(priors, priors.sum())[topic_ids]
        return np.bincount(
            topic_ids,
            signed_weights * (func(token_counts + row_priors) - func(row_priors)),
        )

    def log_likelihood(log_priors: np.ndarray) -> float:
        return sum_by_topic(_log_gamma, np.exp(log_priors)).sum()

    log_priors = np.full(n_topics, math.log(1 / n_topics))
    for _ in range(MAX_STEPS):
        priors = np.exp(log_priors)
        first_deriv = sum_by_topic(digamma, priors)
        second_deriv = sum_by_topic(trigamma, priors)
        gradient = priors * (first_deriv[:-1] + first_deriv[-1])
        hessian = np.diag(priors**2 * second_deriv[:-1] + gradient) + second_deriv[
            -1
        ] * np.outer(priors, priors)
        # Treat all eigenvalues as negative so the step is an ascent direction even where the objective is not concave.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), TOLERANCE)
        )
        step /= max(1.0, np.abs(step).max())
        while np.abs(step).max() > 1e-3 and log_likelihood(
            log_priors + step
        ) < log_likelihood(log_priors):
            step /= 2
        log_priors = np.clip(log_priors + step, *LOG_BOUNDS)
        if np.abs(step).max() < TOLERANCE:
            break
    return np.exp(log_priors)
