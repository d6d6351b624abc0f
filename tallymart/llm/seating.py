"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given the weight of opening a new table, ``c`` customers occupy ``t`` tables with probability
proportional to ``S(c, t) * new_table_weight ** t``, where the generalised Stirling number ``S``
sums over all such seating arrangements. Predictions depend only on ``t``, so all customers of a
dish are resampled in a single draw, regardless of their number.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from tallymart.llm.arrays import batch_slices, run_offsets

EXACT_UP_TO = 128

_NEWTON_STEPS = 16
_ODDS_AT_ONCE = 1 << 18


def draw_tables(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, using an approximation above ``EXACT_UP_TO`` customers."""
    tables = np.minimum(customers, 1).astype(np.int64)
    exact_indices = np.flatnonzero((customers > 1) & (customers <= EXACT_UP_TO))
    exact_indices = exact_indices[np.argsort(customers[exact_indices], kind="stable")]
    offsets = run_offsets(customers[exact_indices])
    for group in map(exact_indices.__getitem__, map(slice, offsets[:-1], offsets[1:])):
        count = int(customers[group[0]])
        log_stirling_row = log_stirling(discount)[count, 1 : count + 1]
        for batch in batch_slices(np.full(len(group), count), _ODDS_AT_ONCE):
            log_weights = log_stirling_row + np.log(
                new_table_weight[group[batch], None]
            ) * np.arange(count)
            tables[group[batch]] = 1 + (
                log_weights + rng.gumbel(size=log_weights.shape)
            ).argmax(axis=1)
    approx_indices = np.flatnonzero(customers > EXACT_UP_TO)
    tables[approx_indices] += _further_tables(
        customers[approx_indices] - 1.0, new_table_weight[approx_indices], discount, rng
    )
    return tables


@cache
def log_stirling(discount: float, size: int = EXACT_UP_TO) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)`` for up to ``size`` customers."""
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, size):
        t = np.arange(1, c + 1)
        log_s[c + 1, t] = log_s[c, t] + np.log(c - discount * t)
        log_s[c + 1, 1:] = np.logaddexp(log_s[c + 1, 1:], log_s[c, :-1])
    return log_s


def _further_tables(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample from a binomial or beta-binomial matched to the saddle-point mean and variance.

    The saddle point ``x`` solves ``new_table_weight * x * (1 - x) ** (discount - 1) == customers``.
    """
    target = np.log(customers / new_table_weight)
    logit = target
    for _ in range(_NEWTON_STEPS):
        log_x = -np.logaddexp(0, -logit)
        log1m_x = -np.logaddexp(0, logit)
        residual = log_x - (1 - discount) * log1m_x - target
        logit = logit - residual / (1 - discount * np.exp(log_x))
    mean = np.minimum(
        -new_table_weight * np.expm1(discount * log1m_x) / discount, customers
    )
    mean_minus_var = customers * np.exp(log1m_x) / (1 - discount * np.exp(log_x))
    trials = np.clip(
        np.ceil(mean**2 / np.maximum(mean_minus_var, 1e-30)), np.ceil(mean), customers
    )
    prob = mean / trials
    binomial_var = mean * (1 - prob)
    overdispersed = np.flatnonzero(
        (binomial_var > 0) & (mean - mean_minus_var > 1.001 * binomial_var)
    )
    correlation = (
        (mean - mean_minus_var)[overdispersed] / binomial_var[overdispersed] - 1
    ) / np.maximum(trials[overdispersed] - 1, 1)
    concentration = 1 / np.minimum(correlation, 0.5) - 1
    prob[overdispersed] = rng.beta(
        prob[overdispersed] * concentration, (1 - prob[overdispersed]) * concentration
    )
    return rng.binomial(trials.astype(np.int64), prob)
