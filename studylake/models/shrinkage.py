"""Empirical-Bayes shrinkage of overdue rates, which are noisy for sites with few visits.

Each site's overdue count is modelled as a beta-binomial draw with parameters shared by all sites.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, lit, posexplode

from studylake.functions.aggregates import count_rows
from studylake.functions.rates import percent
from studylake.plans.gold import join_site_rollups, aggregate_visits_by_site
from studylake.sources.scratch import checkpoint_table

# Number of terms summed directly. The tail uses Stirling's series, accurate to 1e-13 from this point.
_EXACT_TERMS = 128

# Grid of log prior strengths, log(a + b), used to bracket local maxima of the likelihood.
_LOG_STRENGTHS = np.arange(-24.0, 22.0, 0.5)


class Histogram(NamedTuple):
    """The number of `sites` with each distinct value in `counts`."""

    counts: np.ndarray
    sites: np.ndarray

    @property
    def total(self) -> float:
        """The sum of the counts over all sites."""
        return float(self.sites @ self.counts)

    def log_growth(self, x: float) -> float:
        """Sum log(1 + i / x) over all sites, for i in range(count) at each site."""
        head, start, tail_terms = self._split(np.log1p(np.arange(_EXACT_TERMS) / x), x)
        end = start + tail_terms
        tail = (
            (end - 0.5) * np.log1p(tail_terms / start)
            - tail_terms
            + tail_terms * np.log1p(_EXACT_TERMS / x)
        )
        return float(
            self.sites
            @ (head + tail + (1 / end - 1 / start) / 12 - (end**-3 - start**-3) / 360)
        )

    def harmonic(self, x: float) -> float:
        """Sum 1 / (x + i) over all sites, for i in range(count) at each site."""
        head, start, tail_terms = self._split(1 / (x + np.arange(_EXACT_TERMS)), x)
        end = start + tail_terms
        tail = np.log1p(tail_terms / start) - (1 / end - 1 / start) / 2
        return float(
            self.sites
            @ (head + tail - (end**-2 - start**-2) / 12 + (end**-4 - start**-4) / 120)
        )

    def _split(
        self, terms: np.ndarray, x: float
    ) -> tuple[np.ndarray, float, np.ndarray]:
        head_terms = np.minimum(self.counts, _EXACT_TERMS)
        return (
            np.append(0.0, terms.cumsum())[head_terms],
            x + _EXACT_TERMS,
            self.counts - head_terms,
        )


def _find_root(func: Callable[[float], float], low: float, high: float) -> float:
    """Find a root of `func` by bisection. It must be positive at `low` and negative at `high`."""
    for _ in range(52):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) > 0 else (low, mid)
    return (low + high) / 2


def fit_beta_binomial(
    successes: Histogram, failures: Histogram, trials: Histogram
) -> tuple[float, float] | None:
    """Return the maximum-likelihood parameters (a, b). At least one site must have both successes and failures.

    Return None if the counts show no overdispersion, so that no finite pair fits better than the
    pooled rate. For a fixed strength a + b the likelihood is unimodal in the mean, which reduces
    the problem to a one-dimensional search.
    """

    def fit_at_strength(log_strength: float) -> tuple[float, float]:
        strength = float(np.exp(log_strength))
        mean = _find_root(
            lambda m: successes.harmonic(m * strength)
            - failures.harmonic((1 - m) * strength),
            0,
            1,
        )
        return mean * strength, (1 - mean) * strength

    def profile_gradient(log_strength: float) -> float:
        a, b = fit_at_strength(log_strength)
        return (
            a * successes.harmonic(a)
            + b * failures.harmonic(b)
            - (a + b) * trials.harmonic(a + b)
        )

    def log_likelihood_ratio(params: tuple[float, float]) -> float:
        (a, b), pooled_rate = params, successes.total / trials.total
        binomial_term = successes.total * np.log(
            a / (a + b) / pooled_rate
        ) + failures.total * np.log(b / (a + b) / (1 - pooled_rate))
        return (
            binomial_term
            + successes.log_growth(a)
            + failures.log_growth(b)
            - trials.log_growth(a + b)
        )

    is_increasing = np.array(
        [profile_gradient(log_strength) > 0 for log_strength in _LOG_STRENGTHS]
    )
    bracket_starts = np.flatnonzero(is_increasing[:-1] & ~is_increasing[1:])
    maxima = [
        fit_at_strength(_find_root(profile_gradient, *_LOG_STRENGTHS[i : i + 2]))
        for i in bracket_starts
    ]
    return max(
        (params for params in maxima if log_likelihood_ratio(params) > 1e-9),
        key=log_likelihood_ratio,
        default=None,
    )


def shrink_overdue_rates(sites: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each site that has visits, with the fitted `prior_rate_pct` and its rate shrunk towards that prior.

    The likelihood depends only on three histograms of counts. With N visits in total there are at
    most sqrt(2 N) + 1 distinct counts, so the histograms stay small even for a trillion visits.
    """
    counts = join_site_rollups(sites, aggregate_visits_by_site(visits)).select(
        "site_id", "total_visits", "overdue_visits"
    )
    total = col("total_visits")
    overdue = col("overdue_visits")
    counts = checkpoint_table(counts.where(total > 0))

    has_both_outcomes = overdue.between(1, total - 1).alias("mixed")
    exploded = counts.select(
        posexplode(array(overdue, total - overdue, total)), has_both_outcomes
    )
    bins = (
        exploded.groupBy("pos", "col")
        .agg(count_rows("sites"), bool_or("mixed").alias("mixed"))
        .toPandas()
    )
    successes, failures, trials = (
        Histogram(
            *bins.loc[bins["pos"] == pos, ["col", "sites"]]
            .sort_values("col")
            .to_numpy("int64")
            .T
        )
        for pos in range(3)
    )
    params = (
        fit_beta_binomial(successes, failures, trials) if bins["mixed"].any() else None
    )

    if params:
        a, b = params
        prior_rate = lit(100 * a / (a + b))
        shrunk_rate = percent(overdue + a, total + (a + b))
    else:
        prior_rate = shrunk_rate = percent(lit(successes.total), lit(trials.total))
    return counts.withColumns(
        {"prior_rate_pct": prior_rate, "shrunk_rate_pct": shrunk_rate}
    )
