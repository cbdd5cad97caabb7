"""Fit the risk weights to subsequent site outcomes."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, when, zeroifnull

from studylake.datasets import Tables
from studylake.functions.aggregates import count_rows
from studylake.functions.dates import date_literal
from studylake.functions.rates import percent, weighted_sum
from studylake.plans.gold import RISK_COUNTS, risk_rates
from studylake.plans.risk import site_activity_by_period
from studylake.settings import DEFAULTS, RiskWeights
from studylake.sources.scratch import checkpoint_table


def least_squares_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Return the non-negative weights w that sum to 1 and minimise w' G w, for a small Gram matrix G.

    The constrained minimum is an unconstrained minimum on some face of the simplex, so every face is tried.
    """
    num_weights = len(gram)
    gram = gram / (np.abs(gram).max() or 1.0)
    candidates = []
    for face in (
        list(indices)
        for size in range(1, num_weights + 1)
        for indices in combinations(range(num_weights), size)
    ):
        ones = np.ones((len(face), 1))
        kkt_matrix = np.block([[gram[np.ix_(face, face)], ones], [ones.T, 0]])
        weights = np.zeros(num_weights)
        weights[face] = np.linalg.lstsq(kkt_matrix, np.eye(len(kkt_matrix))[-1])[0][
            :-1
        ].clip(min=0)
        candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ gram @ weights)


def fit_risk_weights(
    silver: Tables,
    split_date: date,
    min_visits: int = 5,
    current: RiskWeights = DEFAULTS.risk_weights,
) -> DataFrame:
    """Fit weights so that a site's rates before `split_date` best predict its later rate of missed or
    overdue visits. Return one row with the fitted weights, their RMSE and the RMSE of the `current` weights.

    Sites need at least `min_visits` on each side of the split, and are weighted equally.
    """
    is_before_split = col("period")
    per_site = (
        site_activity_by_period(silver, lambda day: day < date_literal(split_date))
        .groupBy("site_id")
        .agg(
            *(
                F.sum(when(is_before_split, col(name))).alias(name)
                for name in RISK_COUNTS
            ),
            F.sum(when(~is_before_split, col("total_visits"))).alias("later_visits"),
            F.sum(
                when(~is_before_split, col("missed_visits") + col("overdue_visits"))
            ).alias("later_failures"),
        )
    )
    sites = checkpoint_table(
        per_site.filter(
            (col("total_visits") >= min_visits) & (col("later_visits") >= min_visits)
        )
    )
    rates = list(risk_rates().values())
    target = percent("later_failures", "later_visits")

    # The weights sum to 1, so the error of the weighted sum equals the weighted sum of the per-rate errors.
    errors = [zeroifnull(rate) - target for rate in rates]
    moment_exprs = [avg(left * right) for left in errors for right in errors]
    site_count, *moments = sites.agg(count_rows("sites"), *moment_exprs).first()
    fitted = (
        least_squares_on_simplex(np.reshape(moments, (len(rates), -1))).tolist()
        if site_count
        else current
    )

    def compute_rmse(weights: Sequence[float]) -> Column:
        return sqrt(avg((weighted_sum(rates, weights) - target) ** 2))

    return sites.agg(
        count_rows("site_count"),
        *(
            lit(weight if site_count else None).cast("double").alias(f"{name}_weight")
            for name, weight in zip(RiskWeights._fields, fitted)
        ),
        compute_rmse(fitted).alias("fitted_rmse"),
        compute_rmse(current).alias("default_rmse"),
    )
