"""Forecast each study's enrolment from the life cycle of its sites.

A site recruits steadily for some months and then stops, so extrapolating recent enrolment
overestimates for old sites and underestimates for new ones. The model backtests earlier cut-offs to
learn a correction ratio for each life-cycle stage; a study's forecast is the sum over its sites.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from studylake.functions.dates import date_literal
from studylake.functions.parsing import try_cast_int
from studylake.operators.joins import lookup
from studylake.plans.enrolment import filter_consented_subjects
from studylake.plans.gold import SITE_KEY
from studylake.sources.scratch import checkpoint_table

# Upper bounds of the bands that define a site's stage: days open, consents expected at its average
# rate since its last consent, and the fraction of its target enrolled.
_AGE_BANDS = (0, 45, 90, 135, 180, 240, 330, 450)
_INACTIVITY_BANDS = (1.5, 3)
_FILL_BANDS = (0.3, 0.5, 0.7, 0.9)

# A site with no enrolment history is assumed to reach its target in this many days.
_DAYS_TO_TARGET = 365

# Prior weight, in expected consents, that shrinks a stage's ratio towards that of its parent group.
_PRIOR_CONSENTS = 20.0

_STAGE_COLUMNS = ("age_band", "quiet_band", "fill_band")


def forecast_enrolment(
    studies: DataFrame,
    sites: DataFrame,
    subjects: DataFrame,
    cutoff: date,
    horizon_days: int = 90,
    num_backtests: int = 12,
    max_target_ratio: float = 4.0,
) -> DataFrame:
    """Compute `forecast_subjects` over the `horizon_days` from `cutoff`, per study with an earlier consent.

    The model is fitted on `num_backtests` monthly cut-offs whose outcome was known by `cutoff`. Later
    consents only populate `actual_subjects`, for evaluation. A new site's rate is estimated from its
    target, which may be mistyped and so is capped at `max_target_ratio` times the median target.
    """
    day_offset = datediff("consent_date", date_literal(cutoff))
    daily = (
        filter_consented_subjects(subjects)
        .groupBy(*SITE_KEY, day_offset.alias("day"))
        .agg(count("*").alias("consents"))
    )
    daily = checkpoint_table(
        lookup(daily, studies.select("study_id"), "study_id", "left_semi")
    )
    observed = daily.groupBy("study_id").agg(
        _sum_consents(None, 0).alias("enrolled_before"),
        _sum_consents(-horizon_days, 0).alias("recent_subjects"),
        _sum_consents(0, horizon_days).alias("actual_subjects"),
    )

    origins = [0, *(-horizon_days - 30 * i for i in range(num_backtests))]
    stages = checkpoint_table(
        _compute_site_stages(
            daily.filter(col("day") < 0),
            sites,
            cutoff,
            origins,
            horizon_days,
            max_target_ratio,
        )
    )
    current_stages = lookup(
        stages.filter(col("origin") == 0),
        broadcast(_fit_stage_ratios(stages)),
        _STAGE_COLUMNS,
    )
    forecast = current_stages.groupBy("study_id").agg(
        F.sum(col("carried") * col("ratio")).alias("forecast_subjects")
    )
    started_studies = observed.filter(col("enrolled_before") > 0)
    return started_studies.join(forecast, "study_id", "left").fillna(
        0.0, subset=["forecast_subjects"]
    )


def _sum_consents(start: int | None, end: int) -> Column:
    day = col("day")
    in_range = day < end if start is None else day.between(start, end - 1)
    return zeroifnull(F.sum(when(in_range, col("consents"))))


def _band_index(value: Column, bounds: Sequence[float]) -> Column:
    return zeroifnull(sum((value > bound).cast("int") for bound in bounds))


def _compute_site_stages(
    history: DataFrame,
    sites: DataFrame,
    cutoff: date,
    origins: Sequence[int],
    horizon_days: int,
    max_target_ratio: float,
) -> DataFrame:
    """Compute the stage, naive forecast (`carried`) and actual consents (`followed`) per site and forecast origin."""
    origin = col("origin")
    history_by_origin = history.withColumn(
        "origin", explode(lit(list(origins)))
    ).withColumn("day", col("day") - origin)
    past_day = when(col("day") < 0, col("day"))
    consent_stats = history_by_origin.groupBy(*SITE_KEY, "origin").agg(
        _sum_consents(None, 0).alias("enrolled"),
        _sum_consents(-horizon_days, 0).alias("recent"),
        _sum_consents(0, horizon_days).alias("followed"),
        (-F.min(past_day)).alias("since_first"),
        (-F.max(past_day)).alias("since_last"),
    )
    target = try_cast_int(col("target_enrolment"))
    site_plans = sites.filter(col("study_id").isNotNull()).select(
        *SITE_KEY,
        when(target > 0, target).alias("target"),
        datediff("activation_date", date_literal(cutoff)).alias("opened"),
    )
    median_target = site_plans.agg(percentile_approx("target", 0.5)).scalar()
    joined = consent_stats.join(
        site_plans.withColumn("origin", explode(lit(list(origins)))),
        [*SITE_KEY, "origin"],
        "full",
    )

    age = greatest(origin - col("opened"), "since_first")
    unobserved_days = horizon_days - least(greatest(age, lit(0)), lit(horizon_days))
    capped_target = zeroifnull(
        least(coalesce("target", median_target), max_target_ratio * median_target)
    )
    daily_rate = (
        col("recent") + capped_target * (unobserved_days / _DAYS_TO_TARGET)
    ) / horizon_days
    return joined.filter(age > -horizon_days).select(
        "study_id",
        "origin",
        _band_index(age, _AGE_BANDS).alias("age_band"),
        _band_index(
            col("since_last") * try_divide("enrolled", age), _INACTIVITY_BANDS
        ).alias("quiet_band"),
        _band_index(col("enrolled") / col("target"), _FILL_BANDS).alias("fill_band"),
        (daily_rate * (horizon_days + least(age, lit(0)))).alias("carried"),
        zeroifnull(col("followed")).alias("followed"),
    )


def _fit_stage_ratios(stages: DataFrame) -> DataFrame:
    """Estimate the smoothed `ratio` of actual consents to the naive forecast for each stage.

    The bands are fixed, so there are about a hundred stages regardless of data size.
    """
    is_backtest = col("origin") < 0
    stage_totals = stages.groupBy(*_STAGE_COLUMNS).agg(
        *(
            zeroifnull(F.sum(when(is_backtest, col(name)))).alias(name)
            for name in ("carried", "followed")
        )
    )
    ratio = lit(1.0)
    for depth in range(1, len(_STAGE_COLUMNS) + 1):
        level_window = Window.partitionBy(*_STAGE_COLUMNS[:depth])
        actual = F.sum("followed").over(level_window)
        naive_forecast = F.sum("carried").over(level_window)
        ratio = (actual + _PRIOR_CONSENTS * ratio) / (naive_forecast + _PRIOR_CONSENTS)
    return stage_totals.select(*_STAGE_COLUMNS, ratio.alias("ratio"))
