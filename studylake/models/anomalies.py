"""Central statistical monitoring: detect sites whose data are outliers relative to other sites.

Rates are assessed as on a funnel plot. Small sites can deviate widely by chance and some variation
between sites is normal, so z-scores use the site's sampling variance plus the between-site variance.
Centre and spread are estimated from quartiles, which are robust to the outliers themselves.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    nullifzero,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from studylake.datasets import Tables
from studylake.functions.aggregates import count_rows, sums
from studylake.operators.joins import lookup
from studylake.operators.reshape import union_batches
from studylake.plans.gold import is_completed, is_noncompliant, visit_delay
from studylake.plans.sites import is_outstanding
from studylake.settings import DEFAULTS
from studylake.sources.scratch import checkpoint_table

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


class Indicator(NamedTuple):
    """A rate with numerator `events` and denominator `chances`. `flattering` is the sign of a favourable z-score."""

    events: str
    chances: str
    flattering: int
    is_share: bool = True


INDICATORS = {
    "visits_failed": Indicator("failed_visits", "visits", -1),
    "visits_late": Indicator("late_visits", "timed_visits", -1),
    "visits_on_the_day": Indicator("exact_visits", "timed_visits", 1),
    "labs_outstanding": Indicator("outstanding_labs", "labs", -1),
    "deviations_reported": Indicator("deviations", "visits", -1, is_share=False),
}


def site_indicator_counts(
    silver: Tables, on_time_days: int = DEFAULTS.on_time_days
) -> DataFrame:
    """Aggregate the counts used by `INDICATORS` per site. Lab results are attributed to their subject's site."""
    delay = when(is_completed(), visit_delay())
    subject_sites_df = silver["subjects"].select("subject_id", "site_id")
    labs_df = lookup(
        silver["lab_results"].select("subject_id", "lab_status"),
        subject_sites_df,
        "subject_id",
    )
    counts_df = union_batches(
        [
            silver["sites"].select("site_id"),
            silver["visits"]
            .groupBy("site_id")
            .agg(
                count_rows("visits"),
                count_if(is_noncompliant()).alias("failed_visits"),
                count(delay).alias("timed_visits"),
                count_if(delay > on_time_days).alias("late_visits"),
                count_if(delay == 0).alias("exact_visits"),
            ),
            labs_df.groupBy("site_id").agg(
                count_rows("labs"), count_if(is_outstanding()).alias("outstanding_labs")
            ),
            silver["protocol_deviations"]
            .groupBy("site_id")
            .agg(count_rows("deviations")),
        ]
    )
    return counts_df.groupBy("site_id").agg(*sums(*counts_df.columns[1:]))


def detect_site_anomalies(counts_df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return one row per site in `site_indicator_counts`, with a z-score per indicator.

    `anomaly_score` is the largest absolute z-score, `findings` lists the indicators beyond `threshold`,
    and `too_good_to_be_true` flags sites where any of those is in the favourable direction, which may
    indicate fabrication or under-reporting. One observation is enough for a score; sites with none get nulls.
    """
    metrics = inline(
        array(
            *(
                _anscombe_transform(name, indicator)
                for name, indicator in INDICATORS.items()
            )
        )
    )
    long_df = checkpoint_table(counts_df).select("site_id", "visits", metrics)

    quartiles = percentile_approx("value", [0.25, 0.5, 0.75])
    observed_variance = ((quartiles[2] - quartiles[0]) / _NORMAL_IQR) ** 2
    between_site_variance = greatest(
        observed_variance - percentile_approx("variance", 0.5), lit(0.0)
    )
    indicator_stats_df = long_df.groupBy("indicator").agg(
        quartiles[1].alias("centre"), between_site_variance.alias("between")
    )
    z_score = (col("value") - col("centre")) / sqrt(col("variance") + col("between"))
    scored_df = long_df.join(broadcast(indicator_stats_df), "indicator").withColumn(
        "z", z_score
    )

    wide_df = scored_df.groupBy("site_id", "visits").agg(
        *(
            F.max(when(col("indicator") == name, col("z"))).alias(f"{name}_z")
            for name in INDICATORS
        )
    )
    z_cols = {name: col(f"{name}_z") for name in INDICATORS}
    findings = [
        when(z_cols[name] > threshold, f"{name} high").when(
            z_cols[name] < -threshold, f"{name} low"
        )
        for name in z_cols
    ]
    max_abs_z = greatest(*map(F.abs, z_cols.values()))
    max_favourable_z = greatest(
        *(z_cols[name] * indicator.flattering for name, indicator in INDICATORS.items())
    )
    return wide_df.withColumns(
        {
            "anomaly_score": max_abs_z,
            "is_anomalous": max_abs_z > threshold,
            "too_good_to_be_true": max_favourable_z > threshold,
            "findings": when(max_abs_z.isNotNull(), concat_ws(", ", *findings)),
        }
    )


def _anscombe_transform(name: str, indicator: Indicator) -> Column:
    """Apply the Anscombe transform to a rate, so its sampling variance depends only on the site's sample size."""
    events = col(indicator.events) + 3 / 8
    sample_size = nullifzero(indicator.chances)
    value = (
        asin(sqrt(events / (sample_size + 3 / 4)))
        if indicator.is_share
        else sqrt(events / sample_size)
    )
    return struct(
        lit(name).alias("indicator"),
        value.alias("value"),
        (1 / (4 * sample_size)).alias("variance"),
    )
