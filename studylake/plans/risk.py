"""Site risk score analysis: weight scenarios, monthly trends, and geographic rollups."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, percentile, struct, when

from studylake.datasets import Tables
from studylake.functions.aggregates import count_rows, sums
from studylake.functions.dates import month_index, month_start, previous_month_value
from studylake.operators.joins import lookup
from studylake.operators.ordered import with_row_number
from studylake.operators.reshape import subtotals, union_batches
from studylake.plans import gold
from studylake.settings import DEFAULTS, RiskWeights

# The first scenario is the baseline. Each alternative emphasises one risk factor.
SCENARIOS = {
    "default": DEFAULTS.risk_weights,
    "follow_up": RiskWeights(0.8, 0.1, 0.1),
    "recruitment": RiskWeights(0.2, 0.6, 0.2),
    "protocol": RiskWeights(0.2, 0.2, 0.6),
}


def score_weight_scenarios(
    activity: DataFrame, scenarios: Mapping[str, RiskWeights] = SCENARIOS
) -> DataFrame:
    """Return each site's score and rank per scenario, with its rank change from the baseline (first) scenario."""
    scores = [
        struct(
            lit(name).alias("scenario"),
            *gold.SITE_KEY,
            gold.compute_risk_score(weights).alias("risk_score")
        )
        for name, weights in scenarios.items()
    ]
    scored = activity.select(inline(array(*scores)))
    ranked = with_row_number(
        scored, "risk_position", gold.risk_sort_order("risk_score"), ["scenario"]
    )
    rank_if_baseline = when(
        col("scenario") == next(iter(scenarios)), col("risk_position")
    )
    baseline_rank = F.max(rank_if_baseline).over(Window.partitionBy("site_id"))
    return ranked.withColumn("places_risen", baseline_rank - col("risk_position"))


def site_activity_by_period(
    silver: Tables, period_fn: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate the risk score's input counts by site and `period`, which `period_fn` derives from a date.

    Subjects use the consent date, visits the scheduled date and deviations the reported date.
    Records with a null date are excluded.
    """

    def period_column(date_col: str) -> Column:
        return period_fn(col(date_col)).alias("period")

    rollups = union_batches(
        [
            gold.aggregate_subjects_by_site(
                silver["subjects"], period_column("consent_date")
            ),
            gold.aggregate_visits_by_site(
                silver["visits"], period_column("scheduled_date")
            ),
            gold.aggregate_deviations_by_site(
                silver["protocol_deviations"], period_column("reported_date")
            ),
        ]
    )
    dated = rollups.filter(col("period").isNotNull())
    known_site_activity = lookup(
        dated, silver["sites"].select(*gold.SITE_KEY), gold.SITE_KEY, "left_semi"
    )
    return known_site_activity.groupBy("site_id", "period").agg(
        *sums(*gold.RISK_COUNTS, "missed_visits")
    )


def monthly_risk_trend(
    silver: Tables, months: int = 3, weights: RiskWeights = DEFAULTS.risk_weights
) -> DataFrame:
    """Compute a rolling risk score per site and active month over `months` months, including the current one.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    monthly = site_activity_by_period(silver, month_start).withColumnRenamed(
        "period", "month_start"
    )
    month_window = Window.partitionBy("site_id").orderBy(
        month_index(col("month_start"))
    )
    trailing_window = month_window.rangeBetween(1 - months, 0)
    return (
        monthly.select(
            "site_id",
            "month_start",
            *(
                F.sum(name).over(trailing_window).alias(name)
                for name in gold.RISK_COUNTS
            )
        )
        .withColumn("rolling_risk_score", gold.compute_risk_score(weights))
        .withColumn(
            "previous_score",
            previous_month_value("rolling_risk_score", "month_start", month_window),
        )
    )


def regional_rollup(
    activity: DataFrame, weights: RiskWeights = DEFAULTS.risk_weights
) -> DataFrame:
    """Compute the risk score of the pooled counts and the median site score by country, by region and overall.

    Scores have one decimal place, so the exact median can be computed from a histogram instead of per-site rows.
    """
    histogram = activity.groupBy(
        "region", "country", gold.compute_risk_score(weights).alias("score")
    ).agg(count_rows("sites"), *sums(*gold.RISK_COUNTS))
    aggregations = [
        F.sum("sites").alias("site_count"),
        *sums(*gold.RISK_COUNTS),
        percentile("score", 0.5, col("sites")).alias("median_site_score"),
    ]
    rollup = subtotals(
        histogram,
        {"country": ["region", "country"], "region": ["region"], "all": []},
        "grain",
        aggregations,
    )
    score = gold.compute_risk_score(weights).alias("pooled_risk_score")
    return rollup.select(*rollup.columns[:-1], score, "median_site_score")
