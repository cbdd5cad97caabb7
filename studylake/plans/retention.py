"""Survival analysis of subject retention in a trial."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, desc, product, when

from studylake.datasets import ARRIVAL_ORDER_COLUMNS, SUBJECT_EXITS
from studylake.functions.dates import date_literal, nullify_implausible_date
from studylake.operators.duplicates import dedupe_keep_first
from studylake.operators.joins import lookup
from studylake.plans.silver import clean_records
from studylake.settings import DEFAULTS, Settings


def build_survival_observations(
    subjects: DataFrame, exits: DataFrame, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last observed `day_no` and a `dropped_out` flag per validated subject with a plausible consent date.

    Uses the latest exit form with a final status and a date from consent through `as_of`. Without one,
    subjects known to have left are censored at their consent date, and all others at `as_of`.
    """
    final_statuses = SUBJECT_EXITS.known_statuses
    cohort = subjects.filter(
        col("subject_id").isNotNull()
        & nullify_implausible_date(col("consent_date"), as_of).isNotNull()
    )
    exit_forms = clean_records(
        SUBJECT_EXITS.declared(exits), SUBJECT_EXITS, settings
    ).filter(col("exit_status").isin(*final_statuses))
    exits_with_consent = lookup(
        exit_forms, cohort.select("subject_id", "consent_date"), "subject_id", "inner"
    )
    valid_exits = exits_with_consent.filter(
        col("exit_date").between(col("consent_date"), date_literal(as_of))
    )
    latest_exits = dedupe_keep_first(
        valid_exits,
        ["subject_id"],
        [desc(name) for name in ("ingested_at_utc", *ARRIVAL_ORDER_COLUMNS)],
    )

    censor_date = when(
        col("subject_status").isin(*final_statuses), col("consent_date")
    ).otherwise(date_literal(as_of))
    return lookup(
        cohort, latest_exits.select(*SUBJECT_EXITS.columns), "subject_id"
    ).select(
        "study_id",
        "subject_id",
        datediff(coalesce("exit_date", censor_date), "consent_date").alias("day_no"),
        (col("exit_status") != "completed").eqNullSafe(True).alias("dropped_out"),
    )


def retention_curve(observations: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate per study at each `day_no` from `build_survival_observations`.

    The windows operate on days rather than subjects, so partition size is bounded by the study's duration.
    """
    daily_counts = observations.groupBy("study_id", "day_no").agg(
        count_if("dropped_out").alias("dropouts"),
        count_if(~col("dropped_out")).alias("censored"),
    )
    study_window = Window.partitionBy("study_id")
    at_risk = F.sum(col("dropouts") + col("censored")).over(
        study_window.orderBy(desc("day_no"))
    )
    retention = product(1 - col("dropouts") / col("at_risk")).over(
        study_window.orderBy("day_no")
    )
    risk_table = daily_counts.select(
        "study_id", "day_no", at_risk.alias("at_risk"), "dropouts", "censored"
    )
    return risk_table.withColumn("retention", retention)
