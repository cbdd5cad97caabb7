"""Predict missed visits and withdrawals so that sites can follow up early.

Both models are logistic regressions trained on rows before a cut-off date, and score the rows from
that date on. Site and subject IDs have too high a cardinality for one-hot encoding, so they use
leave-one-out target encoding.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    signum,
    when,
    zeroifnull,
)

from studylake.functions.dates import date_literal
from studylake.operators.joins import lookup
from studylake.plans.enrolment import filter_consented_subjects
from studylake.plans.gold import is_completed, is_noncompliant, visit_delay
from studylake.plans.visits import VISIT_PLAN
from studylake.sources.scratch import checkpoint_table

# Target-encoding smoothing: the weight of the global mean, in rows, for each site or subject.
_SITE_PRIOR_VISITS = 30
_SUBJECT_PRIOR_VISITS = 6
_SITE_PRIOR_SUBJECTS = 40

_MIN_PROBABILITY = 1e-6


def predict_noncompliance(
    visits: DataFrame, subjects: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the `probability` that each visit scheduled on or after `cutoff` is missed or overdue.

    Features are the visit name, the subject's age band and sex, and target encodings of the subject
    and the site. `noncompliant` holds the actual outcome, for model evaluation.
    """
    resolved_visits = visits.filter(
        col("scheduled_date").isNotNull() & (is_completed() | is_noncompliant())
    )
    output_cols = ["visit_id", "subject_id", "site_id", "noncompliant"]
    labelled = lookup(
        resolved_visits, subjects.select("subject_id", "age_band", "sex"), "subject_id"
    ).withColumns(
        {
            "noncompliant": is_noncompliant(),
            "label": _label(is_noncompliant(), "scheduled_date", cutoff),
        }
    )
    feature_cols = ["visit_name", "age_band", "sex"]
    smoothing_by_key = {
        "subject_id": _SUBJECT_PRIOR_VISITS,
        "site_id": _SITE_PRIOR_VISITS,
    }
    scored = _fit_and_score(
        labelled.select(*output_cols, *feature_cols, "label"),
        feature_cols,
        smoothing_by_key,
    )
    return scored.select(*output_cols, "probability")


def predict_withdrawal(
    subjects: DataFrame, visits: DataFrame, cutoff: date, max_delay_days: int = 14
) -> DataFrame:
    """Predict the withdrawal `probability` of subjects who consented on or after `cutoff` and passed screening.

    Features are age band, sex, the outcomes of the first two planned visits, and a target encoding
    of the site. Later visits are excluded because their absence would leak the label.
    Visit delays are clipped to +/- `max_delay_days` so that a mistyped year cannot dominate.
    """
    early_visit_names = VISIT_PLAN[:2]
    delay = when(is_completed(), visit_delay())
    clipped_delay = signum(delay) * least(F.abs(delay), lit(max_delay_days))
    visit_features = (
        visits.filter(col("visit_name").isin(*early_visit_names))
        .groupBy("subject_id")
        .agg(
            *(
                bool_or(is_noncompliant() & (col("visit_name") == name))
                .cast("double")
                .alias(f"failed_step_{step}")
                for step, name in enumerate(early_visit_names)
            ),
            avg(clipped_delay).alias("mean_delay"),
        )
    )
    status = col("subject_status")
    eligible_subjects = filter_consented_subjects(subjects).filter(
        status.isin("active", "completed", "withdrawn")
    )
    withdrew = status == "withdrawn"
    features = eligible_subjects.join(visit_features, "subject_id", "left").fillna(
        0.0, subset=visit_features.columns[1:]
    )
    labelled = features.withColumns(
        {"withdrew": withdrew, "label": _label(withdrew, "consent_date", cutoff)}
    )

    output_cols = ["subject_id", "site_id", "withdrew"]
    feature_cols = ["age_band", "sex", *visit_features.columns[1:]]
    smoothing_by_key = {"site_id": _SITE_PRIOR_SUBJECTS}
    scored = _fit_and_score(
        labelled.select(*output_cols, *feature_cols, "label"),
        feature_cols,
        smoothing_by_key,
    )
    return scored.select(*output_cols, "probability")


def _label(outcome: Column, date_col: str, cutoff: date) -> Column:
    """Return the outcome for training rows and null for rows to score, which prevents label leakage."""
    return when(col(date_col) < date_literal(cutoff), outcome.cast("double"))


def _fit_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    smoothing_by_key: Mapping[str, int],
) -> DataFrame:
    """Train on the rows with a `label`, and return the unlabelled rows with a `probability`."""
    examples = checkpoint_table(examples)
    label = col("label")
    train_count, positive_count = examples.agg(
        count(label), count_if(label == 1)
    ).first()
    base_rate = (positive_count + 1) / (train_count + 2)
    if positive_count in (0, train_count):
        return examples.filter(label.isNull()).withColumn("probability", lit(base_rate))

    encoded = examples
    for key, smoothing in smoothing_by_key.items():
        group_stats = examples.groupBy(key).agg(
            count(label).alias("rows"), F.sum(label - base_rate).alias("excess")
        )
        leave_one_out_count = col("rows") - label.isNotNull().cast("int")
        encoding = (col("excess") - zeroifnull(label - base_rate)) / (
            leave_one_out_count + smoothing
        )
        encoded = (
            lookup(encoded, group_stats, key)
            .withColumn(f"{key}_record", zeroifnull(encoding))
            .drop("rows", "excess")
        )

    input_cols = [*feature_cols, *(f"{key}_record" for key in smoothing_by_key)]
    hashed = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=1 << 12
    ).transform(checkpoint_table(encoded))
    model = LogisticRegression(regParam=10 / train_count, maxIter=30, tol=1e-5).fit(
        hashed.filter(label.isNotNull())
    )
    probability = vector_to_array(col("probability"))[1]
    clipped_probability = greatest(
        least(probability, lit(1 - _MIN_PROBABILITY)), lit(_MIN_PROBABILITY)
    )
    return model.transform(hashed.filter(label.isNull())).withColumn(
        "probability", clipped_probability
    )
