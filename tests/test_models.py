"""Tests for the models using brute-force references, holdout data and degenerate inputs."""

from collections import Counter
from datetime import date
from math import lgamma

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from studylake.models import (
    anomalies,
    attendance,
    forecast,
    peer_groups,
    risk_weights,
    shrinkage,
)
from studylake.plans.silver import Silver
from studylake.queries import risk
from studylake.sources.scratch import checkpoint_table
from studylake.sources.tables import scan_bronze_folder
from tests.support import (
    to_multiset,
    create_bronze_tables,
    run_reference_sql,
    run_reference_sql_as_pandas,
    values,
)


@pytest.fixture(scope="module")
def silver(spark, small_data):
    return {
        name: checkpoint_table(df)
        for name, df in Silver(scan_bronze_folder(spark, small_data)).items()
    }


def roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    return (
        (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def build_histogram(counts) -> shrinkage.Histogram:
    return shrinkage.Histogram(*np.array(sorted(Counter(counts).items())).T)


def log_likelihood(successes, trials, alpha: float, beta: float) -> float:
    def log_beta(x, y):
        return lgamma(x) + lgamma(y) - lgamma(x + y)

    return sum(
        log_beta(k + alpha, n - k + beta) - log_beta(alpha, beta)
        for k, n in zip(successes, trials)
    )


@pytest.mark.parametrize(("a", "b"), [(2, 20), (0.05, 0.1), (300, 900)])
def test_beta_binomial_fit_maximizes_likelihood(a, b):
    rng = np.random.default_rng(5)
    trials = np.append(rng.integers(1, 900, 150), 400_000)
    successes = rng.binomial(trials, rng.beta(a, b, len(trials)))
    fitted_a, fitted_b = shrinkage.fit_beta_binomial(
        build_histogram(successes),
        build_histogram(trials - successes),
        build_histogram(trials),
    )
    fitted_loglik = log_likelihood(successes, trials, fitted_a, fitted_b)
    factors = (0.01, 0.5, 0.9995, 1, 1.0005, 2, 100)
    assert all(
        log_likelihood(successes, trials, fitted_a * x, fitted_b * y) <= fitted_loglik
        for x in factors
        for y in factors
    )


@pytest.mark.parametrize(
    "sites",
    [
        [(0, 5), (0, 9)],
        [(1, 1), (0, 1), (0, 1)],
        [(4, 4), (0, 6)],
        [(2, 10), (2, 10), (2, 10)],
        [(3, 7)],
    ],
    ids=["none overdue", "single visits", "all or nothing", "too alike", "one site"],
)
def test_shrinkage_falls_back_to_pooled_rate_when_prior_cannot_be_fitted(spark, sites):
    visits = [
        ("T", str(site), "overdue" if visit < overdue else "completed")
        for site, (overdue, total) in enumerate(sites)
        for visit in range(total)
    ]
    sites_df = Silver(
        create_bronze_tables(
            spark, sites=[{"site_id": str(site), "study_id": "T"} for site in range(9)]
        )
    )["sites"]
    visits_df = spark.createDataFrame(
        visits, ["study_id", "site_id", "completion_status"]
    )
    shrunk_df = shrinkage.shrink_overdue_rates(sites_df, visits_df)
    pooled_rate = 100 * sum(overdue for overdue, _ in sites) / len(visits)
    assert to_multiset(
        shrunk_df.select("prior_rate_pct", "shrunk_rate_pct")
    ) == to_multiset([(pooled_rate, pooled_rate)] * len(sites))


def test_shrunk_rates_lie_between_observed_rate_and_prior(spark, small_data):
    shrunk_df = risk.site_overdue_rate_shrinkage(spark, small_data)
    reference = run_reference_sql("gold_site_operational_risk", small_data).filter(
        "total_visits > 0"
    )
    assert to_multiset(shrunk_df.select(*shrunk_df.columns[:3])) == to_multiset(
        reference.select(*shrunk_df.columns[:3]).fetchall()
    )
    for _, total, overdue, prior, rate in shrunk_df.collect():
        assert (
            min(prior, 100 * overdue / total) < rate < max(prior, 100 * overdue / total)
        )


@pytest.mark.parametrize("data", ["medium_data", "dirty_data"])
def test_clusters_have_converged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sites = risk.site_risk_clusters(spark, data_dir).toPandas()
    reference = run_reference_sql_as_pandas("gold_site_operational_risk", data_dir)
    assert len(sites) == len(reference.dropna(subset=list(peer_groups.RATE_COLUMNS)))
    rates = sites[list(peer_groups.RATE_COLUMNS)]
    scaled_rates = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = scaled_rates.groupby(sites.cluster_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_rates.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances[sites.index, sites.cluster_no - 1],
        sites.centre_distance,
        rtol=0,
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == sites.cluster_no - 1).mean() >= 0.99


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct):
    points = [
        point for point in range(distinct) for _ in range(41 if point == 0 else 1)
    ]
    rows = [(str(site), 0.1, 0.7, float(point)) for site, point in enumerate(points)]
    report_df = spark.createDataFrame(
        rows,
        "site_id string, "
        + ", ".join(f"{rate} double" for rate in peer_groups.RATE_COLUMNS),
    )
    assignments = set(
        values(peer_groups.cluster_sites(report_df), "deviation_rate_pct", "cluster_no")
    )
    assert len(assignments) == distinct
    assert {cluster for _, cluster in assignments} == set(
        range(1, min(distinct, 4) + 1)
    )


def test_fitted_weights_are_no_worse_than_grid_search(spark, small_data):
    events = run_reference_sql_as_pandas("site_events", small_data).dropna(
        subset=["day"]
    )
    before_cutoff = events.day < "2024-07-01"
    totals = [
        events[mask].groupby("site_id").sum(numeric_only=True)
        for mask in (before_cutoff, ~before_cutoff)
    ]
    before, after = (period.query("total_visits >= 5") for period in totals)
    before, after = before.align(after, join="inner")
    ratios = [
        before.overdue_visits / before.total_visits,
        before.screen_failed_subjects / before.enrolled_subjects,
    ]
    rates = 100 * np.nan_to_num(
        np.column_stack([*ratios, before.protocol_deviations / before.total_visits])
    )
    target = (
        100 * (after.missed_visits + after.overdue_visits) / after.total_visits
    ).to_numpy()

    def rmse(weights):
        return np.sqrt(np.mean((rates @ weights - target) ** 2))

    site_count, *weights, fitted_rmse, default_rmse = risk.risk_weight_fit(
        spark, small_data
    ).first()
    assert site_count == len(target) > 10
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert (fitted_rmse, default_rmse) == pytest.approx(
        (rmse(weights), rmse([0.5, 0.3, 0.2]))
    )
    assert fitted_rmse <= min(
        rmse(np.array([x, y, 200 - x - y]) / 200)
        for x in range(201)
        for y in range(201 - x)
    )


@pytest.mark.parametrize(
    "errors", [[[0, 0, 0]], [[1, 1, 1]], [[1, 1, -1], [2, 2, -2]], [[3, 1, 2]]]
)
def test_weights_are_optimal_for_collinear_rates(errors):
    gram = np.array(errors, float).T @ np.array(errors, float)
    weights = risk_weights.least_squares_on_simplex(gram)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (gram @ weights).min() >= weights @ gram @ weights - 1e-9


def test_weights_are_null_for_empty_input(spark):
    assert to_multiset(
        risk_weights.fit_risk_weights(
            Silver(create_bronze_tables(spark)), date(2024, 7, 1)
        )
    ) == to_multiset([(0, *[None] * 5)])


def test_visit_model_outperforms_base_rate_on_holdout(spark, medium_data):
    visits = run_reference_sql_as_pandas("silver_visits", medium_data).query(
        "completion_status in ('completed', 'missed', 'overdue')"
    )
    base_rate = (
        visits[visits.scheduled_date < "2025-01-01"].completion_status != "completed"
    ).mean()
    scored = risk.visit_noncompliance_model(spark, medium_data).toPandas()
    assert len(scored) == (visits.scheduled_date >= "2025-01-01").sum()
    assert roc_auc(scored.noncompliant, scored.probability) >= 0.60
    assert log_loss(scored.noncompliant, scored.probability) < log_loss(
        scored.noncompliant, base_rate
    )


def test_withdrawal_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, medium_data
):
    scored = risk.subject_withdrawal_model(spark, medium_data).toPandas()
    assert roc_auc(scored.withdrew, scored.probability) >= 0.58
    assert scored.probability.mean() == pytest.approx(scored.withdrew.mean(), abs=0.04)


@pytest.mark.parametrize(
    "query", [risk.visit_noncompliance_model, risk.subject_withdrawal_model]
)
@pytest.mark.parametrize(
    "cutoff", [date(1800, 1, 1), date(2024, 10, 1)], ids=["untrained", "trained"]
)
def test_probabilities_are_valid_on_dirty_data(spark, dirty_data, query, cutoff):
    probabilities = values(query(spark, dirty_data, cutoff), "probability")
    assert probabilities and all(0 < p < 1 for p in probabilities)


def assert_same_predictions(
    expected_df, actual_df, key_col: str, prediction_col: str
) -> None:
    expected = pytest.approx(
        dict(expected_df.select(key_col, prediction_col).collect())
    )
    assert dict(actual_df.select(key_col, prediction_col).collect()) == expected


def test_outcomes_of_scored_visits_do_not_leak(silver):
    cutoff = date(2025, 1, 1)
    status = when(
        (col("scheduled_date") >= cutoff) & (col("completion_status") == "completed"),
        "missed",
    )
    altered_df = silver["visits"].withColumn(
        "completion_status", status.otherwise(col("completion_status"))
    )
    results = [
        attendance.predict_noncompliance(df, silver["subjects"], cutoff)
        for df in (silver["visits"], altered_df)
    ]
    assert_same_predictions(*results, "visit_id", "probability")


def test_statuses_and_later_visits_of_scored_subjects_do_not_leak(silver):
    cutoff = date(2024, 10, 1)
    status = when(
        (col("consent_date") >= cutoff) & (col("subject_status") == "active"),
        "withdrawn",
    )
    subjects_df = silver["subjects"].withColumn(
        "subject_status", status.otherwise(col("subject_status"))
    )
    visits_df = silver["visits"].where(col("visit_name").isin("Screening", "Baseline"))
    original_df = attendance.predict_withdrawal(
        silver["subjects"], silver["visits"], cutoff
    )
    altered_df = attendance.predict_withdrawal(subjects_df, visits_df, cutoff)
    assert_same_predictions(original_df, altered_df, "subject_id", "probability")


def test_future_consents_do_not_leak_into_forecast(silver):
    cutoff = date(2025, 1, 1)
    pre_cutoff_df = silver["subjects"].where(col("consent_date") < cutoff)
    studies_df = silver["studies"]
    sites_df = silver["sites"]
    results = [
        forecast.forecast_enrolment(studies_df, sites_df, df, cutoff)
        for df in (silver["subjects"], pre_cutoff_df)
    ]
    assert_same_predictions(*results, "study_id", "forecast_subjects")


def test_forecast_outperforms_naive_baseline(spark, medium_data):
    studies = risk.enrolment_forecast(spark, medium_data).toPandas()
    errors = (
        studies[["forecast_subjects", "recent_subjects"]]
        .sub(studies.actual_subjects, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_subjects < 0.75 * errors.recent_subjects


def test_forecast_has_exact_counts_and_finite_predictions_on_dirty_data(
    spark, dirty_data
):
    study_ids = set(
        run_reference_sql_as_pandas("silver_studies", dirty_data).study_id.dropna()
    )
    query = """
        SELECT study_id, count(*) FILTER (day < 0) AS earlier, count(*) FILTER (day BETWEEN -90 AND -1),
            count(*) FILTER (day BETWEEN 0 AND 89)
        FROM (SELECT study_id, consent_date - DATE '2025-01-01' AS day FROM result WHERE subject_id IS NOT NULL)
        GROUP BY ALL HAVING earlier > 0"""
    reference_counts = (
        run_reference_sql("silver_subjects", dirty_data)
        .query("result", query)
        .fetchall()
    )
    expected = [row for row in reference_counts if row[0] in study_ids]
    rows = risk.enrolment_forecast(spark, dirty_data).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert rows and all(0 <= row.forecast_subjects < np.inf for row in rows)


def test_detects_injected_anomalies_with_few_false_positives(spark):
    rng = np.random.default_rng(2)

    def make_site(
        site_id, visits, failure_rate=0.17, same_day_rate=0.2, deviation_rate=0.06
    ):
        failures = rng.binomial(visits, failure_rate * rng.lognormal(0, 0.15))
        late, same_day, _ = rng.multinomial(
            visits - failures,
            [0.15 * (1 - same_day_rate), same_day_rate, 0.85 * (1 - same_day_rate)],
        )
        counts = [
            visits,
            failures,
            visits - failures,
            late,
            same_day,
            visits,
            rng.binomial(visits, 0.2),
        ]
        return [site_id, *map(int, counts), int(rng.poisson(deviation_rate * visits))]

    # Synthetic sites: three with injected anomalies, plus normal sites of widely varying size.
    anomalous_sites = [
        make_site("invented", 120, same_day_rate=0.95),
        make_site("silent", 900, deviation_rate=0),
        make_site("failing", 200, failure_rate=0.6),
    ]
    normal_sites = [make_site("tiny", 3, failure_rate=0.6), make_site("idle", 0)]
    normal_sites += [make_site(str(i), int(rng.integers(20, 400))) for i in range(300)]
    columns = [
        "site_id",
        "visits",
        "failed_visits",
        "timed_visits",
        "late_visits",
        "exact_visits",
    ]
    counts_df = spark.createDataFrame(
        anomalous_sites + normal_sites,
        [*columns, "labs", "outstanding_labs", "deviations"],
    )
    results = {
        row.site_id: row for row in anomalies.detect_site_anomalies(counts_df).collect()
    }

    assert (
        "visits_on_the_day high" in results["invented"].findings
        and results["invented"].too_good_to_be_true
    )
    assert (
        "deviations_reported low" in results["silent"].findings
        and results["silent"].too_good_to_be_true
    )
    assert (
        "visits_failed high" in results["failing"].findings
        and not results["failing"].too_good_to_be_true
    )
    assert results["tiny"].anomaly_score > 0 and results["tiny"].is_anomalous is False
    assert [
        site_id for site_id, row in results.items() if row.is_anomalous is None
    ] == ["idle"]
    assert sum(
        bool(results[site_id].is_anomalous) for site_id, *_ in normal_sites
    ) <= 0.03 * len(normal_sites)


def test_anomaly_detection_returns_one_row_per_site(spark, dirty_data):
    result_df = risk.site_anomaly_detection(spark, dirty_data)
    assert to_multiset(result_df.select("site_id")) == to_multiset(
        run_reference_sql("silver_sites", dirty_data).select("site_id").fetchall()
    )
