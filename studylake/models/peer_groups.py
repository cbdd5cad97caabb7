"""Cluster sites into peer groups with similar risk profiles."""

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, hypot, lit, stddev_pop, when

from studylake.functions.aggregates import count_rows
from studylake.operators.joins import lookup, with_group_totals
from studylake.operators.ordered import first_n_rows
from studylake.sources.scratch import checkpoint_table

RATE_COLUMNS = (
    "overdue_visit_rate_pct",
    "screen_failure_rate_pct",
    "deviation_rate_pct",
)

_MAX_KMEANS_ATTEMPTS = 20


def cluster_sites(site_risk: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Group the sites that have all three rates into `k` clusters, using k-means on the standardised rates.

    Each site gets a 1-based `cluster_no` and its `centre_distance` to the centroid. Sites with equal
    rates are clustered as one weighted point, which keeps them together and reduces the input size.
    """
    sites = checkpoint_table(
        site_risk.select("site_id", *RATE_COLUMNS).dropna(subset=list(RATE_COLUMNS))
    )
    stddev_exprs = [
        when(F.max(rate) > F.min(rate), stddev_pop(rate)) for rate in RATE_COLUMNS
    ]
    means, stddevs = sites.agg(
        array(*map(avg, RATE_COLUMNS)), array(*stddev_exprs)
    ).first()
    scaled = [
        (col(rate) - mean) / stddev if stddev else lit(0.0)
        for rate, mean, stddev in zip(RATE_COLUMNS, means, stddevs)
    ]
    points = checkpoint_table(
        sites.groupBy(*RATE_COLUMNS)
        .agg(count_rows("sites"))
        .withColumn("point", array(*scaled))
    )

    coords = [col("point")[dim] for dim in range(len(RATE_COLUMNS))]
    centroid = array(
        *(F.sum(coord * col("sites")) / F.sum("sites") for coord in coords)
    ).alias("centre")
    distance = reduce(
        hypot, (coord - col("centre")[dim] for dim, coord in enumerate(coords))
    )
    clustered = with_group_totals(
        _assign_clusters(points, k, seed), ["cluster_no"], centroid
    )
    assignments = clustered.select(
        *RATE_COLUMNS, col("cluster_no").cast("int"), distance.alias("centre_distance")
    )
    return lookup(sites, assignments, RATE_COLUMNS)


def _assign_clusters(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add `cluster_no`, retrying with a new random initialisation if k-means leaves a cluster empty."""
    if points.count() <= k:
        return first_n_rows(points, k, RATE_COLUMNS, "cluster_no")
    points = points.withColumn("features", array_to_vector(col("point")))
    k_means = KMeans(k=k, weightCol="sites", tol=1e-4, maxIter=500)
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        model = (
            k_means.setInitMode("random" if attempt else "k-means||")
            .setSeed(seed + attempt)
            .fit(points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points).withColumn(
                "cluster_no", col("prediction") + 1
            )
    raise RuntimeError(
        f"K-means found no {k} non-empty clusters in {_MAX_KMEANS_ATTEMPTS} starts"
    )
