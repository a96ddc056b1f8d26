"""K-means patient segmentation on recency, frequency and spend (RFM), complementing the fixed value tiers."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    rint,
    sqrt,
    stddev_pop,
    struct,
    unix_date,
)

from clinicmart.functions.amounts import sum_dollars
from clinicmart.functions.base import all_not_null, literal_array
from clinicmart.functions.draws import DEFAULT_SEED
from clinicmart.plans.registry.visits import distinct_visits
from clinicmart.runtime.scratch import checkpoint, materialize

CELLS_PER_STDDEV = 20
CELL_PARTITIONS = 4
RESTARTS = 3
MAX_ITERATIONS = 100
# A centroid has converged once it moves by less than this fraction of its cluster's radius.
TOLERANCE = 0.005


def cluster_patients(
    visits: DataFrame, n_clusters: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each patient's RFM metrics and k-means ``cluster``, numbered from 1 by ascending mean spend.

    Frequency and spend are log-transformed, and all three metrics are standardized.
    """
    totals = materialize(
        distinct_visits(
            visits.where(all_not_null("patient_id", "visit_date")),
            "patient_id",
            "visit_date",
            "revenue_usd",
        )
        .groupBy("patient_id")
        .agg(
            F.max("visit_date").alias("last_day"),
            count("*").alias("frequency"),
            sum_dollars().alias("monetary"),
        )
    )
    features = (
        -unix_date("last_day"),
        log1p("frequency"),
        log1p(greatest("monetary", lit(0))),
    )
    means = array(*map(avg, features))
    stddevs = array(*map(stddev_pop, features))
    latest_date, *moments = totals.agg(F.max("last_day"), means, stddevs).first()
    scaled_features = list(map(_standardize, features, *moments))

    points = totals.withColumn("point", array(*scaled_features))
    centroids = _fit_centroids(
        points,
        _initialize_centroids(totals, scaled_features, n_clusters, seed),
        n_clusters,
    )
    assigned = points.withColumn("nearest", _nearest_centroid(centroids)["number"])
    mean_spend = assigned.groupBy("nearest").agg(avg("monetary")).take(n_clusters)
    clusters_by_spend = [
        cluster_id for cluster_id, _ in sorted(mean_spend, key=lambda row: row[::-1])
    ]
    return assigned.select(
        "patient_id",
        datediff(lit(latest_date), "last_day").alias("recency_days"),
        "frequency",
        "monetary",
        array_position(literal_array(clusters_by_spend, "int"), col("nearest"))
        .cast("int")
        .alias("cluster"),
    )


def _standardize(axis: Column, mean: float, stddev: float) -> Column:
    return (axis - mean) / stddev if stddev else lit(0.0)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` to each row's nearest centroid and its index (``number``)."""
    centroid_array = literal_array(centroids, "array<double>")
    deltas = [
        [col("point")[axis] - centroid_array[i][axis] for axis in range(3)]
        for i in range(len(centroids))
    ]
    candidates = (
        struct(
            sum(delta * delta for delta in centroid_deltas).alias("distance"),
            lit(i).alias("number"),
        )
        for i, centroid_deltas in enumerate(deltas)
    )
    return array_min(array(*candidates))


def _fit_centroids(
    points: DataFrame, centroids: list[list[float]], n_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all patients, seeding each missing cluster with the point farthest from its centroid."""
    mean_point = array(*(F.round(avg(col("point")[axis]), 12) for axis in range(3)))
    for _ in range(MAX_ITERATIONS):
        groups = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .select("point", "nearest.*")
            .groupBy("number")
        )
        aggregates = (
            mean_point,
            sqrt(avg("distance")),
            F.max(struct("distance", "point")),
        )
        ids, means, radii, farthest = (
            list(zip(*sorted(groups.agg(*aggregates).collect()), strict=True))
            or [()] * 4
        )
        distance, outlier = max(farthest, default=(0, None))
        if len(means) < n_clusters and distance > 1e-20:
            centroids = [*means, outlier]
        elif any(
            math.dist(centroids[i], mean) > TOLERANCE * r
            for i, mean, r in zip(ids, means, radii, strict=True)
        ):
            centroids = list(means)
        else:
            break
    return centroids


def _initialize_centroids(
    patients: DataFrame, features: list[Column], n_clusters: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from several k-means runs on a fine grid weighted by patient count.

    The grid stays small regardless of patient count. Fixed partitioning and sort order make the runs reproducible.
    """
    cell = array(*(rint(x * CELLS_PER_STDDEV) / CELLS_PER_STDDEV for x in features))
    cells = checkpoint(
        patients.groupBy(cell.alias("cell"))
        .count()
        .repartition(CELL_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
    ).withColumn("features", array_to_vector("cell"))
    if len(first_cells := cells.select("cell").take(n_clusters + 1)) <= n_clusters:
        return [row.cell for row in first_cells] or [[0.0] * len(features)]
    models = (
        KMeans(
            k=n_clusters, weightCol="count", tol=0.005, maxIter=100, seed=seed + run
        ).fit(cells)
        for run in range(RESTARTS)
    )
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda m: m.summary.trainingCost
        ).clusterCenters()
    ]
