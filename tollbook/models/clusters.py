"""Cluster contracts by usage frequency, compute usage and storage usage."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, greatest, lit, log1p

from tollbook.sources.scratch import materialize_with_metric

N_CLUSTERS = 8
CONVERGENCE_FRACTION = 0.99
USAGE_METRICS = ("n_blocks", "own_steps", "n_updates")


def cluster_contracts(
    usage: DataFrame,
    n_clusters: int = N_CLUSTERS,
    settled_share: float = CONVERGENCE_FRACTION,
) -> DataFrame:
    """Return each contract's totals and ``cluster_id``, using k-means on log-scaled totals.

    Clusters are numbered in ascending order of usage. The fit converges once the fraction of
    contracts that are nearest to their own cluster's centroid reaches ``settled_share``.
    """
    totals = usage.groupBy("contract").agg(
        count("*").alias("n_blocks"),
        F.sum("steps_per_contract").alias("own_steps"),
        F.sum("diffs_per_contract").alias("n_updates"),
    )
    totals, n_contracts = materialize_with_metric(totals, count("*"))
    if not n_contracts:
        return totals.withColumn("cluster_id", lit(0))

    points = totals.withColumn(
        "x", array(*(log1p(greatest(m, lit(0))) for m in USAGE_METRICS))
    )
    kmeans = KMeans(k=n_clusters, tol=0.01, seed=11)
    centroids = kmeans.fit(
        points.withColumn("features", array_to_vector("x"))
    ).clusterCenters()
    while True:
        centroids_by_id = dict(enumerate(sorted(centroids, key=sum)))
        assignments = points.withColumn(
            "cluster_id", _nearest_centroid(centroids_by_id)
        )
        centroid_expr = array(
            *(avg(col("x")[dim]) for dim in range(len(USAGE_METRICS)))
        )
        new_centroids = dict(
            assignments.groupBy("cluster_id").agg(centroid_expr).collect()
        )
        n_unchanged = assignments.filter(
            col("cluster_id") == _nearest_centroid(new_centroids)
        ).count()
        if n_unchanged >= settled_share * n_contracts:
            return assignments.drop("x")
        centroids = new_centroids.values()


def _nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return the cluster ID of the centroid nearest to ``x``."""

    def distance_struct(cluster_id: int) -> str:
        squared_diffs = (
            f"pow(x[{dim}] - {float(coord)!r}D, 2)"
            for dim, coord in enumerate(centroids[cluster_id])
        )
        return f"named_struct('distance', {' + '.join(squared_diffs)}, 'number', {cluster_id})"

    return expr(
        f"array_min(array({', '.join(map(distance_struct, centroids))})).number"
    )
