"""Cluster stations by pollution and crowding."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunnelair.analysis.index import BaselineStats
from tunnelair.concurrency import map_concurrently
from tunnelair.functions.draws import SEED
from tunnelair.network.graph import VERTEX_MEANS
from tunnelair.workspace import materialize

N_CLUSTERS = 4

_N_INIT = 3
_MAX_ITERATIONS = 50


def cluster_stations(vertices: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Run k-means on standardized vertex means, adding `cluster` and `distance` to the centroid.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    vertices = materialize(vertices.select("id", *VERTEX_MEANS))
    baseline = BaselineStats.of(vertices, VERTEX_MEANS)
    z_scores = {
        f"z_{name}": (F.col(name) - baseline.mean[name]) / baseline.stddev[name]
        for name in VERTEX_MEANS
        if baseline.stddev[name]
    }
    if not z_scores:
        return vertices.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    features_df = assembler.transform(vertices.withColumns(z_scores))
    models = map_concurrently(
        vertices.sparkSession,
        lambda seed: KMeans(k=n_clusters, seed=seed, maxIter=_MAX_ITERATIONS).fit(
            features_df
        ),
        range(SEED, SEED + _N_INIT),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered_df = best_model.transform(features_df).withColumnRenamed(
        "prediction", "cluster"
    )

    # One row per cluster, so this is small enough to broadcast.
    centroids = clustered_df.groupBy("cluster").agg(
        *(F.avg(z).alias(f"centre_{z}") for z in z_scores)
    )
    distance = F.sqrt(sum((F.col(z) - F.col(f"centre_{z}")) ** 2 for z in z_scores))
    return clustered_df.join(F.broadcast(centroids), "cluster").select(
        *vertices.columns, "cluster", distance.alias("distance")
    )
