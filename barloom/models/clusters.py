"""K-means clustering of all stored indicator readings into market states.

Centroids are initialized from equal-size Slow %D bins rather than from random points. This makes the fit deterministic,
and since no k-means iteration increases the cost, the result is at least as compact as those bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from barloom.functions.numbers import floor_divide, is_finite
from barloom.operators.segments import Segments
from barloom.operators.series import Series
from barloom.settings import BAR_KEY, INDICATORS
from barloom.storage import write_small_table

Point = tuple[float, ...]

# Each indicator's neutral value and typical deviation, used to standardize the three features.
_SCALES = {"slowd": (50, 25), "cci3": (0, 100), "cci9": (0, 100)}
_FEATURE_COLUMNS = [f"{name}_axis" for name in INDICATORS]
# Stop iterating when at most this fraction of the points would be reassigned.
_CONVERGENCE_THRESHOLD = 0.02
_NO_CLUSTER = -1


@dataclass(frozen=True)
class _Cluster:
    mean: Point
    size: int
    newcomers: int


def cluster_indicators(
    indicators: DataFrame, num_clusters: int, output_dir: str
) -> DataFrame:
    """Assign each complete reading a ``cluster_id``, ordered by Slow %D, and its ``distance`` from the cluster mean.

    Produces ``num_clusters`` clusters, or one per distinct reading if that is fewer. The centroids are written
    to ``state_centres.parquet`` under ``output_dir``.
    """
    features = {
        f"{name}_axis": (col(name) - neutral) / scale
        for name, (neutral, scale) in _SCALES.items()
    }
    points = indicators.where(reduce(and_, map(is_finite, INDICATORS))).withColumns(
        features
    )
    centroids, clusters = _fit_kmeans(points, num_clusters)

    ranked = sorted(clusters, key=lambda cluster: cluster.mean)
    centroid_rows = [
        (
            rank,
            cluster.size,
            *[
                neutral + scale * x
                for x, (neutral, scale) in zip(cluster.mean, _SCALES.values())
            ],
        )
        for rank, cluster in enumerate(ranked)
    ]
    schema = "cluster_id int, readings long, slowd double, cci3 double, cci9 double"
    write_small_table(
        indicators.sparkSession,
        centroid_rows,
        schema,
        f"{output_dir}/state_centres.parquet",
    )

    cluster_id = get(
        lit([ranked.index(cluster) for cluster in clusters]), "_cluster"
    ).cast("int")
    distance = sqrt(
        get(_squared_distances([cluster.mean for cluster in clusters]), "_cluster")
    )
    return _assign_nearest_centroid(points, centroids).select(
        *BAR_KEY, cluster_id.alias("cluster_id"), distance.alias("distance")
    )


def _fit_kmeans(
    points: DataFrame, num_clusters: int
) -> tuple[list[Point], list[_Cluster]]:
    """Return the fitted centroids and their clusters, none of which is empty. Each iteration is one aggregation."""
    num_points = points.count()
    centroids = [
        cluster.mean
        for cluster in _init_equal_size_clusters(
            points, num_points, num_clusters
        ).values()
    ]
    prev_centroids: list[Point] = []
    clusters: dict[int, _Cluster] = {}
    while centroids:
        new_clusters = _summarize_clusters(
            _assign_nearest_centroid(
                _assign_nearest_centroid(points, prev_centroids, "_was"), centroids
            )
        )
        if (
            sum(cluster.newcomers for cluster in new_clusters.values())
            <= _CONVERGENCE_THRESHOLD * num_points
        ):
            break
        prev_centroids = [centroids[index] for index in new_clusters]
        clusters = new_clusters
        centroids = [cluster.mean for cluster in new_clusters.values()]
        if len(centroids) < num_clusters and (
            seed := _find_next_seed(points, prev_centroids, centroids)
        ):
            prev_centroids, centroids = [], [*centroids, seed]
    return prev_centroids, list(clusters.values())


def _init_equal_size_clusters(
    points: DataFrame, num_points: int, num_clusters: int
) -> dict[int, _Cluster]:
    single_group = points.withColumn("_all", lit(0))
    numbered = Segments.of(
        single_group, Series(["_all"], ["slowd", *BAR_KEY])
    ).numbered(single_group, "_place")
    bin_size, remainder = divmod(num_points, num_clusters)
    row_index = col("_place") - 1
    bin_index = greatest(
        floor_divide(row_index, bin_size + 1),
        floor_divide(row_index - remainder, max(bin_size, 1)),
    )
    return _summarize_clusters(
        numbered.withColumns({"_cluster": bin_index, "_was": lit(_NO_CLUSTER)})
    )


def _summarize_clusters(assigned: DataFrame) -> dict[int, _Cluster]:
    """Return the mean and size of each ``_cluster``, and how many of its points were reassigned from ``_was``."""
    aggs = (
        array(*map(avg, _FEATURE_COLUMNS)),
        count("*"),
        count_if(col("_cluster") != col("_was")),
    )
    rows = assigned.groupBy("_cluster").agg(*aggs).collect()
    return {
        index: _Cluster(tuple(mean), size, num_reassigned)
        for index, mean, size, num_reassigned in sorted(rows)
    }


def _find_next_seed(
    points: DataFrame, centroids: list[Point], means: list[Point]
) -> Point | None:
    """Return a new cluster's seed: the point farthest from its cluster mean, skipping clusters of identical points."""
    point = array(*_FEATURE_COLUMNS)
    distance = get(_squared_distances(means), "_cluster")
    grouped = _assign_nearest_centroid(points, centroids).groupBy("_cluster")
    candidates = grouped.agg(
        when(F.min(point) != F.max(point), F.max(struct(distance, point))).alias("far")
    )
    farthest = candidates.agg(F.max("far")).first()[0]
    return tuple(farthest[1]) if farthest else None


def _assign_nearest_centroid(
    points: DataFrame, centroids: list[Point], output_col: str = "_cluster"
) -> DataFrame:
    """Add the index of each point's nearest centroid as ``output_col``."""
    if not centroids:
        return points.withColumn(output_col, lit(_NO_CLUSTER))
    nearest_index = expr("int(array_position(_distances, array_min(_distances))) - 1")
    return points.withColumn("_distances", _squared_distances(centroids)).withColumn(
        output_col, nearest_index
    )


def _squared_distances(centroids: list[Point]) -> Column:
    sums = [
        " + ".join(
            f"pow({name} - {x!r}D, 2)" for name, x in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"CAST(array({', '.join(sums)}) AS array<double>)")
