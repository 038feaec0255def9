"""K-means segmentation of machines by behaviour."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    when,
)

from offerlens.functions.columns import named_columns
from offerlens.models.equations import NotConvergedError
from offerlens.session import materialize

BEHAVIOUR_FEATURES = ("rented_share", "unavailable_share", "presence")
MAX_ITERATIONS = 500

Point = Sequence[float]


def machine_behaviour(offers: DataFrame) -> DataFrame:
    """Compute each machine's rented and unavailable row shares and its share of all snapshots."""
    snapshot_count = offers.agg(count_distinct("ts")).scalar()
    return (
        offers.filter("machine_id <> 0")
        .groupBy("machine_id")
        .agg(
            *named_columns(
                rented_share="count_if(availability_state = 'rented') / count(*)",
                unavailable_share="count_if(availability_state = 'unavailable') / count(*)",
                presence="count(DISTINCT ts)",
            )
        )
        .withColumn("presence", col("presence") / snapshot_count)
    )


def machine_segments(
    offers: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster machines by k-means on `BEHAVIOUR_FEATURES` and add the distance to their centroid.

    Returns fewer than `num_segments` segments only if there are fewer distinct feature vectors.
    """
    machines = materialize(machine_behaviour(offers))
    if machines.isEmpty():
        return machines.selectExpr("*", "0 AS segment", "0D AS distance")

    distances = _distances(_fit_centroids(machines, num_segments, seed))
    nearest_segment = (array_position(distances, array_min(distances)) - 1).cast("int")
    assigned = machines.withColumn("segment", nearest_segment)
    centroids = {
        row.segment: row for row in compute_segment_centroids(assigned).collect()
    }
    distance_cases = (
        when(
            col("segment") == segment,
            _distance([centroid[feature] for feature in BEHAVIOUR_FEATURES]),
        )
        for segment, centroid in centroids.items()
    )
    return assigned.withColumn("distance", coalesce(*distance_cases))


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Compute the mean `BEHAVIOUR_FEATURES` and machine count for each segment."""
    means = named_columns(
        **{feature: f"avg({feature})" for feature in BEHAVIOUR_FEATURES}
    )
    return segmented.groupBy("segment").agg(*means, *named_columns(machines="count(*)"))


def _fit_centroids(machines: DataFrame, num_clusters: int, seed: int) -> list[Point]:
    """Return non-empty k-means clusters' centroids, adding the farthest points if too few."""
    points = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"
    ).transform(machines)
    model = KMeans(k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-3).fit(
        points
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"The centres still move after {MAX_ITERATIONS} iterations."
        )
    sizes = model.summary.clusterSizes
    centroids = [
        list(centroid) for centroid, size in zip(model.clusterCenters(), sizes) if size
    ]
    while len(centroids) < num_clusters:
        with_distance = machines.select(
            *BEHAVIOUR_FEATURES, array_min(_distances(centroids)).alias("gap")
        )
        *farthest, distance = with_distance.orderBy(
            desc("gap"), *BEHAVIOUR_FEATURES
        ).first()
        if math.isclose(distance, 0, abs_tol=1e-12):
            break
        centroids.append(farthest)
    return centroids


def _distances(centroids: Sequence[Point]) -> Column:
    return array(*map(_distance, centroids))


def _distance(centre: Point) -> Column:
    squared_diffs = (
        f"pow({feature} - {float(value)}D, 2)"
        for feature, value in zip(BEHAVIOUR_FEATURES, centre)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")
