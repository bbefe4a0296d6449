"""Geographic segmentation using k-means on the unit sphere, which avoids the discontinuity at the date line."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.profile import has_plausible_coordinates
from rollcall.sources.scratch import materialize

Point = Sequence[float]

_AXES = ("x", "y", "z")
# The grid cell width for the initial fit, and the movement below which a centroid is considered converged.
# Both are fractions of the spread of all points (their RMS distance from the mean).
_CELL_WIDTH = 1 / 32
_CONVERGENCE_TOLERANCE = 1 / 200


def assign_segments(customers: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Assign each customer with plausible coordinates to the nearest of at most ``k`` clusters and add its centroid.

    Most k-means iterations run on weighted grid cells. Only the last one or two, which move each centroid to the exact
    mean of its cluster, scan every customer.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    locations = materialize(
        customers.filter(has_plausible_coordinates()).select(
            "user_id", "latitude", "longitude"
        )
    )
    points = locations.withColumns(
        {
            "x": F.cos(latitude) * F.cos(longitude),
            "y": F.cos(latitude) * F.sin(longitude),
            "z": F.sin(latitude),
        }
    )
    spread, *mean = (
        points.agg(F.sqrt(sum(map(F.var_pop, _AXES))), *map(F.avg, _AXES))
        .fillna(0.0)
        .first()
    )
    centroids = (
        _refine_centroids(
            points, _fit_initial_centroids(points, k, spread, seed), spread
        )
        if spread
        else [mean]
    )
    return points.withColumn("segment", _nearest_centroid(centroids)).select(
        *locations.columns,
        "segment",
        *(
            F.get(F.lit(list(values)), "segment").alias(f"centre_{axis}")
            for axis, values in zip(_AXES, zip(*centroids))
        ),
    )


def _fit_initial_centroids(
    points: DataFrame, k: int, spread: float, seed: int
) -> list[Point]:
    cells = points.groupBy(
        *(F.floor(F.col(axis) / (spread * _CELL_WIDTH)) for axis in _AXES)
    ).agg(
        array_to_vector(F.array(*map(F.avg, _AXES))).alias("features"),
        F.count("*").alias("weight"),
    )
    model = KMeans(
        k=k, seed=seed, weightCol="weight", tol=spread * _CONVERGENCE_TOLERANCE
    ).fit(cells)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: list[Point], spread: float
) -> list[Point]:
    """Move each centroid to the mean of its cluster until convergence (Lloyd's algorithm)."""
    while True:
        means_df = points.groupBy(_nearest_centroid(centroids).alias("segment")).agg(
            F.array(*map(F.avg, _AXES))
        )
        means = dict(means_df.collect())
        if all(
            math.dist(centroids[segment], mean) <= spread * _CONVERGENCE_TOLERANCE
            for segment, mean in means.items()
        ):
            return centroids
        centroids = [means[segment] for segment in sorted(means)]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(_AXES, centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )
