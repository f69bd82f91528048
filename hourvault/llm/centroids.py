"""Centroid clustering of integer vectors, with Spark's own expressions alone.

Components become integers, so distances and means are exact and every run gives the same result.
Each round compares all vectors with the centroids, which are literals of the plan, and one
aggregation sums the components of each cluster. Only these sums reach the driver: a row for each
centroid, however many vectors there are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.session import stored

# A component's integer is the floor of this many times its value.
SCALE = 256


class Clusters(NamedTuple):
    """``assigned`` has (id, cluster, distance) for each vector; ``centroids`` are in cluster order."""

    assigned: DataFrame
    centroids: list[list[int]]


def integer_vectors(vectors: DataFrame, size: int, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(id, vector) with integer components, of the rows whose vector has ``size`` finite numbers."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    integers = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    return vectors.where((F.size(vector_col) == size) & finite).select(F.col(id_col), integers.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int, id_col: str) -> list[list[int]]:
    """The ``k`` vectors whose seeded id has the smallest SHA-256, a fixed random choice."""
    draw = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [row.vector for row in vectors.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(k).collect()]


def nearest(vector: Column | str, centroids: list[list[int]]) -> Column:
    """Struct of the squared ``distance`` to the nearest centroid and its number, the smaller on ties."""

    def distance(centroid: Column) -> Column:
        steps = F.zip_with(vector, centroid, lambda x, c: x - c)
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step * step)

    # Spark folds each text into a literal array when it plans; a literal for each number plans slowly.
    literals = [F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<long>") for centroid in centroids]
    return F.array_min(
        F.transform(F.array(*literals), lambda c, n: F.struct(distance(c).alias("distance"), n.alias("cluster")))
    )


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the floor of its vectors' mean; those without vectors stay."""
    sums = [F.sum(F.col("vector")[n]) for n in range(len(centroids[0]))]
    near = vectors.select("vector", nearest("vector", centroids)["cluster"].alias("cluster"))
    moved = list(centroids)
    for cluster, count, *totals in near.groupBy("cluster").agg(F.count("vector"), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    rounds: int,
    size: int,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clusters:
    """``k`` clusters of the vectors with ``size`` components, after ``rounds`` moves of the centroids.

    Rows with a null vector, another size or a component that is null or not finite are left out.
    Repeated rows count as often as they occur, and a null id counts as an empty one. With fewer
    than ``k`` vectors each is a centroid; an empty table gives no rows and no centroids. A squared
    distance that a long cannot hold (components near a million) is an error.
    """
    integers = stored(integer_vectors(vectors, size, id_col, vector_col), "vectors")
    centroids = first_centroids(integers, k, seed, id_col)
    if not centroids:
        return Clusters(integers.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    for _ in range(rounds):
        centroids = moved_centroids(integers, centroids)
    near = integers.select(id_col, nearest("vector", centroids).alias("near"))
    return Clusters(stored(near.select(id_col, "near.cluster", "near.distance"), "clusters"), centroids)
