"""Clusters of vectors around centroids, in whole numbers and by expressions of the engine alone.

Components become integers, so sums and distances are exact and every run, on
any number of machines, gives the same clusters. The centroids of a round are
literals in the expression that assigns vectors; one aggregation with a sum
for each component then moves them. Only the centroids reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import saved

#: Integer components stay within this, so that squared distances fit in 64 bits.
LARGEST = 2**27


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down; beyond LARGEST it counts as that."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(
        F.greatest(F.least(x * F.lit(float(scale)), F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("bigint"))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """struct(distance, cluster): the squared distance to the nearest centroid, and its number; the smaller one if they tie."""
    literal = F.expr("array(" + ", ".join("array(" + ", ".join(f"{x}L" for x in c) + ")" for c in centroids) + ")")

    def distance(centroid: Column) -> Column:
        return F.aggregate(F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.transform(literal, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def cluster_vectors(embeddings: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of the vectors in `embeddings` (vec_id, embedding).

    Vectors that are null, have another length than `size`, or hold a null or
    non-finite component are left out. The first centroids are the k vectors whose
    hashed vec_id is smallest (all of them if there are fewer); a null vec_id
    hashes as empty text, and rows that share an id are told apart by their components.
    Repeated rows count as often as they come. In each round every
    vector goes to its nearest centroid, and each centroid moves to the mean of
    its vectors, rounded down; one without vectors stays. distance is squared,
    and the inertias are its sums over the cluster and over all.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = embeddings.where((F.size("embedding") == size) & finite)
    vectors = saved(kept.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector")), "whole-vectors")

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    centroids = [r["vector"] for r in vectors.orderBy(drawn, "vector").limit(k).select("vector").collect()]
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("bigint").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")], F.col("vector").alias("centroid"))
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(size)]
    for _ in range(rounds):
        assigned = vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
        for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():  # one for each centroid
            centroids[row["cluster"]] = [row[f"sum_{i}"] // row["n"] for i in range(size)]

    found = saved(vectors.select("vec_id", nearest(F.col("vector"), centroids).alias("found")).select("vec_id", "found.*"), "clusters")
    inertia = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    total = reduce(int.__add__, inertia.values())
    clusters = embeddings.sparkSession.createDataFrame(
        [(i, inertia[i], total, centroids[i]) for i in inertia], "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(clusters), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
