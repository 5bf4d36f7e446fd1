"""Cluster vectors around centroids, with whole numbers throughout.

Components are scaled and rounded down to integers, so sums, distances and ties are
exact and no result depends on how the rows are dealt to tasks.

The nearest centroid is found by the equal-average equal-variance search: centroids
are sorted by component sum, and each vector scans outward from its own sum. For
vectors of d components, with sum s and spread q (q ** 2 = d * squared norm - s ** 2),
d times the squared distance is at least the squared difference of the sums plus that
of the spreads. The first part ends a scan, both together pass over a centroid, and
only the others have their distance computed.

Vectors that are null, have another number of components, or hold a null or non-finite
one are left out, and so are those with a scaled component of ``LARGEST`` or more,
whose distances might not fit into 64 bits. Repeated rows and ids count once per row.
No vectors give no rows; fewer vectors than clusters give a cluster each to begin with.
Only the id and vector columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import written
from strata.operators.joins import small_table

#: Bound of scaled components.
LARGEST = 1 << 20


class CentroidSearch:
    """Finds the nearest centroid of many vectors; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        sums, spreads = self.measures(centroids)
        self.numbers = np.argsort(sums, kind="stable")
        self.sums, self.spreads, self.centroids = sums[self.numbers], spreads[self.numbers], centroids[self.numbers]

    @staticmethod
    def measures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Component sum and spread of each vector."""
        sums = vectors.sum(1)
        return sums, np.sqrt(vectors.shape[1] * (vectors * vectors).sum(1) - sums * sums)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's centroid and the squared distance to it."""
        size = vectors.shape[1]
        far = np.iinfo(np.int64).max // (2 * size)
        best, label = np.full(len(vectors), far), np.full(len(vectors), len(self.numbers))
        sums, spreads = self.measures(vectors)
        # The next centroid on either side of each vector, with sentinels beyond the ends.
        ends = np.concatenate([[-far], self.sums, [far]])
        right = np.searchsorted(self.sums, sums) + 1
        left = right - 1
        rows = np.arange(len(vectors))
        while len(rows):
            below, above = sums[rows] - ends[left[rows]], ends[right[rows]] - sums[rows]
            leftward, gap = below <= above, np.minimum(below, above)
            # Centroids further out differ even more in their sums.
            going = (gap < far // 2) & (np.minimum(gap, 1 << 31) ** 2 <= size * best[rows])
            rows, leftward, gap = rows[going], leftward[going], gap[going]
            at = np.where(leftward, left[rows], right[rows]) - 1
            left[rows] -= leftward
            right[rows] += ~leftward
            # The slack covers the rounding of the square roots.
            apart = np.abs(spreads[rows] - self.spreads[at]) - 1e-9 * (spreads[rows] + self.spreads[at])
            close = gap * gap + np.maximum(apart, 0) ** 2 <= size * best[rows]
            near, at = rows[close], at[close]
            distance = ((vectors[near] - self.centroids[at]) ** 2).sum(1)
            better = (distance < best[near]) | (distance == best[near]) & (self.numbers[at] < label[near])
            best[near[better]], label[near[better]] = distance[better], self.numbers[at[better]]
        return label, best


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, size)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster``, its number of vectors ``n`` and their component ``sums``, for clusters that have any."""
    clusters, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, size), np.int64)
        for batch in batches:
            found = _vectors(batch.column(0), size)
            labels, _ = search.nearest(found)
            order = np.argsort(labels, kind="stable")
            present, first = np.unique(labels[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(found[order], first)
                counts += np.bincount(labels, minlength=clusters)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))


def cluster_vectors(vectors: DataFrame, folder: str, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    The first centroids are the vectors with the smallest hashes of seed and id. Each
    round moves every centroid to the mean of its vectors, rounded down; one without
    vectors stays. The driver holds the centroids and nothing else. Scaled vectors and
    the result are written below ``folder``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    # NaN ranks above every number, so it fails the comparison.
    usable = (F.size("vector") == size) & F.forall("vector", lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("int"))
    scaled = written(rows.where(usable).select("id", whole.alias("vector")), f"{folder}/vectors")

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = scaled.orderBy(place, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(first) else 0):
        for r in _cluster_sums(scaled, centroids).collect():
            centroids[r.cluster] = np.array(r.sums) // r.n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            labels, distances = search.nearest(_vectors(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])

    kind = scaled.schema["id"].dataType.simpleString()
    assigned = written(scaled.mapInArrow(assign, f"id {kind}, cluster int, distance long"), f"{folder}/assigned")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(r.inertia for r in inertia)
    described = small_table(spark, [(r.cluster, r.inertia, total, centroids[r.cluster].tolist()) for r in inertia],
                            "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(described, "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
