"""Clustering of embedding vectors around a fixed number of centroids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.llm.common import saved, ship

ship(__name__)

#: Components become whole numbers of 1/SCALE.
SCALE = 256
#: Whole numbers up to this size keep the squared distance of long vectors within 64 bits.
LARGEST = 1 << 27
#: Vectors whose centroid is searched together.
BLOCK = 512


def whole_numbers(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a column have ``dims`` finite components, and those as rows of floor(SCALE * x)."""
    complete = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(complete)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(SCALE * values[finite])
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a vector component exceeds {LARGEST // SCALE}; scale the vectors down first")
    return rows[finite], scaled.astype(np.int64)


class CentroidLists:
    """For every dimension, the centroids sorted by their value in it."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        count, dims = centroids.shape
        order = np.argsort(centroids, axis=0, kind="stable").T
        # A value far from every vector at either end stands for an exhausted side.
        self.width = count + 2
        far = np.full((dims, 1), 4 * LARGEST)
        self.values = np.hstack([-far, np.take_along_axis(centroids.T, order, axis=1), far])
        self.members = np.pad(order, ((0, 0), (1, 1)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest centroid (the smaller number among equals) and the squared distance.

        All lists are walked outward from the point's own values at once, one
        centroid a step. A centroid met for the first time gets its exact
        distance. One not met yet lies at least as far away in every dimension
        as the last one met there, so the search of a point ends when the sum
        over those exceeds its best distance, or when all centroids were met.
        """
        count, dims = self.centroids.shape
        values, members = self.values.ravel(), self.members.ravel()
        start = np.arange(dims) * self.width
        above = np.empty(points.shape, dtype=np.int64)
        for d in range(dims):
            above[:, d] = np.searchsorted(self.values[d, 1:-1], points[:, d]) + 1 + start[d]
        below = above - 1
        distances = np.full((len(points), count), np.iinfo(np.int64).max)
        met = np.zeros((len(points), count), dtype=bool)
        searching = np.arange(len(points))
        for _ in range(count):
            x = points[searching]
            down, up = x - values[below], values[above] - x
            lower = down <= up
            reached = members[np.where(lower, below, above)]
            frontier = np.minimum(down, up)
            below, above = below - lower, above + ~lower
            new = np.zeros((len(searching), count), dtype=bool)
            new[np.arange(len(searching))[:, None], reached] = True
            new &= ~met[searching]
            row, centroid = np.nonzero(new)
            apart = x[row] - self.centroids[centroid]
            distances[searching[row], centroid] = np.einsum("ij,ij->i", apart, apart)
            met[searching] |= new
            open_ = np.einsum("ij,ij->i", frontier, frontier) <= distances[searching].min(axis=1)
            open_ &= ~met[searching].all(axis=1)
            searching, below, above = searching[open_], below[open_], above[open_]
            if not len(searching):
                break
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(points)), best]


def _assigned(column: pa.Array, lists: CentroidLists) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows with usable vectors, their whole numbers, centroids and squared distances."""
    rows, points = whole_numbers(column, lists.centroids.shape[1])
    found = [lists.nearest(points[i : i + BLOCK]) for i in range(0, len(points), BLOCK)]
    clusters, distances = (np.concatenate(part) for part in zip(*found)) if found else (rows, rows)
    return rows, points, clusters, distances


def first_centroids(vectors: DataFrame, k: int, dims: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors whose id, hashed with the seed, comes first.

    Each task passes on at most its own ``k``. Among equal ids the smaller vector comes first.
    """

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[str, list[int]]] = []
        for batch in batches:
            rows, points = whole_numbers(batch.column(1), dims)
            ids = batch.column(0).take(pa.array(rows)).to_pylist()
            ranks = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest() for i in ids]
            limit = best[-1][0] if len(best) == k else "~"
            best += [(r, p.tolist()) for r, p in zip(ranks, points) if r <= limit]
            best = sorted(best)[:k]
        if best:
            yield pa.RecordBatch.from_pydict({"rank": [r for r, _ in best], "point": [p for _, p in best]})

    rows = vectors.mapInArrow(lowest, "rank string, point array<long>").orderBy("rank", "point").limit(k).collect()
    return np.array([r.point for r in rows], dtype=np.int64).reshape(-1, dims)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floored mean of the vectors nearest to it; one without vectors stays.

    Tasks add up their own vectors, so that one row per task and centroid is
    shuffled, and the driver gets one row per centroid.
    """
    k, dims = centroids.shape
    lists = CentroidLists(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=np.int64)
        for batch in batches:
            _, points, clusters, _ = _assigned(batch.column(0), lists)
            counts += np.bincount(clusters, minlength=k)
            order = np.argsort(clusters, kind="stable")
            present, first = np.unique(clusters[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(points[order], first, axis=0)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(range(k), pa.int32()), "n": counts, "sums": list(sums)},
            schema=pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]),
        )

    parts = vectors.select(vectors.columns[1]).mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.where("n > 0").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[d]) for d in range(dims))).alias("sums")
    )
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster] = [total // row.n for total in row.sums]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    k: int = 40,
    rounds: int = 5,
    dims: int = 64,
    seed: int = 2,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids after moving these ``rounds`` times.

    Returns the vectors' ``vec_id``, ``cluster`` and ``distance`` (squared,
    in units of 1/SCALE), and the centroids themselves, one row each.

    Vectors that are null or have another length, or a null, infinite or NaN
    component, are left out. A null id counts as an empty one. Repeated rows are
    clustered as often as they occur. With fewer than ``k`` vectors there are as
    many centroids; without any, no rows. A component beyond LARGEST / SCALE is
    an error. The driver holds the centroids alone.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    centroids = first_centroids(rows, k, dims, seed)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids)
    lists = CentroidLists(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, _, clusters, distances = _assigned(batch.column(1), lists)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), pa.array(clusters.astype(np.int32)), pa.array(distances)],
                names=["vec_id", "cluster", "distance"],
            )

    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its cluster, distance, the inertia of its cluster and of all, and its centroid's digest."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    assigned = saved(found, "clusters")
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string",
    )
    # One row per centroid.
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = spark.createDataFrame(list(inertia.items()), "cluster int, cluster_inertia long")
    return (
        assigned.join(F.broadcast(digests.join(sums, "cluster")), "cluster")
        .withColumn("inertia", F.lit(sum(inertia.values())).cast("long"))
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )
