"""Approximate nearest neighbours by counting collisions on sorted random projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors indexed together, and queries answered together.
BLOCK_ROWS, BLOCK_QUERIES = 10_000, 20_000
# A vector at the current radius falls into a window with a chance of 0.82; it
# must do so on 60 % of the projections to be verified.
PROJECTIONS, THRESHOLD, WINDOW, GROWTH = 48, 29, 2.7, 1.5

FOUND = "query_id long, vec_id long, score double"


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances, also of vectors whose squares are beyond the range of doubles."""
    with np.errstate(over="ignore", under="ignore"):
        apart = vectors - query
        squares = (apart * apart).sum(axis=1)
        plain = np.sqrt(squares)
        extreme = np.flatnonzero((squares > 1e290) | (squares < 1e-290))
        largest = np.abs(apart[extreme]).max(axis=1, initial=0)
        # Equal vectors are 0 apart, and those beyond the range of doubles infinitely far.
        scaled = (largest > 0) & (largest < np.inf)
        extreme, largest = extreme[scaled], largest[scaled]
        plain[extreme] = largest * np.sqrt(((apart[extreme] / largest[:, None]) ** 2).sum(axis=1))
    return plain


class CollisionIndex:
    """Sorted projections of some vectors onto random lines, after division by ``unit``, the largest component at hand."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, unit: float = 1.0, seed: int = 1):
        self.ids, self.vectors, self.unit = ids, vectors, unit
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        places = (vectors / unit) @ self.lines
        self.order = np.argsort(places, axis=0).T.ravel()
        # Shifted so that all projections together form one sorted array.
        self.span = 4 * float(np.abs(places).max(initial=0)) + 1
        self.shift = np.arange(PROJECTIONS) * self.span
        self.sorted = (np.sort(places, axis=0) + self.shift).T.ravel()
        self.radius = max(float(places.std(axis=0).mean()) / 8, 1e-9)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, other than the query's own.

        Windows around the query's projections grow with the radius. Vectors
        that have collided often enough are verified, until ``k`` of them lie
        within the radius or the windows hold everything.
        """
        n = len(self.ids)
        at = (query / self.unit) @ self.lines + self.shift
        first = np.arange(PROJECTIONS) * n
        # A query far from all vectors may lie among another line's places.
        low = high = np.clip(np.searchsorted(self.sorted, at), first, first + n)
        counts, distance = np.zeros(n, dtype=np.int32), np.full(n, np.nan)
        radius = self.radius
        while True:
            reach = radius * WINDOW / 2
            wider = (np.searchsorted(self.sorted, at - reach), np.searchsorted(self.sorted, at + reach, side="right"))
            wider = (np.clip(wider[0], first, low), np.clip(wider[1], high, first + n))
            grown = zip(np.append(wider[0], high).tolist(), np.append(low, wider[1]).tolist(), strict=True)
            low, high = wider
            counts += np.bincount(np.concatenate([self.order[a:b] for a, b in grown]), minlength=n)
            due = np.flatnonzero((counts >= THRESHOLD) & np.isnan(distance))
            distance[due] = distances(self.vectors[due], query)
            others = self.ids != query_id
            if ((distance / self.unit <= radius) & others).sum() >= k or (high - low).sum() == n * PROJECTIONS:
                break
            radius *= GROWTH
        found = np.flatnonzero(~np.isnan(distance) & others)
        found = found[np.lexsort((self.ids[found], distance[found]))][:k]
        return self.ids[found], distance[found]


def _one_for_each_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest vector, in order of components, of every id."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        keep = order[np.append(True, ids[order][1:] != ids[order][:-1])]
        return ids[keep], vectors[keep]
    return ids, vectors


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id that aren't null, empty or zero and have only finite components."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, query_every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by Euclidean distance: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; queries are the rows whose vec_id
    ``query_every`` divides. All vectors are indexed, in blocks that are
    searched side by side and merged for each query. Ties go to the smaller
    vec_id. Null or zero vectors and those with null or non-finite components
    take no part; vectors are compared with those of their own length. Rows that
    repeat a vec_id count as one, with the smallest vector of each length.
    """
    rows = usable(vectors).withColumn("size", F.size("embedding"))
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("vec_id") % query_every == 0).alias("q")).first()
    blocks, groups = max(1, math.ceil(sizes["n"] / BLOCK_ROWS)), max(1, math.ceil(sizes["q"] / BLOCK_QUERIES))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    indexed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))).withColumn("group", every(groups))
    queries = (
        rows.where(F.col("vec_id") % query_every == 0)
        .groupBy("vec_id", "size")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(groups)))
        .withColumn("block", every(blocks))
    )

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(candidates) and len(asked):
            size = candidates["size"][0].as_py()
            vectors, queries = _matrix(candidates, size), _matrix(asked, size)
            unit = max(np.abs(vectors).max(), np.abs(queries).max())
            index = CollisionIndex(*_one_for_each_id(candidates["vec_id"].to_numpy(), vectors), unit)
            for query_id, query in zip(asked["vec_id"].to_pylist(), queries, strict=True):
                ids, apart = index.nearest(query_id, query, k)
                out.extend((query_id, i, d) for i, d in zip(ids.tolist(), apart.tolist(), strict=True))
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"]
        )

    keys = ("block", "group", "size")
    found = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, FOUND)
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
