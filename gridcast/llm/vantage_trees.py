"""Nearest neighbours by inner product, with one vantage-point tree per shard of vectors.

A vector x is lifted to (x, sqrt(m^2 - |x|^2)), m being the largest norm of
its shard. Distances between a lifted vector and a query (q, 0) then order
vectors exactly as their inner products with q do, and the triangle inequality
can prune whole branches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import ship_package


class VantageTree:
    """Distinct points in rows of ``points``; a node splits them by their distance to one of them."""

    def __init__(self, points: np.ndarray, leaf: int = 256) -> None:
        norms = np.einsum("ij,ij->i", points, points)
        self.top = float(norms.max())
        self.points = points
        self.lifted = np.hstack((points, np.sqrt(np.maximum(0, self.top - norms))[:, None]))
        self.root = self._grow(np.arange(len(points)), leaf)

    def _grow(self, own: np.ndarray, leaf: int):
        if len(own) <= leaf:
            return own
        centre = self.lifted[own[0]]
        far = np.sqrt(((self.lifted[own] - centre) ** 2).sum(axis=1))
        vantage = self.lifted[own[far.argmax()]]
        distance = np.sqrt(((self.lifted[own] - vantage) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        own, distance = own[order], distance[order]
        middle = len(own) // 2
        return vantage, [
            (distance[part][0], distance[part][-1], self._grow(np.sort(own[part]), leaf))
            for part in (slice(0, middle), slice(middle, len(own)))
        ]

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the k nearest points of each query, ties to the smaller row; -1 where there are fewer.

        A branch is skipped if ``factor`` times its least possible distance is
        beyond the k-th distance found so far. Factor 1 is exact; a larger one
        skips more and may miss neighbours.
        """
        lifted = np.hstack((queries, np.zeros((len(queries), 1))))
        base = np.einsum("ij,ij->i", queries, queries) + self.top
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), len(self.points))

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                scores = queries[asked] @ self.points[node].T
                better = scores.max(axis=1) >= best[asked, -1]
                asked, scores = asked[better], scores[better]
                if scores.shape[1] > k:
                    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                    keep = scores >= least[:, None]
                    width = int(keep.sum(axis=1).max()) if len(keep) else 0
                    pick = np.argsort(~keep, axis=1, kind="stable")[:, :width]
                else:
                    pick = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
                scores = np.hstack((best[asked], np.take_along_axis(scores, pick, axis=1)))
                found = np.hstack((rows[asked], node[pick]))
                order = np.lexsort((found, -scores), axis=1)[:, :k]
                best[asked], rows[asked] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)
                return
            vantage, parts = node
            distance = np.sqrt(((lifted[asked] - vantage) ** 2).sum(axis=1))
            least = [np.maximum(0, np.maximum(low - distance, distance - high)) for low, high, _ in parts]
            inner_first = distance <= (parts[0][1] + parts[1][0]) / 2
            for group, turn in ((inner_first, (0, 1)), (~inner_first, (1, 0))):
                for side in turn:
                    reach = np.sqrt(np.maximum(0, base[asked] - 2 * best[asked, -1])) * (1 + 1e-9) + 1e-9
                    visit(parts[side][2], asked[group & (factor * least[side] <= reach)])

        visit(self.root, np.arange(len(queries)))
        return np.where(np.isinf(best), -1, rows), best


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _search_shard(k: int, factor: float):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        result: list[list[np.ndarray]] = [[], [], []]
        if points.num_rows and queries.num_rows:
            points = points.sort_by("vec_id")
            ids, vectors = points["vec_id"].to_numpy(), _matrix(points["vector"]) + 0.0
            # Equal vectors are one point with a list of ids, of which the first k + 1 can matter.
            _, first, point_of = np.unique(vectors.view(f"V{8 * vectors.shape[1]}"), return_index=True, return_inverse=True)
            order = np.argsort(first)
            point_of = np.argsort(order)[point_of.ravel()]
            by_point = np.argsort(point_of, kind="stable")
            bounds = np.append(0, np.cumsum(np.bincount(point_of)))
            tree = VantageTree(vectors[first[order]])
            query_ids, asked = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
            rows, _ = tree.search(asked, k + 1, factor)
            for query, vector, found in zip(query_ids, asked, rows, strict=True):
                found = found[found >= 0]
                scores = (tree.points[found] * vector).sum(axis=1)
                own = [by_point[bounds[p] : min(bounds[p + 1], bounds[p] + k + 1)] for p in found]
                near, scores = ids[np.concatenate(own)], np.repeat(scores, [len(x) for x in own])
                other = near != query
                near, scores = near[other], scores[other]
                best = np.lexsort((near, -scores))[:k]
                for column, values in zip(result, (np.full(len(best), query), near[best], scores[best]), strict=True):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({n: np.concatenate([*c, np.zeros(0, t)]).astype(t) for n, c, t in zip(("query_id", "vec_id", "score"), result, kinds, strict=True)})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    shard_rows: int = 8192,
    query_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k vectors with the largest inner product with each query: (query_id, rank, vec_id, score).

    Both tables have an integer id and an array of numbers. Ties go to the
    smaller id, a query never finds its own id, and fewer rows are returned if
    there are fewer candidates. Null, empty or all-zero vectors, and those with
    null or non-finite components, take no part; neither do null ids. Of rows
    that repeat an id the smallest vector counts. Vectors meet only others of
    their own length. Extra columns are ignored.

    Vectors are dealt by hash into shards of about ``shard_rows`` and queries
    into blocks of about ``query_rows``; a task builds the tree of one shard
    and searches it for one block, so memory stays bounded at any size.
    """
    ship_package(vectors.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        v = F.col("vector")
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & v.isNotNull() & sound & F.exists(v, lambda x: x != 0))
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )

    def parts(table: DataFrame, rows: int) -> int:
        return max(1, -(-table.count() // rows))

    shards, blocks = parts(vectors, shard_rows), parts(queries, query_rows)

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return table.select(
            "vec_id",
            "vector",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
        )

    keys = ("length", "shard", "block")
    found = (
        dealt(usable(vectors), "shard", shards, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(usable(queries), "block", blocks, "shard", shards).groupBy(*keys))
        .applyInArrow(_search_shard(k, factor), "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
