"""Nearest vectors by a permutation index.

A vector is represented by its nearest pivots, in order.  Inverted files list the
vectors under each of their pivots with the pivot's rank.  A query adds up the
lists of its own pivots, which gives the footrule distance between the two
orders, and only the vectors nearest by that distance are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakshot.llm.shared import saved


class PermutationIndex:
    """Inverted files of one segment of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, prefix: int) -> None:
        self.vectors, self.ids, self.pivots, self.prefix = vectors, ids, pivots, min(prefix, len(pivots))
        # How far a product in single precision can be from the exact one, for a query of length 1.
        self.error = 2 * vectors.shape[1] * np.finfo(np.float32).eps * np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max())
        order = self.order(vectors)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.rows, self.ranks = np.divmod(by_pivot, self.prefix)
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def candidates(self, order: np.ndarray, share: float, least: int) -> np.ndarray:
        """Rows with the smallest footrule distance to a query's pivot order.

        With ranks r and s below the prefix length L, and missing pivots ranked L,
        that distance is L (L + 1) - 2 * sum(L - max(r, s)) over shared pivots.
        """
        common = np.zeros(len(self.vectors), np.int32)
        for rank, pivot in enumerate(order):
            posted = slice(self.starts[pivot], self.starts[pivot + 1])
            common[self.rows[posted]] += self.prefix - np.maximum(self.ranks[posted], rank)
        wanted = min(max(int(share * len(common)), least), len(common))
        return np.argpartition(-common, wanted - 1)[:wanted] if wanted < len(common) else np.arange(len(common))

    def search(self, query: np.ndarray, order: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows of largest inner product among the candidates, and their products in double precision.

        Ties go to the smaller id.  Single precision only rules out rows that cannot
        be among the ``k`` whatever its error.
        """
        rows = self.candidates(order, share, 4 * k)
        if len(rows) > k:
            rough = self.vectors[rows] @ query
            rows = rows[rough >= np.partition(rough, -k)[-k] - 2 * self.error * np.linalg.norm(query.astype(np.float64))]
        exact = np.array([math.fsum(products) for products in self.vectors[rows].astype(np.float64) * query.astype(np.float64)])
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return rows[best], exact[best]


def usable(vector: Column) -> Column:
    """True for vectors with a length above zero and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    pivots: int = 128,
    prefix: int = 32,
    share: float = 0.4,
    segment_rows: int = 16_384,
    query_rows: int = 1_024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest inner product found for each query row.

    Every vector is indexed; ``pivots`` of them, those with the smallest hashes,
    order the index.  Each query visits all segments of ``segment_rows`` vectors
    and compares the ``share`` of each that is nearest by footrule.  Equal vectors
    are indexed once with their ``k`` + 1 smallest ids, which are all that a result
    can name.  Ties go to the smaller id; a query is never its own neighbour.
    Null, zero and non-finite vectors, null ids and vectors whose length isn't the
    most common one take no part; rows that repeat an id and vector count once;
    an empty table gives an empty result.  Only the id and vector are read.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = saved(rows.filter(F.size("v") == (common.n if common else 0)).distinct())
    firsts = Window.partitionBy("v").orderBy("id")
    points = saved(
        rows.select("id", "v").withColumn("nth", F.row_number().over(firsts)).filter(F.col("nth") <= k + 1)
        .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    sample = [r.v for r in points.select("v").orderBy(F.xxhash64("v")).limit(pivots).collect()]
    centres = np.array(sample, np.float32).reshape(len(sample), common.n if common else 0)
    asked = rows.filter("asks").select(F.col("id").alias("query_id"), "v")
    segments, blocks = (max(1, -(-n // size)) for n, size in ((points.count(), segment_rows), (asked.count(), query_rows)))

    spread = points.select("v", "ids", F.pmod(F.xxhash64("v"), F.lit(segments)).cast("int").alias("segment"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sent = asked.select("query_id", "v", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            matrix = lambda table: table.column("v").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            names = left.column("ids").to_pylist()
            index, queries = PermutationIndex(matrix(left), np.array([ids[0] for ids in names]), centres, prefix), matrix(right)
            for query_id, query, order in zip(right.column("query_id").to_pylist(), queries, index.order(queries), strict=True):
                hits = zip(*(x.tolist() for x in index.search(query, order, k + 1, share)), strict=True)
                named = sorted((-score, i) for row, score in hits for i in names[row] if i != query_id)[:k]
                found += [(query_id, i, -score) for score, i in named]
        return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    results = spread.groupBy("segment", "block").cogroup(sent.groupBy("segment", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
