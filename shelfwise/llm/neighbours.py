"""Approximate nearest neighbours with a permutation index.

Every vector is represented by its nearest pivots, in order, and posted with
their positions in one inverted file per pivot. A query walks the files of its
own pivots, which adds up the footrule distance between the two orders; the
vectors nearest by footrule are then ranked by their true distance.

The index is cut into shards of bounded size, one per task. Each shard audits
itself: a few queries are also answered by brute force, and the share of
vectors that is ranked anew grows until the audit finds enough true neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import matrix, usable
from shelfwise.session import read_table

# Vectors that serve as pivots, a sample by hash of id, and how many of them represent a vector.
PIVOTS = 256
NEAREST_PIVOTS = 128
SHARD_ROWS = 8192
QUERY_ROWS = 2048
AUDIT_QUERIES = 24
AUDIT_RECALL = 0.97


class PermutationIndex:
    """The inverted files of one shard."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST_PIVOTS):
        self.vectors, self.pivots, self.nearest = vectors, pivots, min(nearest, len(pivots))
        order = self.permutation(vectors)
        rows, position = np.repeat(np.arange(len(vectors)), self.nearest), np.tile(np.arange(self.nearest), len(vectors))
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.rows, self.position = rows[by_pivot], position[by_pivot].astype(np.int32)
        self.edges = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
        self.share = 0.02

    def permutation(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        squared = (self.pivots**2).sum(axis=1) - 2 * vectors @ self.pivots.T
        return np.argsort(squared, axis=1, kind="stable")[:, :self.nearest]

    def by_footrule(self, pivots: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` rows whose pivot orders are nearest to the query's.

        With missing pivots at position n, a shared pivot at positions a and b
        lowers the footrule distance by 2 (n - max(a, b)) against no overlap,
        so the largest sum of n - max(a, b) over the query's files is nearest.
        Ties go to the smaller row.
        """
        shared = np.zeros(len(self.vectors), np.int64)
        for at, pivot in enumerate(pivots):
            file = slice(self.edges[pivot], self.edges[pivot + 1])
            shared[self.rows[file]] += self.nearest - np.maximum(self.position[file], at)
        rows = np.arange(len(shared))
        return np.argpartition(rows - shared * len(shared), count - 1)[:count] if count < len(shared) else rows

    def nearest_rows(self, query: np.ndarray, ids: np.ndarray, own: int, k: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of ``rows``, the k with the smallest Euclidean distance, ties to smaller ids, without the query itself."""
        rows = rows[ids[rows] != own]
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:k]
        return ids[rows[best]], distance[best]

    def search(self, query: np.ndarray, pivots: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        count = min(len(ids), max(8 * k, int(self.share * len(ids))))
        return self.nearest_rows(query, ids, own, k, self.by_footrule(pivots, count))

    def audit(self, queries: np.ndarray, owns: np.ndarray, ids: np.ndarray, k: int) -> None:
        """Double the share of vectors ranked anew until a sample of queries finds its true neighbours."""
        pivots, everything = self.permutation(queries), np.arange(len(ids))
        true = [set(self.nearest_rows(q, ids, own, k, everything)[0]) for q, own in zip(queries, owns)]
        while self.share < 1:
            found = [len(t & set(self.search(q, p, ids, own, k)[0])) for q, p, own, t in zip(queries, pivots, owns, true)]
            if sum(found) >= AUDIT_RECALL * sum(map(len, true)):
                return
            self.share *= 2


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` nearest vectors, nearest first.

    Both tables hold vec_id and embedding, of one dimension. ``score`` is the
    Euclidean distance in double precision; ties go to the smaller vec_id. A
    vector is never its own neighbour. Vectors that are null or zero or hold
    null or non-finite components take no part on either side. Queries get
    fewer rows only where there are fewer candidates.
    """
    columns = [F.col("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    indexed = embeddings.where(usable(F.col("embedding"))).select(*columns)
    asked = queries.where(usable(F.col("embedding"))).select(*columns)
    pivots = matrix(pd.Series([r["embedding"] for r in indexed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], dtype=object))
    shards, parts = max(1, -(-indexed.count() // shard_rows)), max(1, -(-asked.count() // query_rows))
    # Both sides need keys of one type, or equal keys are shuffled to different tasks.
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
    left = indexed.select(shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "vec_id", "embedding")
    right = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), part.alias("part"), "vec_id", "embedding")

    def search(members: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(block):
            members, block = members.sort_values("vec_id"), block.sort_values("vec_id")
            index, ids = PermutationIndex(matrix(members["embedding"]), pivots), members["vec_id"].to_numpy()
            vectors, owns = matrix(block["embedding"]), block["vec_id"].to_numpy()
            audited = np.argsort(pd.util.hash_array(owns), kind="stable")[:AUDIT_QUERIES]
            index.audit(vectors[audited], owns[audited], ids, k)
            for query, order, own in zip(vectors, index.permutation(vectors), owns):
                near, distance = index.search(query, order, ids, own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": distance}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    per_shard = left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return per_shard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all embeddings."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
