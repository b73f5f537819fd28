"""Hard negatives for contrastive training, mined with the threshold algorithm.

The score of a vector is its integer inner product with an anchor. Within a
shard every dimension has a list of the vectors sorted by that component. An
anchor reads all lists side by side, from the top where its own component is
positive and from the bottom where it is negative, and scores each vector when
it first turns up. What the lists read last bounds the score of everything not
yet seen, so reading stops once that bound falls strictly below the last score
needed in every window; equal scores are then all known, and ties are exact.

Shards are built once and stored. Anchors meet them in blocks: first among the
vectors of their own label, which gives their positives, then among all others.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.llm.vectors import matrix

SCALE = 256
# Beyond this, integer scores of long vectors would no longer fit 64 bits.
LARGEST = 1 << 20
SHARD_ROWS = 32_768
BLOCK_ANCHORS = 128
# A first read of this share of each list; each further read goes half as deep again.
FIRST_SHARE = 1 / 16
NONE = np.iinfo(np.int64).min


def codes_of(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64)


class SortedLists:
    """One shard: the codes of its vectors, and per dimension their rows from the smallest code to the largest."""

    def __init__(self, codes: np.ndarray, order: np.ndarray | None = None):
        self.codes = codes
        self.order = np.argsort(codes.T, axis=1, kind="stable").astype(np.uint32) if order is None else order
        # Inner products are exact in a type that holds the product of the largest norms.
        self.norm = np.sqrt((codes.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
        self.typed = {}

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, codes=self.codes.astype(np.min_scalar_type(-1 - int(np.abs(self.codes).max(initial=0)))), order=self.order)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SortedLists:
        with np.load(io.BytesIO(data)) as parts:
            return cls(parts["codes"], parts["order"])

    def among(self, member: np.ndarray) -> np.ndarray:
        """The lists without the rows that are not ``member``."""
        return self.order[member[self.order]].reshape(len(self.order), -1)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        size = self.norm * np.linalg.norm(anchor.astype(np.float64))
        exact = np.float32 if size < 1 << 24 else np.float64 if size < 1 << 53 else np.int64
        if exact not in self.typed:
            self.typed[exact] = self.codes.astype(exact)
        return (self.typed[exact][rows] @ anchor.astype(exact)).astype(np.int64)

    def best(self, lists: np.ndarray, anchor: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int,
             skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all rows read, NONE for the others, and the last score needed in each window.

        A window asks for the ``k`` highest scores from ``lowest`` to ``highest``.
        Every row of ``lists`` that a window needs is read, whatever the order of ties.
        """
        scores, seen = np.full(len(self.codes), NONE), np.zeros(len(self.codes), bool)
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        size, depth, needed = lists.shape[1], 0, lowest
        step = 1 + int(size * FIRST_SHARE)
        while depth < size:
            end = min(size, depth + step)
            met = np.zeros(len(seen), bool)
            met[lists[up, depth:end]] = True
            met[lists[down, size - end:size - depth]] = True
            if not len(up) and not len(down):
                met[lists[0]], end = True, size
            new = np.flatnonzero(met & ~seen)
            seen |= met
            scores[new] = self.scores(new, anchor)
            if skip >= 0:
                scores[skip] = NONE
            known = np.sort(scores[seen])
            last = np.searchsorted(known, highest, side="right") - k
            needed = np.where(last >= 0, np.maximum(known[np.maximum(last, 0)], lowest), lowest)
            bound = (anchor[up] * self.codes[lists[up, end - 1], up]).sum() + (anchor[down] * self.codes[lists[down, size - end], down]).sum()
            if (bound < needed)[lowest <= highest].all():
                break
            depth, step = end, 1 + end // 2
        return scores, needed


def _finite(embedding: Column) -> Column:
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def _build(members: pd.DataFrame) -> pd.DataFrame:
    repeated = members["vec_id"].duplicated(keep=False)
    if repeated.any():
        order = members[repeated].assign(tie=[tuple(v) for v in members.loc[repeated, "embedding"]]).sort_values(["vec_id", "label", "tie"])
        members = pd.concat([members[~repeated], order.drop_duplicates("vec_id").drop(columns="tie")])
    members = members.sort_values("vec_id")
    return pd.DataFrame({"shard": members["shard"].iloc[:1].to_numpy(), "ids": [members["vec_id"].to_numpy()], "labels": [members["label"].to_numpy()],
                         "lists": [SortedLists(codes_of(matrix(members["embedding"]))).to_bytes()]})


def _search(shards: DataFrame, anchors: DataFrame, count: int, blocks: int, find: Callable, schema: str) -> DataFrame:
    """``find(lists, ids, labels, label, anchors)`` for each shard and each label of each block of anchors."""

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            data = shard.iloc[0]
            lists, ids, labels = SortedLists.from_bytes(data["lists"]), np.asarray(data["ids"]), np.asarray(data["labels"])
            for label, asking in block.groupby("label"):
                found += find(lists, ids, labels == label, asking)
        names = [field.split()[0] for field in schema.split(", ")]
        columns = [np.concatenate(column) for column in zip(*found)] if found else [[] for _ in names]
        return pd.DataFrame(dict(zip(names, columns)))

    all_blocks, all_shards = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, count))
    left = shards.select("*", all_blocks.alias("block"))
    right = anchors.select("*", all_shards.alias("shard"), F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block"))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, schema)


def _first(found: DataFrame, keys: list[str], row: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
                        shard_rows: int = SHARD_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables hold vec_id, embedding and label. Components x count as
    floor(256 x), and a row's score is its inner product with the anchor. An
    anchor's positives are its ``positives`` best other rows of the same label.
    For each of them come the ``negatives`` best rows of other labels whose score
    lies from ``lowest`` to ``highest`` per cent of the positive's. Ties go to the
    smaller vec_id; fewer rows are returned only where there are fewer.

    Rows without a label or an id, without a vector, or with a component that is
    null, not finite or beyond 2^20 take no part. Vectors of zeros do. All vectors
    must have one dimension. Of rows that repeat a vec_id, the one with the
    smallest label, then vector, counts. Other columns are ignored. An empty
    table gives no rows.
    """
    def valid(table: DataFrame) -> DataFrame:
        return table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _finite(F.col("embedding"))).select("vec_id", "label", "embedding")

    rows = valid(embeddings)
    asked = valid(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "embedding")).alias("row")).select("anchor_id", "row.*")
    count, blocks = max(1, -(-rows.count() // shard_rows)), max(1, -(-asked.count() // block_anchors))
    label = rows.schema["label"].dataType.simpleString()
    shards = stored(rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")).groupBy("shard").applyInPandas(
        _build, f"shard int, ids array<bigint>, labels array<{label}>, lists binary"), "negative-shards")

    def same_label(lists: SortedLists, ids: np.ndarray, same: np.ndarray, asking: pd.DataFrame) -> list[tuple]:
        found, own_lists = [], lists.among(same)
        everything = np.array([NONE + 1]), np.array([-(NONE + 1)])
        for anchor_id, anchor in zip(asking["anchor_id"], codes_of(matrix(asking["embedding"]))):
            at = min(int(np.searchsorted(ids, anchor_id)), len(ids) - 1)
            scores, needed = lists.best(own_lists, anchor, *everything, positives, skip=at if ids[at] == anchor_id else -1)
            near = np.flatnonzero(scores >= needed[0])
            near = near[np.lexsort((ids[near], -scores[near]))[:positives]]
            found.append((np.full(len(near), anchor_id), ids[near], scores[near]))
        return found

    near = _first(_search(shards, asked, count, blocks, same_label, "anchor_id long, positive_id long, positive_score long"),
                  ["anchor_id"], "positive_id", "positive_score", positives)
    ranges = near.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    paired = stored(asked.join(ranges, "anchor_id"), "negative-anchors")

    def other_labels(lists: SortedLists, ids: np.ndarray, same: np.ndarray, asking: pd.DataFrame) -> list[tuple]:
        found, other_lists = [], lists.among(~same)
        for anchor_id, anchor, positive_ids, positive_scores in zip(
                asking["anchor_id"], codes_of(matrix(asking["embedding"])), asking["positive_ids"], asking["positive_scores"]):
            wanted = np.asarray(positive_scores, np.int64)
            low, high = -(-lowest * wanted // 100), highest * wanted // 100
            scores, needed = lists.best(other_lists, anchor, low, high, negatives)
            for positive_id, score, least, most in zip(positive_ids, wanted, needed, high):
                hard = np.flatnonzero((scores >= least) & (scores <= most))
                hard = hard[np.lexsort((ids[hard], -scores[hard]))[:negatives]]
                found.append((np.full(len(hard), anchor_id), np.full(len(hard), positive_id), ids[hard], np.full(len(hard), score), scores[hard]))
        return found

    hard = _search(shards, paired, count, blocks, other_labels,
                   "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(hard, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
