"""Hard negatives against scoring every pair, over several shards and blocks, with ties and odd rows."""

import numpy as np
import pytest

from shelfwise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, shard string, rank int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few centers, with many equal ones and one of zeros."""
    draw = np.random.default_rng(7)
    spread = np.repeat(draw.normal(size=(6, 8)), 60, axis=0) + draw.normal(size=(360, 8)) * 0.4
    return np.concatenate([spread, np.repeat(spread[:2], 40, axis=0), np.zeros((1, 8))]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(9000, None, 0, "x", 1), (9001, vectors[0].tolist(), None, "x", 1), (9002, [None] * 8, 0, "x", 1), (9003, [float("nan")] * 8, 0, "x", 1),
           (9004, [float("inf")] * 8, 0, None, None), (None, vectors[0].tolist(), 0, "x", 1)]
    return spark.createDataFrame([(i, v.tolist(), i % 4, "x", 1) for i, v in enumerate(vectors)] + odd, SCHEMA).cache()


def expected(vectors, anchors, positives=5, negatives=10):
    codes, ids = np.floor(256 * vectors.astype(np.float64)).astype(int), np.arange(len(vectors))
    rows = []
    for anchor in anchors:
        score, label = codes @ codes[anchor], ids % 4
        order = np.lexsort((ids, -score))
        for positive in [i for i in order if label[i] == label[anchor] and i != anchor][:positives]:
            hard = [i for i in order if label[i] != label[anchor] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            rows += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard_rows, block_anchors", [(90, 7), (10_000, 1000)])
def test_equals_scoring_every_pair(table, vectors, shard_rows, block_anchors):
    found = mine_hard_negatives(table, table.where("vec_id % 20 = 0"), shard_rows=shard_rows, block_anchors=block_anchors)
    assert sorted(map(tuple, found.collect())) == expected(vectors, range(0, len(vectors), 20))


def test_repeated_rows_count_once(table, vectors):
    few = table.where("vec_id < 60")
    other = few.where("vec_id = 3").selectExpr("vec_id", "embedding", "label + 5 AS label", "shard", "rank")
    found = mine_hard_negatives(few.union(few).union(other), few.where("vec_id IN (0, 20)").union(few.where("vec_id = 20")))
    assert sorted(map(tuple, found.collect())) == expected(vectors[:60], [0, 20])


def test_no_rows(table):
    none = table.where("vec_id < 0")
    assert mine_hard_negatives(none, none).count() == 0
    assert mine_hard_negatives(table, none).count() == 0
    assert mine_hard_negatives(none, table).count() == 0
