"""Vector search and duplicate detection against brute force, over several shards and odd rows."""

import numpy as np
import pytest

from shelfwise.llm.neighbours import PermutationIndex, nearest_neighbours
from shelfwise.llm.vector_duplicates import START_BEAM, SmallWorld, audited_beam, find_links, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up clusters of near copies among scattered vectors, with repeated ones."""
    draw = np.random.default_rng(5)
    scattered = draw.normal(size=(500, 16))
    near = scattered[:20].repeat(15, axis=0) + draw.normal(size=(300, 16)) * 0.08
    return np.concatenate([scattered, near, near[:10]]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(9001, None, 0, "x"), (9002, [0.0] * 16, 0, "x"), (9003, [float("nan")] * 16, 0, "x"), (9004, [None] * 16, 0, "x"),
           (9005, [float("inf")] * 16, 0, None), (9006, vectors[0].tolist(), None, "x")]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + odd, SCHEMA).cache()


def test_neighbours_match_brute_force_over_several_shards(table, vectors):
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=150, query_rows=10).collect()
    everything = np.concatenate([vectors, vectors[:1]]).astype(np.float64)
    ids = np.array([*range(len(vectors)), 9006])
    hits = 0
    for query in range(0, len(vectors), 20):
        rows = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
        distance = np.sqrt(((everything - everything[query]) ** 2).sum(axis=1))
        assert all(r["score"] == distance[ids == r["vec_id"]][0] for r in rows)
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:5]
        hits += len({r["vec_id"] for r in rows} & set(ids[order].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(vectors), 20))
    assert not {r["vec_id"] for r in found} & {9001, 9002, 9003, 9004, 9005}


def test_few_candidates_and_empty_tables(table):
    three = table.where("vec_id < 3")
    assert nearest_neighbours(three, three).count() == 6
    none = table.where("vec_id < 0")
    assert nearest_neighbours(none, none).count() == 0
    assert near_duplicate_vectors(none).count() == 0


@pytest.mark.parametrize("shard_rows", [120, 20_000])
def test_duplicate_links_and_components_match_brute_force(table, vectors, shard_rows):
    found = {r["vec_id"]: r for r in near_duplicate_vectors(table, shard_rows=shard_rows).collect()}
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    part = np.arange(len(vectors))
    for _ in range(len(vectors)):
        spread = np.minimum(part, np.where(linked, part[None, :], len(part)).min(axis=1))
        if (spread == part).all():
            break
        part = spread
    assert len(found) == len(vectors) + 6
    assert [found[i]["n_links"] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == part.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i in range(9001, 9007))


def test_rare_links_are_found_in_a_poorly_linked_graph():
    draw = np.random.default_rng(3)
    unit = draw.normal(size=(2000, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    # Made up for the test: few links per vector, so that narrow searches end early, and a near copy for one query in fifty.
    graph = SmallWorld(unit.astype(np.float32))
    graph.levels[-1][:, 3:] = -1
    queries = draw.normal(size=(1000, 32))
    queries[4::50] = unit[:1000:50] + draw.normal(size=(20, 32)) * 0.02
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    beam = audited_beam(graph, unit, 0.93)
    assert beam > START_BEAM
    query, row = find_links(graph, unit, queries, np.full(1000, -1), 0.93, beam)
    assert sorted(zip(query.tolist(), row.tolist())) == [(4 + i, i) for i in range(0, 1000, 50)]


def test_of_many_equal_vectors_the_smallest_ids_are_nearest():
    draw = np.random.default_rng(6)
    # Made up for the test: more copies of one vector than a search ranks anew.
    vectors = draw.normal(size=(3000, 16))
    vectors[500:2500] = vectors[500]
    index, ids = PermutationIndex(vectors, draw.normal(size=(64, 16))), np.arange(3000)
    near, distance = index.search(vectors[500], index.permutation(vectors[500:501])[0], ids, 2499, 10)
    assert near.tolist() == list(range(500, 510)) and not distance.any()
