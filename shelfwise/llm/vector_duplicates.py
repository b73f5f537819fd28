"""Near-duplicate embeddings: a navigable small-world graph per shard, queried by every vector.

Equal vectors are collapsed first. The rest are cut into shards of bounded size
within each label, and one hierarchical graph is built and stored per shard.
Every vector then queries every shard of its label. A search keeps a beam of
the nearest vectors seen; a beam that ends up full of links is widened, and so
are all beams of a shard until an audit passes. The audit plants links: changed
copies of members must lead back to them, so it has something to find where
links are rare. Links are verified by cosine in double precision, counted where
they are found, and reduced to a spanning forest, so a group of copies never
leaves a task as pairs.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.llm.components import connected_components
from shelfwise.llm.vectors import matrix, usable
from shelfwise.session import read_table

SHARD_ROWS = 20_000
NEIGHBOURS = 16
BUILD_BEAM = 48
LEVEL_SHARE = 16
BLOCK = 256
START_BEAM = 32
AUDIT_QUERIES = 64


def _diverse(center: np.ndarray, candidates: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` neighbours per row of ``candidates`` (nearest first, -1 for none).

    A candidate nearer to a chosen neighbour than to the center is passed over
    while others remain, so that links lead out of dense groups as well.
    """
    chosen = np.full((len(candidates), count), -1, np.int32)
    for at in range(0, len(candidates), BLOCK):
        near = candidates[at:at + BLOCK]
        points = vectors[near]
        own = np.einsum("bcd,bd->bc", points, center[at:at + BLOCK])
        between = points @ points.transpose(0, 2, 1)
        closest = np.full(near.shape, -np.inf, np.float32)
        kept = np.zeros(near.shape, bool)
        for c in range(near.shape[1]):
            kept[:, c] = (near[:, c] >= 0) & (closest[:, c] <= own[:, c])
            closest = np.where(kept[:, c, None], np.maximum(closest, between[:, :, c]), closest)
        order = np.argsort(np.where(kept, 0, np.where(near >= 0, 1, 2)), axis=1, kind="stable")[:, :count]
        chosen[at:at + BLOCK, :order.shape[1]] = np.take_along_axis(near, order, axis=1)
    return chosen


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.levels = levels or []
        if levels is None:
            sizes = [len(vectors)]
            while sizes[-1] > BLOCK:
                sizes.append(-(-sizes[-1] // LEVEL_SHARE))
            for size, start in zip(reversed(sizes), [0, *reversed(sizes[1:])]):
                self._add_level(size, start)

    def _add_level(self, size: int, above: int) -> None:
        """Link the first ``size`` vectors; the ``above`` first ones, which the level above holds, come first."""
        links = np.full((size, 2 * NEIGHBOURS), -1, np.int32)
        self.levels.append(links)
        at = 0
        while at < size:
            end = min(size, at + BLOCK) if at >= above else min(above, at + BLOCK)
            new = np.arange(at, end)
            if at < above or at == 0:
                pool = np.arange(end)
                near = self._ranked(new, np.broadcast_to(pool, (len(new), end)))
            else:
                found, _ = self.search(self.vectors[new], BUILD_BEAM)
                near = self._ranked(new, np.concatenate([found, np.broadcast_to(new, (len(new), len(new)))], axis=1))
            links[new, :NEIGHBOURS] = _diverse(self.vectors[new], near, self.vectors, NEIGHBOURS)
            self._link_back(links, new)
            at = end

    def _ranked(self, rows: np.ndarray, pool: np.ndarray) -> np.ndarray:
        """For each row its nearest candidates from ``pool``, nearest first, without itself."""
        near = np.einsum("bd,bcd->bc", self.vectors[rows], self.vectors[pool])
        near = np.where((pool < 0) | (pool == rows[:, None]), -np.inf, near)
        order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM]
        return np.where(np.isinf(np.take_along_axis(near, order, axis=1)), -1, np.take_along_axis(pool, order, axis=1)).astype(np.int32)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Give the chosen neighbours of ``new`` links back, choosing anew where a vector has too many."""
        to = links[new, :NEIGHBOURS].ravel()
        origin = np.repeat(new, NEIGHBOURS)[to >= 0]
        to = to[to >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[to], self.vectors[origin]), to))
        to, origin = to[order], origin[order]
        touched, start = np.unique(to, return_index=True)
        place = np.arange(len(to)) - np.repeat(start, np.diff([*start, len(to)]))
        incoming = np.full((len(touched), 2 * NEIGHBOURS), -1, np.int32)
        nearest = place < incoming.shape[1]
        incoming[np.searchsorted(touched, to[nearest]), place[nearest]] = origin[nearest]
        pool = np.concatenate([links[touched], incoming], axis=1)
        pool.sort(axis=1)
        pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
        links[touched] = _diverse(self.vectors[touched], self._ranked(touched, pool), self.vectors, links.shape[1])

    def search(self, queries: np.ndarray, beam: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The rows and cosines of up to ``beam`` near vectors per query, from the top level down.

        ``known`` may name a row (or -1) per query from which the lowest level starts as well.
        """
        entry = np.zeros((len(queries), 1), np.int32)
        for links in self.levels[:-1]:
            entry, _ = self._walk(queries, links, entry, 8)
        if known is not None:
            entry = np.concatenate([np.where((entry == known[:, None]), -1, entry), known[:, None]], axis=1)
        return self._walk(queries, self.levels[-1], entry, beam)

    def _walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the nearest vectors not yet followed, until each beam has followed all it holds."""
        count, each = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), bool)
        seen[each, entry] = True
        rows = np.full((count, beam), -1, np.int32)
        rows[:, :entry.shape[1]] = entry[:, :beam]
        near = np.where(rows >= 0, np.einsum("bd,bcd->bc", queries, self.vectors[rows]), -np.inf)
        followed = rows < 0
        active = np.arange(count)
        while active.size:
            waiting = np.where(followed[active], -np.inf, near[active])
            step = np.argpartition(-waiting, min(3, beam - 1), axis=1)[:, :4]
            step_rows = np.where(np.take_along_axis(waiting, step, axis=1) > -np.inf, np.take_along_axis(rows[active], step, axis=1), -1)
            np.put_along_axis(followed_ := followed[active], step, True, axis=1)
            found = np.where(step_rows[:, :, None] >= 0, links[step_rows], -1).reshape(len(active), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found = np.where(seen[active[:, None], found], -1, found)
            seen[active[:, None], found] = True
            close = np.where(found >= 0, np.einsum("bd,bcd->bc", queries[active], self.vectors[found]), -np.inf)
            all_near = np.concatenate([near[active], close], axis=1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, best, axis=1)
            rows[active] = np.take_along_axis(np.concatenate([rows[active], found], axis=1), best, axis=1)
            followed[active] = np.take_along_axis(np.concatenate([followed_, found < 0], axis=1), best, axis=1)
            active = active[~followed[active].all(axis=1)]
        return rows, near

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, *self.levels)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, vectors: np.ndarray, data: bytes) -> SmallWorld:
        with np.load(io.BytesIO(data)) as levels:
            return cls(vectors, [levels[name] for name in levels.files])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def audited_beam(graph: SmallWorld, exact: np.ndarray, threshold: float) -> int:
    """The first beam with which the graph finds planted links, so that links that are rare are not missed unnoticed.

    A sample of members is turned in random directions, nearly as far as a link
    allows. Each changed copy must lead back to its member, from the top of the
    graph. ``exact`` are the members as unit vectors in double precision.
    """
    members = np.linspace(0, len(exact) - 1, min(AUDIT_QUERIES, len(exact))).astype(int)
    aside = np.random.default_rng(0).normal(size=(len(members), exact.shape[1]))
    aside -= np.einsum("ij,ij->i", aside, exact[members])[:, None] * exact[members]
    cosine = threshold + (1 - threshold) / 20
    planted = cosine * exact[members] + np.sqrt(1 - cosine**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    beam = START_BEAM
    while beam < len(exact):
        query, row = find_links(graph, exact, planted, np.full(len(members), -1), threshold, beam)
        if np.count_nonzero(row == members[query]) == len(members):
            break
        beam *= 2
    return beam


def find_links(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, known: np.ndarray, threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (query, row) with a cosine of at least ``threshold``.

    Queries whose beam ends up holding nothing but links are searched again with
    wider ones. For these few, the whole graph is read once that is cheaper than
    a beam of an eighth of it. ``exact`` and ``queries`` are unit vectors in
    double precision, in which every link is verified.
    """
    links, todo, first = [(np.zeros(0, int), np.zeros(0, int))], np.arange(len(queries)), beam
    while todo.size:
        wider = [np.zeros(0, int)]
        for at in range(0, len(todo), BLOCK):
            part = todo[at:at + BLOCK]
            if beam > first and 8 * beam >= len(exact):
                query, row = np.nonzero(queries[part] @ exact.T >= threshold)
            else:
                rows, near = graph.search(queries[part].astype(np.float32), beam, known[part])
                full = near.min(axis=1) >= threshold - 1e-4
                wider.append(part[full])
                part, rows = part[~full], rows[~full]
                query, row = _verified(queries[part], exact, rows, threshold)
            links.append((part[query], row))
        todo = np.concatenate(wider)
        beam *= 4
    return tuple(np.concatenate(side) for side in zip(*links))


def _verified(queries: np.ndarray, exact: np.ndarray, rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    query, place = np.nonzero(rows >= 0)
    row = rows[query, place]
    linked = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 100_000]], exact[row[i:i + 100_000]]) >= threshold
                             for i in range(0, len(row), 100_000)] or [np.zeros(0, bool)])
    return query[linked], row[linked]


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of each node's component, for links between nodes 0 to size - 1."""
    root = np.arange(size)
    while (open_ := root[a] != root[b]).any():
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding, label).

    Vectors link when their labels are equal and not null and their cosine is at
    least ``threshold``. Vectors that are null or zero or hold null or
    non-finite components link with nothing: 0 links, their own component.
    Equal vectors count as links of one another. All vectors of one label must
    have one dimension.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    # Equal vectors are found by a digest of their components, which is far cheaper to sort and join than arrays.
    twin = F.when(F.col("label").isNotNull() & usable(F.col("embedding")), F.sha2(F.col("embedding").cast("string"), 256))
    valid = rows.withColumn("twin", twin).where("twin IS NOT NULL")
    same = valid.groupBy("label", "twin").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    sizes = same.groupBy("label").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    nodes = stored(same.join(sizes, "label").select("label", "twin", "node", "copies", "embedding", "shards", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int").alias("shard")), "vector-nodes")
    every_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))

    def build(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("node").sample(frac=1, random_state=0)
        exact = _unit(matrix(members["embedding"]))
        graph = SmallWorld(exact.astype(np.float32))
        return pd.DataFrame({"label": [key[0]], "shard": [key[1]], "graph": [graph.to_bytes()], "beam": [audited_beam(graph, exact, threshold)], "nodes": [members["node"].to_numpy()],
                             "copies": [members["copies"].to_numpy()], "vectors": [matrix(members["embedding"]).tobytes()]})

    label = f"label {rows.schema['label'].dataType.simpleString()}"
    graphs = stored(nodes.groupBy("label", "shard").applyInPandas(
        build, f"{label}, shard int, graph binary, beam int, nodes array<bigint>, copies array<bigint>, vectors binary"), "vector-graphs")
    # One block of queries is as large as a shard at most, and meets each graph of its label in a task of its own.
    blocks = nodes.select("label", every_shard.alias("shard"), F.col("shard").alias("block"), "node", "embedding")
    targets = graphs.join(nodes.select("label", "shards").distinct(), "label").select("*", every_shard.alias("block")).drop("shards")

    def query(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"node": [], "links": [], "root": []})
        data = shard.iloc[0]
        members, asking = np.asarray(data["nodes"]), block["node"].to_numpy()
        exact = _unit(np.frombuffer(data["vectors"], np.float64).reshape(len(members), -1))
        graph = SmallWorld.from_bytes(exact.astype(np.float32), data["graph"])
        sorted_members = np.argsort(members)
        place = sorted_members[np.minimum(np.searchsorted(members, asking, sorter=sorted_members), len(members) - 1)]
        known = np.where(members[place] == asking, place, -1)
        a, b = find_links(graph, exact, _unit(matrix(block["embedding"])), known, threshold, int(data["beam"]))
        other = asking[a] != members[b]
        a, b = a[other], b[other]
        ids, where = np.unique(np.concatenate([asking, members]), return_inverse=True)
        root = ids[_forest(where[a], where[len(asking) + b], len(ids))]
        links = np.bincount(a, weights=np.asarray(data["copies"])[b], minlength=len(asking)).astype(np.int64)
        return pd.concat([pd.DataFrame({"node": asking, "links": links, "root": root[where[:len(asking)]]}),
                          pd.DataFrame({"node": members, "links": 0, "root": root[where[len(asking):]]})]).query("links > 0 or node != root")

    found = stored(targets.groupBy("label", "shard", "block").cogroup(blocks.groupBy("label", "shard", "block"))
                   .applyInPandas(query, "node long, links long, root long"), "vector-links")
    part_of = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(part_of, "node", "left")
               .select(F.col("label").alias("of_label"), F.col("twin").alias("of_twin"), F.coalesce("component", "node").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id", "label", twin.alias("twin")).join(counted, (F.col("label") == F.col("of_label")) & (F.col("twin") == F.col("of_twin")), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def deduplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings with equal labels."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
