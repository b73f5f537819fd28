"""Exact n-gram Jaccard join of documents with PartEnum signatures.

A document is the set of its word n-grams, as 64-bit hashes. Documents with
equal sets are one node. Nodes are joined by signatures: sizes are cut into
bands; within a band the similarity bounds the number of elements in which two
similar sets differ; the hash domain is partitioned so finely that some part
differs in at most one element; and that part is cut in three, of which two
must be equal. The signatures of a set are therefore the hashes of every two
thirds of every part, and sufficiently similar sets share at least one.

The nodes of one signature are not paired with each other. Each is compared
with the signature's smallest node first, then with another one that differs
from signature to signature. That connects nearly all of a large group of near
copies at a cost in proportion to its signatures. Only then are nodes compared
with all others of a signature, across components alone. A parity sketch, one
or two bits per element, gives a lower bound on the number of elements in which
two sets differ; pairs that it rules out are never formed, and the rest are
verified on the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import chunks, small, stored
from shelfwise.llm.components import connected_components
from shelfwise.session import read_table

BAND_RATIO = 1.5
# The nodes of a signature are compared in lots of about this many.
LOT_NODES = 4096
# Sketches are compared by their first words before they are compared in full.
FIRST_WORDS = 16
# Words of more bytes than this are hashed one by one.
LONG_WORD = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the first 0 to 8 bytes of a little-endian block.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on short arrays a sort takes an eighth of the time of ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def _word_ids(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, one text after the other, and each text's number of words.

    Words are runs of non-white-space (ASCII), with A-Z lower-cased. They are
    hashed together, eight bytes of each at a time; the few very long ones
    are hashed one by one.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    joined = b" ".join([b"", *encoded, b" " * 8])
    codes = np.frombuffer(joined, np.uint8)
    space = (codes == 32) | (codes - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    hashes = lengths.astype(np.uint64)
    windows, offset = np.lib.stride_tricks.sliding_window_view(codes, 8), 0
    open_ = np.flatnonzero(lengths <= LONG_WORD)
    while len(open_):
        left = lengths[open_] - offset
        block = windows[starts[open_] + offset].view("<u8").ravel() & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[open_] = _mixed(_mixed(hashes[open_] + block))
        open_, offset = open_[left > 8], offset + 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = joined[starts[i]:starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return hashes, np.diff(np.searchsorted(starts, text_ends, side="right"), prepend=0)


def _runs(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes."""
    mixed = np.full(max(len(ids) - size + 1, 0), size, np.uint64)
    for i in range(size):
        mixed = _mixed(mixed + ids[i:i + len(mixed)])
    return mixed


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams.

    A text with fewer words than an n-gram is one element; one without words,
    or null, is the empty set.
    """
    ids, counts = _word_ids(texts)
    runs, sets, start = _runs(ids, words), [], 0
    for count in counts.tolist():
        if count >= words:
            sets.append(_distinct(runs[start:start + count - words + 1]))
        else:
            sets.append(_runs(ids[start:start + count], count)[:min(count, 1)])
        start += count
    return sets


def set_key(elements: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int.from_bytes(hashlib.blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity_sketch(elements: np.ndarray, fine: bool = False) -> np.ndarray:
    """Whether the number of elements in each of 2^k >= n cells is odd, as 64-bit words.

    A fine sketch has twice the cells.
    """
    cells = 1 << max(6, int(len(elements) - 1).bit_length()) + fine
    odd = np.bincount(elements & np.uint64(cells - 1), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


class PartEnum:
    """Signatures such that sets with a Jaccard similarity of at least ``percent`` share one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(int(self.starts[-1] * max(BAND_RATIO, 100 / percent)) + 1)

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """The set's signatures in its own size band, and in the next if similar sets may lie there."""
        size = len(elements)
        band = int(np.searchsorted(self.starts, size, side="right")) - 1
        found = []
        if size:
            found.append(self._in_band(elements, band))
            if size * 100 // self.percent >= self.starts[band + 1]:
                found.append(self._in_band(elements, band + 1))
        return _distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def _in_band(self, elements: np.ndarray, band: int) -> np.ndarray:
        largest = self.starts[band + 1] - 1
        differing = 2 * largest * (100 - self.percent) // (100 + self.percent)
        if differing == 0:  # only equal sets are similar, and those are one node already
            return np.zeros(0, np.int64)
        # Of all parts, at most differing // 2 differ in two elements or more; the spare ones allow for blanks.
        spare = 1 + differing // 24
        parts = differing // 2 + 1 + spare
        place = ((elements >> np.uint64(32)) * np.uint64(3 * parts)) >> np.uint64(32)
        edges = np.searchsorted(place, np.arange(3 * parts + 1, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(elements))])
        thirds = (sums[edges[1:]] - sums[edges[:-1]]).reshape(parts, 3)
        counts = np.diff(edges).reshape(parts, 3)
        pairs = thirds.sum(axis=1, keepdims=True) - thirds
        blank = counts.sum(axis=1, keepdims=True) == counts
        label = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(band << 40)
        hashed = _mixed(pairs + _mixed(label + np.uint64(1)))
        # Similar sets agree on more parts than a set may leave blank, so blanks are needed only by sets beyond that.
        if np.count_nonzero(blank.any(axis=1)) <= spare:
            hashed = hashed[~blank]
        return hashed.ravel().view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], list]]:
    for batch in batches:
        for start, texts in chunks(batch.column("text")):
            yield [batch.column(c).slice(start, len(texts)) for c in ("doc_id", "text_hash")], texts


def _measure(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, and the key and sketch of each document's set; an empty set has neither."""

    def measure(batches):
        for ids, texts in _texts(batches):
            sets = shingle_sets(texts, words)
            yield pa.RecordBatch.from_arrays([
                *ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "text_hash", "n_shingles", "set_key", "sketch"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        measure, "doc_id long, text_hash long, n_shingles long, set_key long, sketch array<bigint>")


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """signature and node (the set's key) for every signature of every document's set, once for equal sets of one task."""

    def sign(batches):
        scheme, seen = PartEnum(percent), set()
        for batch in batches:
            for _, texts in chunks(batch.column("text")):
                nodes, signatures = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for elements in shingle_sets(texts, words):
                    if len(elements) and (key := set_key(elements)) not in seen:
                        seen.add(key)
                        signatures.append(scheme.signatures(elements))
                        nodes.append(np.full(len(signatures[-1]), key))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signatures)), pa.array(np.concatenate(nodes))], names=["signature", "node"])

    return docs.select("text").mapInArrow(sign, "signature long, node long")


def _shared_signatures(signed: DataFrame) -> DataFrame:
    """Signature, its smallest node (``lead``) and another node, for signatures of two or more nodes.

    Nearly all signatures belong to one node. They are dealt out once, straight
    from the texts, and dropped by a hash aggregate; the few that are left form
    the hash table of the join, so the many are neither stored nor sorted.
    """
    # Filters that the join would add to one side only: with them on both, both read the same shuffle.
    posted = signed.where("signature IS NOT NULL AND node IS NOT NULL").repartition("signature")
    leads = posted.groupBy("signature").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead <> last")
    return posted.join(leads.drop("last").hint("shuffle_hash"), "signature").where("node <> lead").distinct()


def _parity_distance(a: Column, b: Column) -> Column:
    """In how many cells two sketches differ, after folding the longer one to the shorter one's length."""
    def folded(x: Column, y: Column) -> Column:
        half = F.greatest((F.size(x) / 2).cast("int"), F.lit(1))
        return F.when(F.size(x) > F.size(y), F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda i, j: i.bitwiseXOR(j))).otherwise(x)

    apart = F.zip_with(folded(a, b), folded(b, a), lambda i, j: F.bit_count(i.bitwiseXOR(j)))
    return F.aggregate(apart, F.lit(0), lambda total, i: total + i)


def _may_link(percent: int) -> Column:
    """False for pairs (a, b) that differ too much by size or by sketch."""
    most = F.floor((F.col("a_size") + F.col("b_size")) * (100 - percent) / (100 + percent))
    return (F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent) & (
        _parity_distance(F.col("a_sketch"), F.col("b_sketch")) <= most)


def _per_set(keys: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, column: str, function: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """set_key and ``column``, an array of 64-bit integers that ``function`` makes of each wanted set, from one text per set."""
    wanted = keys.join(nodes, "set_key").select(F.col("row.doc_id").alias("wanted_id"), F.col("row.text_hash").alias("wanted_hash"), "set_key")

    def run(batches):
        for batch in batches:
            for start, texts in chunks(batch.column("text")):
                made = function(shingle_sets(texts, words))
                offsets = np.concatenate([[0], np.cumsum([len(m) for m in made])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("set_key").slice(start, len(texts)), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.concatenate(made).view(np.int64)))], names=["set_key", column])

    # A repeated or missing doc_id does not name one text, so the text's hash must agree as well.
    same_text = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.xxhash64("text") == F.col("wanted_hash"))
    texts = docs.select("doc_id", "text").join(small(stored(wanted, "shingle-nodes")), same_text)
    return stored(texts.select("set_key", "text").mapInArrow(run, f"set_key long, {column} array<bigint>").dropDuplicates(["set_key"]), "shingle-sets")


def _similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int, words: int) -> DataFrame:
    """Of pairs of nodes (a, b, a_size, b_size), those whose whole sets are similar enough."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets = _per_set(keys, docs, nodes, words, "shingles", lambda sets: sets)
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
            .where(common * 100 >= (F.col("a_size") + F.col("b_size") - common) * percent).select("a", "b"))


def _side(about: DataFrame, name: str) -> DataFrame:
    return about.toDF(name, f"{name}_size", f"{name}_sketch", f"{name}_part")


def _compared(pairs: DataFrame, about: DataFrame, condition: Column) -> DataFrame:
    return (pairs.distinct().join(_side(about, "a"), "a").join(_side(about, "b"), "b").where(condition)
            .select("a", "b", "a_size", "b_size"))


def _with_lead(shared: DataFrame, about: DataFrame, condition: Column) -> DataFrame:
    """Each node with the smallest node of each of its signatures."""
    return _compared(shared.select(F.col("lead").alias("a"), F.col("node").alias("b")), about, condition)


def _with_another(shared: DataFrame, about: DataFrame, condition: Column) -> DataFrame:
    """Each node with one that is drawn anew for each signature, where the two are not connected yet."""
    drawn = F.first("node").over(Window.partitionBy("signature").orderBy(F.xxhash64("node", "signature")))
    pairs = shared.select("node", drawn.alias("drawn")).where("node <> drawn")
    return _compared(pairs.select(F.least("node", "drawn").alias("a"), F.greatest("node", "drawn").alias("b")), about, condition)


def _first_words(offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The first words of each sketch, then those of each sketch folded to half its length, padded with zeros."""
    place, widths = np.arange(FIRST_WORDS), np.diff(offsets)[:, None]
    at, half = offsets[:-1, None] + place, widths // 2
    whole = words[np.minimum(at, len(words) - 1)]
    upper = words[np.minimum(at + half, len(words) - 1)]
    return np.concatenate([np.where(place < widths, whole, np.uint64(0)), np.where(place < half, whole ^ upper, np.uint64(0))])


def _distance(a: np.ndarray, b: np.ndarray) -> int:
    """In how many cells two sketches differ, after folding the longer one to the shorter one's length."""
    width = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def _pairs_of_groups(rows: pa.RecordBatch, ends: np.ndarray, percent: int) -> pa.RecordBatch:
    """Pairs of ``rows`` of one group that are not connected yet and may link; ``ends`` is where each row's group ends.

    All groups are compared at once: every row with the next one, then every
    row with the one after that, as far as its group reaches.
    """
    key, size, part, low, high, lot = (rows.column(c).to_numpy() for c in ("set_key", "size", "part", "low", "high", "lot"))
    sketches = rows.column("sketch")
    words, offsets = sketches.values.to_numpy().view(np.uint64), sketches.offsets.to_numpy()
    first, widths = _first_words(offsets, words), np.diff(offsets)
    left, step, found = np.arange(len(key)), 0, [np.zeros((2, 0), np.int64)]
    while len(left):
        step += 1
        left = left[left + step < ends[left]]
        right = left + step
        most = (size[left] + size[right]) * (100 - percent) // (100 + percent)
        open_ = (part[left] != part[right]) & ((low[left] == high[left]) | (lot[left] != lot[right])) & (
            np.minimum(size[left], size[right]) * 100 >= np.maximum(size[left], size[right]) * percent)
        a, b, most = left[open_], right[open_], most[open_]
        apart = first[a + len(key) * (widths[a] > widths[b])] ^ first[b + len(key) * (widths[b] > widths[a])]
        near = np.bitwise_count(apart).sum(axis=1, dtype=np.int64) <= most
        a, b, most = a[near], b[near], most[near]
        whole = [_distance(words[offsets[i]:offsets[i + 1]], words[offsets[j]:offsets[j + 1]]) <= m
                 for i, j, m in zip(a.tolist(), b.tolist(), most.tolist())]
        found.append(np.stack([a, b])[:, np.array(whole, bool)])
    a, b = np.concatenate(found, axis=1)
    a, b = np.where(key[a] < key[b], a, b), np.where(key[a] < key[b], b, a)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key[a], key[b], size[a], size[b])], names=["a", "b", "a_size", "b_size"])


def _pairs_within(posted: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b, a_size, b_size) of one signature in ``posted`` that are not connected yet and may link.

    The nodes of a very common signature are dealt into ``n_lots`` lots, and
    every two lots meet in a group of their own, so no task needs to hold more
    than two lots at a time.
    """
    lot = F.pmod(F.xxhash64("set_key"), F.col("n_lots"))
    dealt = posted.withColumn("lot", lot).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_lots") - 1)))
    group = ["signature", "low", "high"]
    dealt = dealt.select("signature", F.least("lot", "other").alias("low"), F.greatest("lot", "other").alias("high"), "lot", "set_key", "size", "part", "sketch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            last = group_ends(rows)
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(last, rows.num_rows))
            if whole:
                yield _pairs_of_groups(pa.concat_batches([rows.slice(0, whole)]), last[:whole], percent)
            rest = rows.slice(whole)
        if rest is not None:
            yield _pairs_of_groups(pa.concat_batches([rest]), group_ends(rest), percent)

    def group_ends(rows: pa.RecordBatch) -> np.ndarray:
        keys = np.stack([rows.column(c).to_numpy() for c in group])
        edges = np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, rows.num_rows)
        return np.repeat(edges, np.diff(edges, prepend=0))

    pairs = dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long, a_size long, b_size long")
    return pairs.distinct()


def _with_all(shared: DataFrame, about: DataFrame, percent: int, sharpen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All pairs of one signature that are not connected yet and may link.

    ``sharpen`` gives fine sketches of chosen nodes. Near misses that a coarse
    sketch lets pass would come up once for every signature they share.
    """
    posted = shared.join(about, shared["node"] == about["set_key"]).select("signature", "set_key", "size", "part")
    mixed = posted.groupBy("signature").agg(
        F.min("part").alias("least"), F.max("part").alias("most"), F.ceil(F.count(F.lit(1)) / LOT_NODES).alias("n_lots")).where("least <> most")
    # The smallest node was compared with every other one already; the rest are compared with each other.
    open_ = stored(posted.join(mixed.select("signature", "n_lots"), "signature"), "shingle-open")
    return _pairs_within(open_.join(sharpen(open_.select("set_key").distinct()), "set_key"), percent)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` per cent. ``component_id`` is the smallest
    doc_id reachable by links, the document itself included. Documents without
    words link with nothing. Rows that repeat a doc_id, or have none, are compared
    by their own texts and keep their own result rows; a group without any doc_id
    has no component_id. An empty table gives no rows.
    """
    measured = stored(_measure(docs, words), "shingle-counts")
    nodes = stored(measured.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "shingle-nodes")
    shared = stored(_shared_signatures(_signed(docs, words, percent)), "shingle-signatures")

    def sharpen(keys: DataFrame) -> DataFrame:
        return _per_set(keys, docs, nodes, words, "sketch", lambda sets: [parity_sketch(elements, fine=True) for elements in sets])

    unconnected = _may_link(percent) & (F.col("a_part") != F.col("b_part"))
    part_of = None
    for candidates in (partial(_with_lead, condition=unconnected), partial(_with_another, condition=unconnected),
                       partial(_with_all, percent=percent, sharpen=sharpen)):
        parts = nodes.withColumn("part", F.col("set_key")) if part_of is None else nodes.join(
            part_of.toDF("set_key", "part"), "set_key", "left").withColumn("part", F.coalesce("part", "set_key"))
        about = parts.select("set_key", F.col("n_shingles").alias("size"), "sketch", "part")
        pairs = stored(candidates(shared, about), "shingle-pairs")
        if not pairs.isEmpty():
            links = _similar(pairs, docs, nodes, percent, words)
            # What is connected already goes in as one link per node.
            part_of = connected_components(links if part_of is None else links.unionByName(part_of.toDF("a", "b")))
    if part_of is None:
        return measured.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))

    grouped = nodes.join(part_of.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("set_key", "component_id"), "shingle-components")
    return measured.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal documents: sets of 4-word shingles with a similarity of at least 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)
