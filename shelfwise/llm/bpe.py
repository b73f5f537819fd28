"""Byte-level BPE encoding and decoding of whole texts, in numpy matrices on the executors.

A text is cut by the split pattern, and each distinct piece is encoded once per
task. Pieces of similar length are laid out as rows of a padded matrix of token
ids. In each round every row merges its leftmost pair of lowest rank, found by
hashed lookup of all neighbouring pairs, and closes the gap; rows without a
mergeable pair leave the matrix. The vocabulary is a file of ranks, a few
hundred kilobytes, read once and broadcast.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import computed_column, replace_column
from shelfwise.session import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = np.int32(2**31 - 1)
# Longer pieces are merged one at a time with a heap, since a row's rounds grow with its length.
MAX_ROW_BYTES = 256
MAX_MATRIX_CELLS = 4_000_000
# Remembered pieces are forgotten together beyond about this much memory.
MAX_REMEMBERED_BYTES = 64_000_000


def read_vocabulary(path: str) -> list[bytes]:
    """Token bytes in rank order from a file of ``base64 rank`` lines."""
    with open(path, "rb") as f:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    if sorted(ranked) != list(range(len(ranked))) or not {bytes([b]) for b in range(256)} <= set(ranked.values()):
        raise ValueError(f"{path}: ranks must run from 0 without gaps and cover all 256 single bytes")
    return [ranked[i] for i in range(len(ranked))]


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id, and rank, of their concatenation."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = [(ids[t[:cut]], ids[t[cut:]], i) for i, t in enumerate(tokens) for cut in range(1, len(t))
                 if t[:cut] in ids and t[cut:] in ids]
        left, right, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        keys = self._key(left, right)
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_PAIR, np.int32)
        todo, slot = np.arange(len(keys)), self._home(keys)
        while todo.size:
            free = np.flatnonzero(self.keys[slot] == -1)
            won = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[won]], self.merged[slot[won]] = keys[todo[won]], merged[todo[won]]
            lost = np.ones(todo.size, bool)
            lost[won] = False
            todo, slot = todo[lost], (slot[lost] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, ``NO_PAIR`` where it is no token or a side is padding (negative)."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), self._key(left, right))
        slot = self._home(keys)
        seen = self.keys[slot]
        out = np.where(seen == keys, self.merged[slot], NO_PAIR)
        open_ = np.nonzero((seen != keys) & (seen != -1) & (keys >= 0))
        while open_[0].size:
            slot_, keys_ = (slot[open_] + 1) & self.mask, keys[open_]
            slot[open_] = slot_
            seen = self.keys[slot_]
            out[open_] = np.where(seen == keys_, self.merged[slot_], NO_PAIR)
            open_ = tuple(axis[(seen != keys_) & (seen != -1)] for axis in open_)
        return out


def merge_rows(ids: np.ndarray, table: PairTable) -> list[np.ndarray]:
    """Merge every row of a matrix of token ids (padded with -1) to its final tokens."""
    done: list[np.ndarray | None] = [None] * len(ids)
    rows = np.arange(len(ids))
    ranks = table.ranks(ids[:, :-1], ids[:, 1:])
    while True:
        best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
        lowest = ranks[np.arange(len(ids)), best] if ranks.shape[1] else np.full(len(ids), NO_PAIR)
        ended = lowest == NO_PAIR
        for i in np.flatnonzero(ended):
            done[rows[i]] = ids[i][ids[i] >= 0]
        if ended.all():
            return done
        ids, ranks, rows, best, lowest = (x[~ended] for x in (ids, ranks, rows, best, lowest))
        each, width = np.arange(len(ids)), ids.shape[1]
        ids[each, best] = lowest
        columns = np.arange(width - 1)
        ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
        ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] > best[:, None]), axis=1)
        if width > 2:
            after = np.minimum(best, width - 3)
            ranks[each, after] = table.ranks(ids[each, after], ids[each, after + 1])
            before = np.maximum(best - 1, 0)
            ranks[each, before] = table.ranks(ids[each, before], ids[each, before + 1])


def merge_long_piece(piece: bytes, ids: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece: a heap of pairs by rank and position over a linked list."""
    parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts):
            rank = ids.get(parts[i] + parts[after[i]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, len(parts[i]) + len(parts[after[i]])))

    for i in range(len(parts)):
        offer(i)
    while heap:
        _, i, size = heapq.heappop(heap)
        if parts[i] is None or after[i] >= len(parts) or len(parts[i]) + len(parts[after[i]]) != size:
            continue
        gone = after[i]
        parts[i], parts[gone], after[i] = parts[i] + parts[gone], None, after[gone]
        if after[i] < len(parts):
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return [ids[part] for part in parts if part is not None]


class Encoder:
    """Encodes texts with one vocabulary, remembering a bounded number of pieces."""

    def __init__(self, tokens: list[bytes], table: PairTable):
        self.table = table
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def _learn(self, pieces: set[str]) -> None:
        if self.remembered > MAX_REMEMBERED_BYTES:
            self.known.clear()
            self.remembered = 0
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            if piece in self.known:
                continue
            raw = piece.encode("utf-8", "surrogatepass")
            self.remembered += 200 + 4 * len(raw)
            if raw in self.ids:
                self.known[piece] = self.ids[raw].to_bytes(4, "little")
            elif len(raw) > MAX_ROW_BYTES:
                self.known[piece] = np.array(merge_long_piece(raw, self.ids), dtype="<u4").tobytes()
            else:
                by_length.setdefault(-(-len(raw) // 4) * 4, []).append((piece, raw))
        for width, bucket in by_length.items():
            step = max(1, MAX_MATRIX_CELLS // width)
            for at in range(0, len(bucket), step):
                part = bucket[at:at + step]
                raw = np.frombuffer(b"".join(r.ljust(width, b"\0") for _, r in part), np.uint8).reshape(-1, width)
                inside = np.arange(width) < np.array([len(r) for _, r in part])[:, None]
                merged = merge_rows(np.where(inside, self.byte_ids[raw], -1), self.table)
                self.known.update((piece, ids.astype("<u4").tobytes()) for (piece, _), ids in zip(part, merged))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.pattern.findall(text) for text in texts]
        self._learn(set().union(*pieces))
        return [b"".join(map(self.known.__getitem__, cut)) for cut in pieces]


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``n_tokens`` and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the
    layout of a flat token file. Each match of the split pattern is encoded by
    itself, without special tokens. Null is encoded like an empty text, to no
    tokens. Select the columns to keep beforehand; their names must differ from
    the new ones.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, PairTable(vocabulary)))

    def encoder():
        encode = Encoder(*shared.value).encode

        def apply(texts: list) -> dict[str, pa.Array]:
            tokens = encode([t or "" for t in texts])
            return {"n_tokens": pa.array([len(t) // 4 for t in tokens], pa.int64()), "tokens": pa.array(tokens, pa.binary())}

        return apply

    return replace_column(docs, text, "n_tokens long, tokens binary", encoder)


def decode_tokens(encoded: DataFrame, vocabulary_path: str, tokens: str = "tokens") -> DataFrame:
    """Replace the column ``tokens`` by ``decoded``, the bytes that its ids stand for (null: none)."""
    decode = _decoder(encoded.sparkSession, vocabulary_path)
    return replace_column(encoded, tokens, "decoded binary", lambda: lambda ids: {"decoded": decode(ids)})


def decoded_text(spark: SparkSession, tokens: Column, vocabulary_path: str) -> Column:
    """The bytes that the ids in ``tokens`` stand for, beside the other columns."""
    decode = _decoder(spark, vocabulary_path)
    return computed_column(tokens, "binary", lambda: decode)


def _decoder(spark: SparkSession, vocabulary_path: str) -> Callable[[list], pa.Array]:
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def decode(ids: list) -> pa.Array:
        return pa.array([b"".join(map(shared.value.__getitem__, np.frombuffer(i or b"", "<u4").tolist())) for i in ids], pa.binary())

    return decode


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = vocabulary_path()
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    kept = encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return decode_tokens(kept, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
