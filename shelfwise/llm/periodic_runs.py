"""Find periodic runs of words in texts, and collapse them to one period.

A run is a stretch of words that repeats itself: words ``period`` apart are
equal, and it cannot be made longer on either side. The texts of a batch are
laid end to end, with words numbered per text, so that nothing matches across
texts, and sorted into one enhanced suffix array (suffixes, their inverse and
the lengths of common prefixes).

Every boundary between two neighbouring suffixes with a common prefix of
``depth`` words splits an interval of the array in two. Each suffix i of the
smaller half is tested: if i + depth or i - depth lies in the other half, the
words between them stand twice in a row, and the square cannot be shifted to
the right. Shifted to the left as far as it goes, it becomes a run. No tree is
built, and always taking the smaller half keeps the number of tests near
n log n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import chunks

MIN_WORDS = 12
# So many suffixes, or pairs of words, are compared at once.
STEP = 1 << 20

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes, the place of each, and the common prefix of each with the one before it.

    Prefixes are doubled, and only suffixes that still share theirs are sorted again.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.concatenate([[True], symbols[order[1:]] != symbols[order[:-1]]])
    rank, common, length, levels = np.full(count + 1, -1), np.zeros(count, np.int64), 1, []
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    while True:
        levels.append(rank.astype(np.int32))
        open_ = np.flatnonzero(~new | np.concatenate([~new[1:], [False]]))
        if not len(open_):
            break
        rows = order[open_]
        key = rank[rows] * (count + 1) + rank[np.minimum(rows + length, count)] + 1
        by_key = np.argsort(key, kind="stable")
        rows, key = rows[by_key], key[by_key]
        order[open_] = rows
        parted = np.concatenate([[True], key[1:] != key[:-1]])
        found = open_[parted & ~new[open_]]
        new[found] = True
        common[found] = length
        rank[rows] = np.maximum.accumulate(np.where(parted, open_, 0))
        length *= 2
    # Neighbours told apart in one doubling share all of the length before it, and part of what follows.
    for level in range(len(levels) - 2, -1, -1):
        pairs = np.flatnonzero(common >= 2 << level)
        a, b = order[pairs] + common[pairs], order[pairs - 1] + common[pairs]
        same = levels[level][np.minimum(a, count)] == levels[level][np.minimum(b, count)]
        common[pairs[same & (a < count) & (b < count)]] += 1 << level
    return order, rank[:count], common


def _smaller_before(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """The last place before each one with a smaller (or equal) value; 0 must hold the smallest."""
    before = np.maximum(np.arange(len(values)) - 1, 0)
    open_ = np.flatnonzero(values > 0)
    while len(open_):
        at = values[before[open_]]
        open_ = open_[at > values[open_] if or_equal else at >= values[open_]]
        before[open_] = before[before[open_]]
    return before


def _squares(order: np.ndarray, place: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that cannot be shifted to the right."""
    count = len(order)
    low = _smaller_before(common, or_equal=True)
    # The mirrored array starts with a barrier that stands for the end.
    high = count - _smaller_before(np.concatenate([[0], common[::-1]]), or_equal=False)[count - np.arange(count)]
    splits = np.flatnonzero(common)
    low, high, depth = low[splits], high[splits], common[splits]
    left = splits - low <= high - splits
    first, size = np.where(left, low, splits), np.where(left, splits - low, high - splits)
    other_first, other_end = np.where(left, splits, low), np.where(left, high, splits)
    starts, halves = [], []
    total = np.cumsum(size)
    edges = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, STEP), side="left")
    for begin, end in zip(edges, [*edges[1:], len(splits)]):
        own = np.repeat(np.arange(begin, end), size[begin:end])
        nth = np.arange(len(own)) - np.repeat(np.cumsum(size[begin:end]) - size[begin:end], size[begin:end])
        suffix, span = order[first[own] + nth], depth[own]
        for partner in (suffix + span, suffix - span):
            at = place[np.clip(partner, 0, count - 1)]
            hit = (partner >= 0) & (partner < count) & (at >= other_first[own]) & (at < other_end[own])
            starts.append(np.minimum(suffix, partner)[hit])
            halves.append(span[hit])
    return (np.concatenate(starts), np.concatenate(halves)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _shifted(symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """How far to the left each square can be shifted, ``period`` words apart being equal."""
    starts, open_, width = starts.copy(), np.arange(len(starts)), 16
    while len(open_):
        stopped = []
        for part in np.array_split(open_, 1 + len(open_) * width // STEP):
            before = starts[part, None] - 1 - np.arange(width)
            inside = np.maximum(before, 0)
            differs = (before < 0) | (symbols[inside] != symbols[inside + periods[part, None]])
            stopped.append(differs.any(axis=1))
            starts[part] -= np.where(stopped[-1], differs.argmax(axis=1), width)
        open_ = open_[~np.concatenate(stopped)]
        width = min(4 * width, STEP)
    return starts


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of start, length and smallest period of all runs of at least ``min_words`` symbols, by start, then period."""
    if len(symbols) < 2:
        return np.zeros((0, 3), np.int64)
    starts, periods = _squares(*suffix_array(symbols))
    ends, found = starts + 2 * periods, []
    order = np.lexsort((periods, ends))
    starts, periods, ends = starts[order], periods[order], ends[order]
    while len(starts):
        # Of the squares with one end, that with the smallest period comes first; it accounts for its multiples within its run.
        first = np.concatenate([[True], ends[1:] != ends[:-1]])
        group = np.cumsum(first) - 1
        begin, period = _shifted(symbols, starts[first], periods[first]), periods[first]
        found.append(np.stack([begin, ends[first] - begin, period], axis=1))
        rest = ~first & ((periods % period[group] != 0) | (starts < begin[group]))
        starts, periods, ends = starts[rest], periods[rest], ends[rest]
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] >= min_words]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[str | None], min_words: int) -> tuple[list[int], list[np.ndarray], list[str]]:
    """Per text: its number of words, its runs, and its words without repetitions."""
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    numbers, known = [], 0
    for words in split:
        number = {word: known + i for i, word in enumerate(set(words))}
        numbers.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        known += len(number)
    first = np.cumsum([0, *map(len, split)])
    runs = find_runs(np.concatenate(numbers), min_words)
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change) > 0
    edges = np.searchsorted(runs[:, 0], first)
    per_text, kept = [], []
    for i, words in enumerate(split):
        own = runs[edges[i]:edges[i + 1]] - [first[i], 0, 0]
        if len(own):
            words = [words[at] for at in np.flatnonzero(~dropped[first[i]:first[i + 1]])]
        per_text.append(own)
        kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
    return [len(words) for words in split], per_text, kept


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, runs and collapsed for every row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space and compared exactly. ``runs``
    lists start (word number from 0), length and smallest period of every run of
    at least ``min_words`` words and two periods, by start, then period.
    ``collapsed`` is the text's words, joined by one space, without those that
    come after the first period of a run. Null and empty texts have no words, no
    runs and an empty ``collapsed``. Rows that repeat a doc_id, or have none,
    keep their own result rows; other columns are ignored. An empty table gives
    no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column("text")):
                words, runs, kept = _collapse(texts, min_words)
                flat = np.concatenate(runs)
                items = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(RUNS.value_type))
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(words, pa.int64()), pa.ListArray.from_arrays(offsets, items), pa.array(kept)],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {doc_id}, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, that with the smallest start, then period, is named.
    ``exponent_milli`` is its length in thousandths of its period. Texts without
    a run have nulls there.
    """
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"])).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")), 1)
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))))
    best = F.when(F.size("runs") > 0, longest)
    return collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), listed.alias("listed"), "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
