"""Periodic runs of words against a search over all periods."""

import hashlib
import random

from shelfwise.llm.periodic_runs import collapse_runs, summarize_runs


def all_runs(words, least):
    """Every maximal stretch with some period, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(least, 2 * period):
                found.setdefault((at, length), period)
            at = max(end, at) + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_and_collapsed_texts_match_a_full_search(spark):
    # Made-up texts over few words, so that runs overlap and nest.
    draw, texts = random.Random(2), [None, "", " \t\n", "one", "la " * 3000, "a b " * 400 + "a", "a b " * 12]
    for i in range(150):
        words = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(2, 90))]
        texts.append(" \n".join((words[:draw.randint(1, 9)] * 12)[:60] + words if i % 3 else words))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "one", None), (None, "la " * 20, None)], "doc_id long, text string, runs string")
    rows = collapse_runs(table).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split() if row["doc_id"] is not None else [b"la"] * 20
        want = all_runs(words, 12) if len(words) < 500 else [(0, len(set(words)), len(words))]
        assert row["n_words"] == len(words)
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == want
        dropped = {i for start, period, length in want for i in range(start + period, start + length)}
        assert row["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert collapse_runs(table.where("doc_id < 0")).count() == 0


def test_summary_names_the_longest_run(spark):
    table = spark.createDataFrame([(1, "x " + "a b " * 6 + "y " + "c " * 12), (2, "x " + "d " * 30 + "e f " * 8), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in summarize_runs(table).collect()}
    assert rows[1][1:6] == (2, 1, 12, 2, 6000)
    assert rows[2][1:6] == (2, 1, 30, 1, 30000)
    assert rows[3][1:6] == (0, None, None, None, None)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"1,12,2\n14,12,1\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"x a b y c").hexdigest()
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
