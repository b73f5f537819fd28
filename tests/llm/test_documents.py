"""Corpus operators on small made-up tables with odd rows, against brute force, exact round trips and held-out rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import bpe, language, mixing, preferences, shingle_join, token_files, url_rules, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
ENGLISH = "the and that with this from have they which there would their about could other into than then these some".split()
SPANISH = "que los las por una para con del como pero sus este entre cuando muy sin sobre tambien hasta donde".split()


def _rows(count=240):
    """Made-up prose in two languages; every sixth document is a near copy of the one before."""
    draw, rows = random.Random(3), []
    for i in range(count):
        words = [draw.choice((ENGLISH, SPANISH)[i % 2]) for _ in range(draw.randint(60, 160))]
        if i % 6 == 5:
            words = rows[-1][1].split()[:-1] + ["changed"]
        rows.append((i, " ".join(words), ("en", "es")[(i - (i % 6 == 5)) % 2], f"s{i % 4}", None, "x"))
    return rows + [(9001, None, None, None, None, "x"), (9002, "", "en", "s1", 0, None), (9003, " \t", None, "s1", 2, "x"),
                   (9004, "12 34", "en", "s2", 5, "x"), (9005, "word " * 20_000, "en", "s3", None, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DOCS).cache()


def test_mix_reaches_its_targets_and_repeats(docs):
    plan = mixing.mix_plan(docs).collect()
    assert plan and sorted(plan) == sorted(mixing.mix_plan(docs).collect())
    sizes = {r["doc_id"]: len((r["text"] or "").split()) for r in docs.collect()}
    assert all(r["size"] == sizes[r["doc_id"]] and r["taken"] <= 3 * r["size"] for r in plan)
    taken = {}
    for r in plan:
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert all(abs(words - target) <= max(sizes.values()) for (_, target), words in taken.items())
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_plan(docs.where("doc_id < 0")).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 50)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    # a and c stop at 30 and 300, and the null source, last in order with weight 5, at 150; b takes the rest.
    assert targets == pytest.approx({"a": 30, "b": 680, "c": 300, None: 150})


def test_bpe_equals_the_public_encoder_and_decodes_exactly(spark):
    draw = random.Random(1)
    texts = ["", None, "don't  stop\n\n now", "naïve café 漢字 🙂   x", "a" * 3000, "ab" * 700 + "é" * 400, " " * 50 + "x"]
    texts += ["".join(draw.choice("abcdeé 漢1!'\n\t ") for _ in range(300)) for _ in range(40)]
    path = bpe.vocabulary_path()
    ranks = {token: i for i, token in enumerate(bpe.read_vocabulary(path))}
    public = tiktoken.Encoding("public", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_texts(table, path)
    for row in encoded.collect():
        assert np.frombuffer(row["tokens"], "<u4").tolist() == public.encode_ordinary(texts[row["doc_id"]] or "")
    for row in bpe.decode_tokens(encoded, path).collect():
        assert bytes(row["decoded"]).decode() == (texts[row["doc_id"]] or "")


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, words, percent):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), part[i]) for i in sets}
    assert sum(i != p for i, p in part.items()) >= 40


def test_rows_with_repeated_or_missing_ids_link_by_their_own_texts(spark):
    draw = random.Random(8)
    # Made up for the test: two texts under one id, each with a near copy, and two near copies without an id.
    first, second, third = ([str(draw.random()) for _ in range(80)] for _ in range(3))
    near = [" ".join([*words[:-1], "x"]) for words in (first, second, third)]
    rows = [(5, " ".join(first)), (5, " ".join(second)), (8, near[0]), (9, near[1]), (None, " ".join(third)), (None, near[2]), (12, near[2] + " y")]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(5, 5), (5, 5), (8, 5), (9, 5), (None, 12), (None, 12), (12, 12)], key=repr)


@pytest.mark.parametrize("words", [1, 4])
def test_shingle_hashes_tell_word_runs_apart(words):
    draw = random.Random(1)
    texts = [None, "", " ", "a", "A b", " a\x0b b\t", "\x1c a\x85b  c", "z" * 8, "z" * 9 + " " + "z" * 16, "x" * 300 + " y", "é" * 129]
    texts += ["".join(draw.choice("aB \n\té") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    hashes = {}
    for text, found in zip(texts, shingle_join.shingle_sets(texts, words), strict=True):
        split = (text or "").encode().lower().split()
        runs = {tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set()
        assert len(found) == len(runs)
        assert hashes.setdefault(frozenset(runs), found.tobytes()) == found.tobytes()
    assert len(set(hashes.values())) == len(hashes)
    assert shingle_join.shingle_sets([], words) == []


def test_signatures_are_shared_by_all_similar_sets():
    draw = np.random.default_rng(2)
    scheme = shingle_join.PartEnum(85)
    for size in (7, 12, 13, 40, 200, 1500):
        for _ in range(60):
            common = draw.integers(0, 2**63, size).astype(np.uint64)
            extra = int(size * 15 / 85)
            left = draw.integers(0, extra + 1)
            new = draw.integers(0, 2**63, extra).astype(np.uint64)
            a, b = np.unique(np.append(common, new[:left])), np.unique(np.append(common, new[left:]))
            assert (a == b).all() if len(a) == len(b) and extra == 0 else np.intersect1d(scheme.signatures(a), scheme.signatures(b)).size


def test_language_of_held_out_rows(docs):
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    rows = language.predict_languages(docs.select("doc_id", "lang", "text"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in rows if r["doc_id"] < 9000)
    assert all(r["lang_pred"] == "und" for r in rows if 9001 <= r["doc_id"] <= 9004)
    assert language.train(docs.where("doc_id < 0")).predict("text") == ("und", 0.0)


def test_archive_round_trip(spark, scratch_dir):
    long = "é" * 60
    pages = spark.createDataFrame([(5, "http://a/\r\nX: y", long), (3, None, long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (None, "u", long)],
                                  "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/archive")
    rows = {r["page_id"]: r for r in warc.read_archive(spark, f"{scratch_dir}/archive").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", 3), None: ("revisit", 3), 4: ("response", None), 6: ("response", None), 7: ("response", None)}
    assert rows[5]["payload_digest"] == hashlib.sha256(long.encode()).hexdigest() and rows[5]["payload_bytes"] == 120
    records = {r["page_id"]: bytes(r["record"]) for r in warc.restore_records(spark, f"{scratch_dir}/archive").collect()}
    assert records[5].endswith(b"\r\n\r\n" + long.encode() + b"\r\n\r\n") and b"http://a/%0D%0AX: y\r\n" in records[5]


def test_url_rules_match_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/x", "allow"), ("com", "", "block")]
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in ("A.org", "b.a.org", "c.b.a.org", "xa.org", "z.com", "net", "..org", "")
            for p in ("", "/", "/x", "/x/y/z?q", "/xy#f", "?u=/x")] + [None, "no scheme", "", urls_long()]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(999, urls[3])], "page_id long, url string")
    found = url_rules.filter_pages(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (row["host"] == h or row["host"].endswith("." + h)) and row["path"].startswith(p)]
        assert (row["rule"], row["verdict"]) == (max(fit)[2:] if fit else (None, "allow")), row


def urls_long():
    return "http://" + "a." * 5000 + "org/" + "x" * 50_000


def test_token_counts_across_blocks(spark, scratch_dir):
    draw, end = random.Random(4), 9
    lengths = [draw.choice([0, 1, 5, 70]) for _ in range(60)] + [13]
    ids = [t for n in lengths for t in [1] * n + [end]][:-1]
    os.makedirs(f"{scratch_dir}/tokens")
    for width in (2, 4):
        np.array(ids, f"<u{width}").tofile(f"{scratch_dir}/tokens/one.bin")
        blocks = token_files.read_token_files(spark, f"{scratch_dir}/tokens", block_tokens=16, token_bytes=width)
        counted = token_files.count_document_tokens(blocks, end, width, stretch=3).collect()
        assert sorted((r["document"], r["n_tokens"], r["closed"]) for r in counted) == [(i, n, i < 60) for i, n in enumerate(lengths)]
    assert token_files.count_document_tokens(blocks.where("block < 0"), end, width).count() == 0


def test_written_token_files_hold_every_document(spark, docs):
    encoded = bpe.encode_texts(docs.select("text"), bpe.vocabulary_path())
    counted = token_files.count_document_tokens(token_files.read_token_files(spark, token_files.write_token_files(encoded)))
    assert sorted(r["n_tokens"] for r in counted.collect()) == sorted(r["n_tokens"] for r in encoded.collect())


def test_token_files_may_exceed_two_gigabytes(spark, scratch_dir):
    # Made up for the test: a file of zeros that takes no room on the disk.
    with open(f"{scratch_dir}/large file.bin", "wb") as out:
        out.truncate((1 << 31) + 4)
    blocks = token_files.read_token_files(spark, scratch_dir, block_tokens=1 << 20)
    assert blocks.selectExpr("count(*)", "sum(length(tokens))").first()[:] == (1025, (1 << 31) + 4)


def test_preferences_share_the_prompt(spark):
    turns = "array<struct<role:string,text:string>>"
    made_up = [(1, [("user", "hi"), ("assistant", "yes")], [("user", "hi"), ("assistant", "no")]), (2, [("user", "hi")], [("user", "hi")]), (3, None, [("user", None)])]
    rows = {r["pair_id"]: r for r in preferences.format_preferences(spark.createDataFrame(made_up, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    assert rows[1]["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(s) for s in rows[1]["rejected"]] == [("<|im_start|>assistant\n", False), ("no<|im_end|>\n", True)]
    assert (rows[2]["prompt_turns"], rows[2]["chosen"], rows[3]["prompt_turns"], len(rows[3]["rejected"])) == (1, [], 0, 2)


def test_pipeline_stages_keep_the_columns(spark, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").distinct().collect()}
    assert ids and not ids & {9001, 9002, 9003, 9004} and not any(i % 6 == 5 for i in ids if i < 9000)
