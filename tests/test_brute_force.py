"""Distributed operators checked against brute-force answers on small, odd inputs."""

import random
from shelfwise.models.rank1 import fit_rank1
from shelfwise.operators import prepare as prep
from shelfwise.operators.ordering import number_in_order


def test_number_in_order_matches_a_sort(spark):
    rng = random.Random(7)
    # Made up for the test: repeated, negative and huge keys, a hot key and unicode text.
    keys = [rng.choice([-5, 0, 3, 2**40, 7, 7, 7]) for _ in range(300)] + list(range(50))
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k BIGINT, s STRING").repartition(5)
    got = number_in_order(df, ["k"], "pos", num_partitions=4).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(keys) + 1))
    ordered = sorted(got, key=lambda r: r["pos"])
    assert [r["k"] for r in ordered] == sorted(keys)


def test_dense_index_is_gapless_and_sorted(spark):
    ids = [5, 3, 3, 2**35, -1, 9, 9, 100]
    df = spark.createDataFrame([(i,) for i in ids], "user_id BIGINT").repartition(3)
    got = {r["key"]: r["idx"] for r in prep.dense_index(df, "user_id", reserved=(-1,)).collect()}
    assert got == {-1: 0, 3: 1, 5: 2, 9: 3, 100: 4, 2**35: 5}
    strings = spark.createDataFrame([("b",), ("a",), ("B",), ("é",), ("a",)], "k STRING")
    got_s = {r["key"]: r["idx"] for r in prep.dense_index(strings, "k").collect()}
    assert got_s == {"B": 0, "a": 1, "b": 2, "é": 3}


def test_sample_products_ignores_partitioning_and_popularity(spark):
    rows = [(u, p, 1.0) for p in range(40) for u in range(1 + (p == 0) * 500)]
    df = spark.createDataFrame(rows, "user_id BIGINT, product_id BIGINT, rating DOUBLE")
    a = [r[0] for r in prep.sample_products(df.repartition(2), n=5, seed=42).collect()]
    b = [r[0] for r in prep.sample_products(df.repartition(7), n=5, seed=42).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 5
    assert len(prep.sample_products(df, n=100).collect()) == 40


def _brute_rank1_recs(model, seeds, candidates, k):
    u = {r["user_id"]: r["u"] for r in model.user_factors.collect()}
    v = {r["product_id"]: r["v"] for r in model.product_factors.collect()}
    out = {}
    for user in {s[0] for s in seeds}:
        seen = {p for (uu, p) in seeds if uu == user}
        scored = [(-(u[user] * v[p]), p) for p in candidates if p in v and p not in seen]
        out[user] = [p for _, p in sorted(scored)[:k]]
    return out


def test_rank1_recommendations_match_all_pairs_scoring(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(30), rng.randrange(25), float(rng.choice([1, 2, 3, 4, 5, -1]))) for _ in range(400)]
    # Made up for the test: asking users with positive, negative and mixed seeds.
    seeds = [(1000, 3, 5.0), (1000, 4, 5.0), (1001, 7, -3.0), (1002, 1, 4.0), (1002, 2, 4.0), (1002, 2, 4.0)]
    schema = "user_id BIGINT, product_id BIGINT, rating DOUBLE"
    train = spark.createDataFrame(rows + seeds, schema)
    model = fit_rank1(train)
    seed_df = spark.createDataFrame(seeds, schema)
    candidates = spark.createDataFrame([(p,) for p in range(0, 28)], "product_id BIGINT")
    got = model.recommend_unseen(seed_df.select("user_id"), seed_df.select("user_id", "product_id"),
                                 6, candidates).collect()
    by_user = {}
    for r in sorted(got, key=lambda r: (r["user_id"], r["rank"])):
        by_user.setdefault(r["user_id"], []).append(r["product_id"])
    want = _brute_rank1_recs(model, [(s[0], s[1]) for s in seeds], range(28), 6)
    assert by_user == want


def _brute_als(model, rows, users, candidates, k):
    scored = model.predict(users.crossJoin(candidates)).collect()
    seen = {(r[0], r[1]) for r in rows}
    want = {}
    for r in scored:
        if (r["user_id"], r["product_id"]) not in seen:
            want.setdefault(r["user_id"], []).append((-r["prediction"], r["product_id"]))
    return {u: [p for _, p in sorted(v)[:k]] for u, v in want.items()}
