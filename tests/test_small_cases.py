"""Small hand-built cases with worked-out expectations."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.models.rank1 import fit_rank1
from shelfwise.operators import catalog as cat
from shelfwise.operators import prepare as prep
from shelfwise.plans.buying_behaviour import buying_behaviour
from shelfwise.sources import uploads as up

# Made up for the test: five users, five products, a re-listed product and a name with a comma.
RATINGS = [
    (10, 100, 5.0, 0), (10, 101, 3.0, 1), (10, 102, 4.0, 6), (11, 100, 4.0, 2), (11, 102, 2.0, 8),
    (12, 101, 1.0, 3), (12, 102, 2.0, 4), (12, 103, 5.0, 7), (13, 100, 5.0, 5), (14, 104, 2.0, 9),
]
CATALOG_LINES = ["100,kettle", "101,toaster", "102,blender", "103,whisk", "104,ladle", "101,grill", "105,pan, large"]


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id BIGINT, product_id BIGINT, rating DOUBLE, bucket INT")


@pytest.fixture()
def products(spark):
    lines = spark.createDataFrame(
        [("products-1.csv", i + 1, line) for i, line in enumerate(CATALOG_LINES)],
        "file_name STRING, line_no BIGINT, line STRING",
    )
    parsed = up.read_product_files(lines)
    return parsed.select("product_id", "product_name", F.lit(None).cast("string").alias("category"),
                         F.col("line_no").alias("list_seq"))


def test_catalog_last_line_wins_and_names_are_cut(products):
    catalog = cat.dedupe_catalog(products)
    names = {r["product_id"]: r["product_name"] for r in catalog.collect()}
    assert len(names) == 6
    assert names[101] == "grill"
    assert names[105] == "pan"


def test_lookup_unknown_product_fails(products):
    with pytest.raises(LookupError):
        cat.lookup_product(cat.dedupe_catalog(products), 999)


def test_activity_filter_counts_rows(ratings):
    kept = prep.filter_users_by_activity(ratings, 2, 3)
    assert {r["user_id"] for r in kept.collect()} == {11}
    ret = prep.filter_retention(ratings, 2, 3).first()
    assert (ret["n_kept"], ret["n_total"]) == (2, 10)


def test_flagship_on_small_catalog(ratings, products):
    report = buying_behaviour(ratings, products, seed_product_id=101, solver="rank1")
    rows = report.collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert [(r["user_id"], r["product_id"]) for r in rows] == [(10, 100), (13, 100), (12, 103), (11, 100), (10, 102)]
    assert [r["product_name"] for r in rows] == ["kettle", "kettle", "whisk", "kettle", "blender"]
    assert [round(r["prediction"], 4) for r in rows] == [5.3105, 4.9973, 4.8142, 3.6523, 3.6378]
    assert [r["score_text"] for r in rows] == ["5.3", "5.0", "4.8", "3.7", "3.6"]
    assert [r["share_pct"] for r in rows] == [23.7, 22.3, 21.4, 16.5, 16.1]
    assert {r["seed_product_name"] for r in rows} == {"grill"}


def test_flagship_fails_before_training_on_unknown_seed(ratings, products):
    with pytest.raises(LookupError):
        buying_behaviour(ratings, products, seed_product_id=999)


def test_training_mse_of_seeded_model(ratings, spark):
    from shelfwise.plans.buying_behaviour import training_mse

    assert training_mse(ratings, seed_product_id=101).first()["mse"] == pytest.approx(0.097810, abs=1e-6)


def test_predict_drops_cold_pairs(ratings):
    split = prep.split_ratings(ratings, bucket=F.col("bucket"))
    model = fit_rank1(split.where("split = 'training'"))
    scored = model.predict(ratings.select("user_id", "product_id", "rating"))
    pairs = {(r["user_id"], r["product_id"]) for r in scored.collect()}
    assert (12, 103) not in pairs and (14, 104) not in pairs
    assert len(pairs) == 8


def test_rank1_user_factors_satisfy_their_equation(ratings):
    model = fit_rank1(ratings.select("user_id", "product_id", "rating"), reg=0.01, iterations=5)
    u = {r["user_id"]: r["u"] for r in model.user_factors.collect()}
    v = {r["product_id"]: r["v"] for r in model.product_factors.collect()}
    for user in u:
        mine = [(p, r) for (us, p, r, _) in RATINGS if us == user]
        num = sum(r * v[p] for p, r in mine)
        den = sum(v[p] * v[p] for p, _ in mine) + 0.01 * len(mine)
        assert math.isclose(u[user], num / den, rel_tol=1e-12)
