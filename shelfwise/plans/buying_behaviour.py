"""The buying-behaviour report: which observed ratings does a model score highest
for a shopper who loves a given product, and what share does each take?

Steps: look the seed product up in the catalog (failing before any training
when it is unknown), add one seed rating for a new user, fit a model on all
ratings plus the seed, score every observed rating, keep the five best, then
attach names and display scores. Names are joined after the top-k, so only the
five winners are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import json as js
from shelfwise.models.als import fit_als
from shelfwise.models.rank1 import fit_rank1, rank1_factor_ctes
from shelfwise.operators.catalog import attach_product_names, dedupe_catalog, lookup_product
from shelfwise.operators.metrics import mse
from shelfwise.operators.prepare import add_seed_ratings
from shelfwise.operators.ranking import format_results, score_share, top_predictions
from shelfwise.sources.tables import load_products, load_ratings
from shelfwise.session import literal_rows

SEED_PRODUCT_ID = 100017
SEED_USER_ID = -1
SEED_RATING = 5.0

REPORT_COLUMNS = [
    "rank", "user_id", "product_id", "product_name", "prediction",
    "score_text", "share_pct", "seed_product_name",
]


def _seed_row(ratings: DataFrame, user_id: int, product_id: int, rating: float) -> DataFrame:
    return literal_rows(
        ratings.sparkSession, [(user_id, product_id, float(rating))],
        "user_id BIGINT, product_id BIGINT, rating DOUBLE",
    )


def fit_seeded_model(
    ratings: DataFrame,
    seed_product_id: int,
    seed_user_id: int = SEED_USER_ID,
    seed_rating: float = SEED_RATING,
    solver: str = "rank1",
    rank: int = 1,
    iterations: int = 5,
    reg: float = 0.01,
    seed: int = 42,
):
    """Fit ``solver`` ('rank1' or 'als') on the ratings plus one seed rating."""
    training = add_seed_ratings(
        ratings, _seed_row(ratings, seed_user_id, seed_product_id, seed_rating)
    )
    if solver == "rank1":
        if rank != 1:
            raise ValueError("the rank1 solver fits rank 1 only")
        return fit_rank1(training, reg=reg, iterations=iterations)
    if solver == "als":
        return fit_als(training, rank=rank, iterations=iterations, reg=reg, seed=seed)
    raise ValueError(f"unknown solver: {solver}")


def buying_behaviour(
    ratings: DataFrame,
    products: DataFrame,
    seed_product_id: int = SEED_PRODUCT_ID,
    k: int = 5,
    seed_user_id: int = SEED_USER_ID,
    seed_rating: float = SEED_RATING,
    solver: str = "rank1",
    iterations: int = 5,
    reg: float = 0.01,
    seed: int = 42,
    strict_names: bool = True,
) -> DataFrame:
    """The top-``k`` scored observed ratings with names, display scores and shares.

    Not personalised: every rating row of every user is scored (the seed row is
    not), a product may appear more than once, and ties go to the smaller
    user_id, then product_id. A reported product without a catalog row fails
    the job (or gets a null name without ``strict_names``), and an unknown seed
    product fails it before training.
    """
    catalog = dedupe_catalog(products)
    seed_name = lookup_product(catalog, seed_product_id).first()["product_name"]
    observed = ratings.select("user_id", "product_id", "rating")
    model = fit_seeded_model(
        observed, seed_product_id, seed_user_id, seed_rating,
        solver=solver, iterations=iterations, reg=reg, seed=seed,
    )
    scored = model.predict(observed)
    top = top_predictions(scored, k)
    named = attach_product_names(top, catalog, strict=strict_names)
    shown = score_share(format_results(named))
    return shown.select(
        F.col("rank").cast("int"),
        F.col("user_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        "product_name",
        F.col("prediction").cast("double"),
        "score_text",
        F.col("share_pct").cast("double"),
        F.lit(seed_name).cast("string").alias("seed_product_name"),
    ).orderBy("rank")


def training_mse(
    ratings: DataFrame,
    seed_product_id: int = SEED_PRODUCT_ID,
    seed_user_id: int = SEED_USER_ID,
    iterations: int = 5,
    reg: float = 0.01,
) -> DataFrame:
    """Mean squared training error of the seeded rank-1 model over the real ratings (seed excluded)."""
    observed = ratings.select("user_id", "product_id", "rating")
    model = fit_seeded_model(observed, seed_product_id, seed_user_id, iterations=iterations, reg=reg)
    return mse(model.predict(observed))


def buying_behaviour_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report over the stored ratings and catalog, seed product 100017, rank-1 model."""
    return buying_behaviour(load_ratings(spark, root, ["user_id", "product_id", "rating"]),
                            load_products(spark, root))


def buying_behaviour_als_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report with the randomly started ``pyspark.ml`` ALS (rank 1, 5 iterations, reg 0.01).

    Its winners are not fixed, so an uncatalogued winner is reported with a
    null name rather than failing the run.
    """
    return buying_behaviour(load_ratings(spark, root, ["user_id", "product_id", "rating"]),
                            load_products(spark, root), solver="als", strict_names=False)


def training_mse_report(spark: SparkSession, root: str) -> DataFrame:
    """Training MSE of the flagship's seeded rank-1 model over the stored ratings."""
    return training_mse(load_ratings(spark, root, ["user_id", "product_id", "rating"]))


def results_to_json_report(spark: SparkSession, root: str, pretty: bool = False) -> DataFrame:
    """The flagship's rows as JSON objects with both fields as strings."""
    report = buying_behaviour_report(spark, root)
    return report.select("rank", js.result_json("product_name", "score_text", pretty).alias("json"))


def results_to_json_numeric_report(spark: SparkSession, root: str) -> DataFrame:
    """The flagship's rows as compact JSON objects with the score as a number."""
    report = buying_behaviour_report(spark, root)
    return report.select("rank", js.result_json_numeric("product_name", "prediction").alias("json"))


# The same report in plain SQL over the tables `ratings` and `products`, used
# to check the Spark plan in another engine.
_RANK1_SEEDED = rank1_factor_ctes("training", iterations=5, reg=0.01)

BUYING_BEHAVIOUR_SQL = f"""
WITH obs AS (
  SELECT user_id, product_id, rating FROM ratings WHERE lower(CAST(rating AS VARCHAR)) <> 'nan'
),
catalog AS (
  SELECT product_id, arg_max(product_name, list_seq) AS product_name
  FROM products GROUP BY product_id
),
training AS (
  SELECT user_id, product_id, rating FROM obs
  UNION ALL SELECT -1, {SEED_PRODUCT_ID}, 5.0
),
{_RANK1_SEEDED},
scored AS (
  SELECT o.user_id, o.product_id, u.u * v.v AS prediction
  FROM obs o JOIN u5 u ON o.user_id = u.user_id JOIN v5 v ON o.product_id = v.product_id
),
top AS (
  SELECT row_number() OVER (ORDER BY prediction DESC, user_id, product_id) AS rank, *
  FROM scored ORDER BY prediction DESC, user_id, product_id LIMIT 5
),
shown AS (
  SELECT t.*, c.product_name, round(CAST(t.prediction AS DECIMAL(38, 18)), 1)::DOUBLE AS score,
         CAST(round(CAST(t.prediction AS DECIMAL(38, 18)), 1) * 10 AS BIGINT) AS tenths
  FROM top t JOIN catalog c ON t.product_id = c.product_id
)
SELECT CAST(rank AS INTEGER) AS rank, user_id, product_id, product_name, prediction,
       printf('%.1f', score) AS score_text,
       CASE WHEN sum(tenths) OVER () <> 0 THEN sign(tenths) * sign(sum(tenths) OVER ())
            * ((abs(tenths) * 2000 + abs(sum(tenths) OVER ())) // (2 * abs(sum(tenths) OVER ()))) / 10.0 END::DOUBLE AS share_pct,
       (SELECT product_name FROM catalog WHERE product_id = {SEED_PRODUCT_ID}) AS seed_product_name
FROM shown ORDER BY rank
"""

TRAINING_MSE_SQL = f"""
WITH obs AS (
  SELECT user_id, product_id, rating FROM ratings WHERE lower(CAST(rating AS VARCHAR)) <> 'nan'
),
training AS (
  SELECT user_id, product_id, rating FROM obs
  UNION ALL SELECT -1, {SEED_PRODUCT_ID}, 5.0
),
{_RANK1_SEEDED}
SELECT avg((o.rating - u.u * v.v) * (o.rating - u.u * v.v)) AS mse
FROM obs o JOIN u5 u ON o.user_id = u.user_id JOIN v5 v ON o.product_id = v.product_id
"""

RESULTS_TO_JSON_NUMERIC_SQL = f"""WITH report AS ({BUYING_BEHAVIOUR_SQL})
SELECT rank, '{{"productId":' || coalesce(to_json(product_name)::VARCHAR, 'null') || ',"nooforders":'
       || printf('%.1f', round(CAST(prediction AS DECIMAL(38, 18)), 1)) || '}}' AS json
FROM report"""
