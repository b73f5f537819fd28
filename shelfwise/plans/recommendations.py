"""Personal recommendations for asking shoppers, their display forms and exports.

An asking shopper (one ``request_id`` of ``request_ratings``) rates a few
catalog products. Those seed rows join the training split as a new user
(the request id serves as the user id; exact repeated seed rows count once),
a model is fitted, and the shopper gets the catalog products it did not seed,
best first. The rank-1 variant is exactly reproducible; the tuned variant
picks the best ``pyspark.ml`` ALS model of a fixed grid.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import json as js
from shelfwise.models.als import encode_for_als, fit_encoded
from shelfwise.models.rank1 import fit_rank1, rank1_factor_ctes
from shelfwise.operators import catalog as cat
from shelfwise.operators import metrics as met
from shelfwise.operators import prepare as prep
from shelfwise.operators import ranking as rk
from shelfwise.session import literal_rows, output_dir
from shelfwise.sources import versions
from shelfwise.sources.tables import load_products, load_ratings, load_request_ratings

RANK1_TOP_K = 10
TUNED_TOP_K = 50
ALL_USERS_TOP_K = 10

# The ALS tuning grid: rank outermost, then regularisation, then iterations.
ALS_GRID_RANKS = (8, 12)
ALS_GRID_REGS = (0.1, 10.0)
ALS_GRID_ITERATIONS = (10, 20)


def catalog_seeds(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Seed rows of asking shoppers naming catalog products, exact repeats once, as ratings."""
    listed = catalog.select("product_id")
    rows = requests.where(F.col("product_id").isNotNull()).dropDuplicates()
    rows = rows.join(listed, "product_id", "left_semi")
    return rows.select(F.col("request_id").alias("user_id"), "product_id", F.col("rating").cast("double"))


def recommend_rank1(
    ratings: DataFrame, products: DataFrame, requests: DataFrame, k: int = RANK1_TOP_K,
) -> DataFrame:
    """Rank-1 recommendations: ``request_id, rank, product_id, product_name, prediction``.

    Training is the pair-bucket training split plus the seeds; candidates are
    catalog products that have a factor and that the request did not seed.
    """
    catalog = cat.dedupe_catalog(products)
    split = prep.split_ratings(ratings.select("user_id", "product_id", "rating"))
    training = split.where(F.col("split") == prep.SPLIT_TRAINING).select("user_id", "product_id", "rating")
    seeds = catalog_seeds(requests, catalog)
    model = fit_rank1(training.unionByName(seeds))
    recs = model.recommend_unseen(
        seeds.select("user_id"), seeds.select("user_id", "product_id"), k, catalog.select("product_id")
    )
    named = cat.attach_product_names(recs, catalog)
    return named.select(
        F.col("user_id").alias("request_id"), "rank", "product_id", "product_name",
        F.col("prediction").cast("double"),
    )


def _inputs(spark: SparkSession, root: str):
    return (
        load_ratings(spark, root, ["user_id", "product_id", "rating"]),
        load_products(spark, root),
        load_request_ratings(spark, root),
    )


def tuned_recommendations_rank1(spark: SparkSession, root: str) -> DataFrame:
    """Each asking shopper's ten best unseeded catalog products under the rank-1 model."""
    return recommend_rank1(*_inputs(spark, root))


def format_results(spark: SparkSession, root: str) -> DataFrame:
    """Result records of the rank-1 recommendations: name, one-decimal score and its text."""
    recs = rk.format_results(recommend_rank1(*_inputs(spark, root)))
    return recs.select("request_id", "rank", "product_name", "score", "score_text")


def ranked_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each rank-1 recommendation as a numbered text line."""
    recs = rk.ranked_listing(recommend_rank1(*_inputs(spark, root)))
    return recs.select("request_id", "rank", "line")


def score_share(spark: SparkSession, root: str) -> DataFrame:
    """Each rank-1 recommendation's share of its list's total rounded score."""
    recs = rk.score_share(rk.format_results(recommend_rank1(*_inputs(spark, root))), by=["request_id"])
    return recs.select("request_id", "rank", "score", "share_pct")


def _json_lists(spark: SparkSession, root: str) -> DataFrame:
    recs = rk.format_results(recommend_rank1(*_inputs(spark, root)))
    return js.results_to_json_array(recs, ["request_id"])


def results_to_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Each asking shopper's rank-1 recommendations as one bare JSON array."""
    return _json_lists(spark, root)


def results_from_json_array(spark: SparkSession, root: str) -> DataFrame:
    """The JSON arrays read back: one row per valid element with its position."""
    return js.results_from_json_array(_json_lists(spark, root), "json", ["request_id"])


def export_recommendations_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON array line per asking shopper to ``out_dir`` and return the rows written.

    ``out_dir`` holds every export under a name of its own and a manifest of
    the current one, which :func:`read_export` follows. A reader therefore
    finds one complete export at every moment, and a failed run changes nothing.
    """
    lists = _json_lists(spark, root)
    target = out_dir or output_dir(spark, "recommendations-json")
    return replace_export(lists.select(F.to_json(F.struct("request_id", "json")).alias("value")), target)


def replace_export(lines: DataFrame, target: str) -> DataFrame:
    """Write ``lines`` (one ``value`` column) as the new export in ``target`` and return its rows."""
    spark = lines.sparkSession
    name, path = versions.new_version(target)
    lines.write.mode("errorifexists").text(path)
    versions.publish(spark, target, {"export": name})
    return read_export(spark, target)


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """``request_id, json`` of the current export in ``target``; no rows before the first."""
    now = versions.current(spark, target)
    if now is None:
        return spark.createDataFrame([], "request_id BIGINT, json STRING")
    written = spark.read.text(versions.data_path(target, now["export"]))
    parsed = written.select(F.from_json("value", "request_id BIGINT, json STRING").alias("r"))
    return parsed.select("r.request_id", "r.json")


# ---------------------------------------------------------------------------
# The general ALS model.

def _hashed_split(ratings: DataFrame) -> DataFrame:
    return prep.split_ratings(ratings, bucket=prep.hashed_pair_bucket())


def _rmse(model, held_out: DataFrame, n: int) -> tuple[float | None, int]:
    """RMSE over ``n`` held-out encoded rows, and how many of them the model scored."""
    scored = model.model.transform(held_out.select("_uidx", "_pidx", "rating"))
    row = met.rmse(scored.select(F.col("rating").cast("double"), F.col("prediction").cast("double")), n).first()
    return row["rmse"], row["n_scored"]


def _grid_trials(data, split_col: str, parallelism: int = 4):
    """Fit every grid model on the training rows and score the validation rows.

    Trials are independent, so up to ``parallelism`` of them run at once
    (as ``pyspark.ml`` tuning does), those with the most iterations first; the
    encoded rows are shared by all.
    """
    training = data.encoded.where(F.col(split_col) == prep.SPLIT_TRAINING)
    validation = data.encoded.where(F.col(split_col) == prep.SPLIT_VALIDATION)
    n_validation = validation.count()
    grid = [
        (rank, reg, iterations)
        for rank in ALS_GRID_RANKS for reg in ALS_GRID_REGS for iterations in ALS_GRID_ITERATIONS
    ]

    def run(args):
        trial, (rank, reg, iterations) = args
        model = fit_encoded(data, training, rank=rank, iterations=iterations, reg=reg, fits_at_once=parallelism)
        rmse, n_scored = _rmse(model, validation, n_validation)
        return {"trial": trial, "rank": rank, "reg": reg, "iterations": iterations,
                "validation_rmse": rmse, "n_scored": n_scored, "model": model}

    longest_first = sorted(enumerate(grid, start=1), key=lambda numbered: -numbered[1][2])
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return sorted(pool.map(run, longest_first), key=lambda t: t["trial"])


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of eight ALS models (rank 8 or 12, reg 0.1 or 10, 10 or 20 iterations)."""
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    split = _hashed_split(ratings)
    data = encode_for_als(split, extra=("split",))
    trials = _grid_trials(data, "split")
    rows = [(t["trial"], t["rank"], float(t["reg"]), t["iterations"], t["validation_rmse"], t["n_scored"])
            for t in trials]
    return literal_rows(
        spark, rows, "trial INT, rank INT, reg DOUBLE, iterations INT, validation_rmse DOUBLE, n_scored BIGINT"
    )


def _tune(spark: SparkSession, split: DataFrame, seeds: DataFrame):
    """The best grid model for the split ratings and the seeds, and the report of its choice.

    Training is the training split plus the seeds, encoded once for all eight
    fits. The model with the lowest validation RMSE wins, the earliest trial on
    a tie, and it alone is scored on the test split.
    """
    rows = split.select("user_id", "product_id", "rating", "split").unionByName(seeds.withColumn("split", F.lit(prep.SPLIT_TRAINING)))
    data = encode_for_als(rows, extra=("split",))
    trials = _grid_trials(data, "split")
    best = min(trials, key=lambda t: (t["validation_rmse"] is None, t["validation_rmse"] or 0.0, t["trial"]))
    test = data.encoded.where(F.col("split") == prep.SPLIT_TEST)
    test_rmse, _ = _rmse(best["model"], test, test.count())
    report = literal_rows(
        spark,
        [(t["trial"], t["rank"], float(t["reg"]), t["iterations"], t["validation_rmse"], t is best, test_rmse if t is best else None)
         for t in trials],
        "trial INT, rank INT, reg DOUBLE, iterations INT, validation_rmse DOUBLE, chosen BOOLEAN, test_rmse DOUBLE",
    )
    baseline = F.when(F.col("chosen"), met.baseline_rmse(split).select("baseline_rmse").scalar())
    report = report.withColumn("baseline_rmse", baseline)
    return best["model"], report.withColumn("improvement_pct", met.improvement_pct("baseline_rmse", "test_rmse"))


def tuned_recommendations(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Each asking shopper's 50 best unseeded catalog products under the best grid ALS model.

    Every trial's validation RMSE, and the chosen model's test RMSE and its gain
    over always predicting the mean, are written to ``report_path`` or a new
    folder from :func:`output_dir`.
    """
    ratings, products, requests = _inputs(spark, root)
    catalog = cat.dedupe_catalog(products)
    seeds = catalog_seeds(requests, catalog)
    best, report = _tune(spark, _hashed_split(ratings), seeds)
    report.write.parquet(report_path or output_dir(spark, "tuning-report"))
    recs = best.recommend_unseen(
        seeds.select("user_id"), seeds.select("user_id", "product_id"), TUNED_TOP_K,
        catalog.select("product_id"),
    )
    named = cat.attach_product_names(recs, catalog)
    return named.select(
        F.col("user_id").alias("request_id"), "rank", "product_id", "product_name", "prediction"
    )


def tuned_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Every grid trial's validation RMSE; for the chosen one also its test RMSE and its gain over the mean."""
    ratings, products, requests = _inputs(spark, root)
    return _tune(spark, _hashed_split(ratings), catalog_seeds(requests, cat.dedupe_catalog(products)))[1]


def recommend_for_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Every shopper's ten best unrated catalog products from ALS (rank 10, 20 iterations, reg 0.01)."""
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    catalog = cat.dedupe_catalog(load_products(spark, root))
    data = encode_for_als(ratings)
    model = fit_encoded(data, rank=10, iterations=20, reg=0.01)
    users = ratings.select("user_id").distinct()
    return model.recommend_unseen(users, ratings.select("user_id", "product_id"), ALL_USERS_TOP_K,
                                  catalog.select("product_id"))


def train_als_factors(spark: SparkSession, root: str) -> DataFrame:
    """User and product factor vectors of ALS (rank 10, 20 iterations, reg 0.01) on all ratings."""
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    data = encode_for_als(ratings)
    return fit_encoded(data, rank=10, iterations=20, reg=0.01).factors()


# ---------------------------------------------------------------------------
# The rank-1 recommendations in plain SQL, for cross-engine checks.

TUNED_RECOMMENDATIONS_RANK1_SQL = f"""
WITH obs AS (SELECT user_id, product_id, rating FROM ratings WHERE lower(CAST(rating AS VARCHAR)) <> 'nan'),
catalog AS (SELECT product_id, arg_max(product_name, list_seq) AS product_name FROM products GROUP BY product_id),
seeds AS (SELECT DISTINCT request_id, product_id, product_key, rating, asked_at FROM request_ratings
          WHERE product_id IN (SELECT product_id FROM catalog)),
training AS (SELECT user_id, product_id, rating FROM obs WHERE (user_id * 31 + product_id) % 10 < 6
             UNION ALL SELECT request_id, product_id, rating FROM seeds),
{rank1_factor_ctes("training", 5, 0.01)},
askers AS (SELECT DISTINCT request_id FROM seeds),
cands AS (SELECT a.request_id, c.product_id, c.product_name, u.u * v.v AS prediction
          FROM askers a JOIN u5 u ON u.user_id = a.request_id
          CROSS JOIN catalog c JOIN v5 v ON v.product_id = c.product_id
          WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.request_id = a.request_id AND s.product_id = c.product_id)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY prediction DESC, product_id) AS INTEGER) AS rank
           FROM cands)
SELECT request_id, rank, product_id, product_name, prediction FROM ranked WHERE rank <= {RANK1_TOP_K}"""

_RANKED = TUNED_RECOMMENDATIONS_RANK1_SQL.replace(
    "SELECT request_id, rank, product_id, product_name, prediction FROM ranked",
    "SELECT request_id, rank, product_id, product_name, prediction, "
    "round(CAST(prediction AS DECIMAL(38, 18)), 1)::DOUBLE AS score FROM ranked",
)

FORMAT_RESULTS_SQL = f"""WITH recs AS ({_RANKED})
SELECT request_id, rank, product_name, score, printf('%.1f', score) AS score_text FROM recs"""

RANKED_LISTING_SQL = f"""WITH recs AS ({_RANKED})
SELECT request_id, rank, lpad(CAST(rank AS VARCHAR), 2, ' ') || ': ' || coalesce(product_name, '') AS line
FROM recs"""

SCORE_SHARE_SQL = f"""WITH recs AS (SELECT *, CAST(round(score * 10) AS BIGINT) AS tenths FROM ({_RANKED}))
SELECT request_id, rank, score,
       CASE WHEN sum(tenths) OVER w <> 0 THEN sign(tenths) * sign(sum(tenths) OVER w)
            * ((abs(tenths) * 2000 + abs(sum(tenths) OVER w)) // (2 * abs(sum(tenths) OVER w))) / 10.0 END::DOUBLE AS share_pct
FROM recs WINDOW w AS (PARTITION BY request_id)"""

RESULTS_FROM_JSON_ARRAY_SQL = f"""WITH recs AS ({_RANKED})
SELECT request_id, CAST(rank - 1 AS INTEGER) AS pos, product_name, printf('%.1f', score) AS score_text,
       CAST(NULL AS VARCHAR) AS error
FROM recs WHERE product_name IS NOT NULL"""
