"""Reports over the rating store: counts, sketches, splits, filters and dictionaries.

Each job takes a session and the folder holding the shop's tables and
returns a DataFrame. ``*_SQL`` constants state the same result in plain SQL
over tables registered under their own names; tests run them in another
engine to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog as cat
from shelfwise.operators import metrics as met
from shelfwise.operators import prepare as prep
from shelfwise.operators import stats as st
from shelfwise.session import output_dir
from shelfwise.sources.tables import load_products, load_ratings, load_request_ratings

ACTIVITY_MIN = 20
ACTIVITY_MAX = 50

# The rating rows every report reads: NaN scores are left out.
_OBS = "obs AS (SELECT * FROM ratings WHERE lower(CAST(rating AS VARCHAR)) <> 'nan')"
_SPLIT = (
    "split AS (SELECT *, CAST((user_id * 31 + product_id) % 10 AS INTEGER) AS bucket, "
    "CASE WHEN (user_id * 31 + product_id) % 10 < 6 THEN 'training' "
    "WHEN (user_id * 31 + product_id) % 10 < 8 THEN 'validation' ELSE 'test' END AS split FROM obs)"
)


def rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows and exact distinct users and products."""
    return st.rating_stats(load_ratings(spark, root, ["user_id", "product_id", "rating"]))


RATING_STATS_SQL = f"""WITH {_OBS}
SELECT count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT product_id)::BIGINT AS n_products FROM obs"""


def approx_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows with sketch estimates of distinct users and products."""
    return st.approx_rating_stats(load_ratings(spark, root, ["user_id", "product_id", "rating"]))


def approx_product_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least 1% of all rating rows, counted by a bounded sketch."""
    return st.approx_product_popularity(load_ratings(spark, root, ["product_id", "rating"]))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each product's ratings."""
    return st.approx_rating_quantiles(load_ratings(spark, root, ["product_id", "rating"]))


def product_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per rated product: counts, mean, out-of-range scores and catalog name."""
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    return st.product_rating_summary(ratings, cat.dedupe_catalog(load_products(spark, root)))


PRODUCT_RATING_SUMMARY_SQL = f"""WITH {_OBS},
catalog AS (SELECT product_id, arg_max(product_name, list_seq) AS product_name FROM products GROUP BY product_id)
SELECT o.product_id, c.product_name, count(*)::BIGINT AS n_ratings,
       count(DISTINCT o.user_id)::BIGINT AS n_users, avg(o.rating) AS mean_rating,
       count(*) FILTER (WHERE o.rating < 1 OR o.rating > 5)::BIGINT AS n_out_of_range
FROM obs o LEFT JOIN catalog c ON o.product_id = c.product_id
GROUP BY o.product_id, c.product_name"""


def latest_rating_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """Each shopper's current rating of each product."""
    return st.latest_per_pair(load_ratings(spark, root))


LATEST_RATING_PER_PAIR_SQL = f"""WITH {_OBS}
SELECT user_id, product_id, rating, rated_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id
    ORDER BY rated_at IS NOT NULL DESC, rated_at DESC, loaded_at DESC, rating DESC) AS rn FROM obs)
WHERE rn = 1"""


def observed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The (user, product) pair of every rating row."""
    return prep.observed_pairs(load_ratings(spark, root, ["user_id", "product_id", "rating"]))


OBSERVED_PAIRS_SQL = f"WITH {_OBS} SELECT user_id, product_id FROM obs"


def add_seed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rating store plus every asking shopper's catalog seed ratings as new users."""
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    seeds = prep.request_seed_ratings(load_request_ratings(spark, root))
    return prep.add_seed_ratings(ratings, seeds)


ADD_SEED_RATINGS_SQL = f"""WITH {_OBS}
SELECT user_id, product_id, rating FROM obs
UNION ALL
SELECT request_id AS user_id, product_id, rating FROM request_ratings WHERE product_id IS NOT NULL"""


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row with its split bucket and split name."""
    return prep.split_ratings(load_ratings(spark, root))


SPLIT_RATINGS_SQL = f"""WITH {_OBS}, {_SPLIT}
SELECT user_id, product_id, rating, rated_at, loaded_at, bucket, split FROM split"""


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the training, validation and test splits."""
    return prep.split_counts(prep.split_ratings(load_ratings(spark, root, ["user_id", "product_id", "rating"])))


SPLIT_COUNTS_SQL = f"""WITH {_OBS}, {_SPLIT}
SELECT count(*) FILTER (WHERE split = 'training')::BIGINT AS n_training,
       count(*) FILTER (WHERE split = 'validation')::BIGINT AS n_validation,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS n_test FROM split"""


def filter_users_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row of users with 20 to 49 rating rows."""
    return prep.filter_users_by_activity(load_ratings(spark, root), ACTIVITY_MIN, ACTIVITY_MAX)


FILTER_USERS_BY_ACTIVITY_SQL = f"""WITH {_OBS},
active AS (SELECT user_id FROM obs GROUP BY user_id HAVING count(*) >= {ACTIVITY_MIN} AND count(*) < {ACTIVITY_MAX})
SELECT user_id, product_id, rating, rated_at, loaded_at FROM obs WHERE user_id IN (SELECT user_id FROM active)"""


def filter_retention(spark: SparkSession, root: str) -> DataFrame:
    """Rows the activity filter keeps out of all rows."""
    return prep.filter_retention(load_ratings(spark, root, ["user_id", "product_id", "rating"]),
                                 ACTIVITY_MIN, ACTIVITY_MAX)


FILTER_RETENTION_SQL = f"""WITH {_OBS},
per AS (SELECT user_id, count(*) AS n FROM obs GROUP BY user_id)
SELECT coalesce(sum(n) FILTER (WHERE n >= {ACTIVITY_MIN} AND n < {ACTIVITY_MAX}), 0)::BIGINT AS n_kept,
       coalesce(sum(n), 0)::BIGINT AS n_total FROM per"""


def sample_products(spark: SparkSession, root: str) -> DataFrame:
    """Five rated products drawn uniformly, repeatable by seed 42."""
    return prep.sample_products(load_ratings(spark, root, ["product_id", "rating"]), n=5, seed=42)


def group_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Each product's ratings gathered into one sorted list."""
    return prep.group_by_product(load_ratings(spark, root, ["user_id", "product_id", "rating"]))


GROUP_BY_PRODUCT_SQL = f"""WITH {_OBS}
SELECT product_id, count(*)::BIGINT AS n_ratings,
       list({{'user_id': user_id, 'rating': rating}} ORDER BY user_id, rating) AS ratings
FROM obs GROUP BY product_id"""


def build_id_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense 32-bit indices for every user (asking user -1 first) and product."""
    return prep.build_id_dictionary(load_ratings(spark, root, ["user_id", "product_id", "rating"]))


BUILD_ID_DICTIONARY_SQL = f"""WITH {_OBS}
SELECT 'user' AS kind, -1::BIGINT AS key, 0 AS idx
UNION ALL
SELECT 'user', user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER)
FROM (SELECT DISTINCT user_id FROM obs WHERE user_id <> -1)
UNION ALL
SELECT 'product', product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT product_id FROM obs)"""


def mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating over training and validation rows."""
    return met.mean_rating(prep.split_ratings(load_ratings(spark, root, ["user_id", "product_id", "rating"])))


MEAN_RATING_SQL = f"""WITH {_OBS}, {_SPLIT}
SELECT avg(rating) AS mean_rating FROM split WHERE split <> 'test'"""


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of always predicting the mean training-and-validation rating."""
    return met.baseline_rmse(prep.split_ratings(load_ratings(spark, root, ["user_id", "product_id", "rating"])))


BASELINE_RMSE_SQL = f"""WITH {_OBS}, {_SPLIT},
m AS (SELECT avg(rating) AS m FROM split WHERE split <> 'test')
SELECT sqrt(avg((rating - m) * (rating - m))) AS baseline_rmse FROM split, m WHERE split = 'test'"""


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated products missing from the catalog."""
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    return cat.orphan_ratings(ratings, load_products(spark, root))


ORPHAN_RATINGS_SQL = f"""WITH {_OBS}
SELECT product_id, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users
FROM obs WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id"""


def validate_request_ratings(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per asking shopper: rows, repeats, unknown products, rows without a product, mixed worlds.

    Rows that name unknown products are quarantined in ``quarantine``, by
    default a new folder from :func:`output_dir`.
    """
    requests, products = load_request_ratings(spark, root), load_products(spark, root)
    st.unknown_request_rows(requests, products).write.parquet(quarantine or output_dir(spark, "unknown-request-rows"))
    return st.validate_request_ratings(requests, products)


VALIDATE_REQUEST_RATINGS_SQL = """
WITH r AS (SELECT request_id, product_id, product_key, rating, asked_at FROM request_ratings),
listed AS (SELECT DISTINCT product_id FROM products),
d AS (SELECT request_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY request_id)
SELECT r.request_id, count(*)::BIGINT AS n_rows,
       (count(*) - any_value(d.n_distinct))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE r.product_id IS NOT NULL AND l.product_id IS NULL)::BIGINT AS n_unknown,
       count(*) FILTER (WHERE r.product_id IS NULL AND r.product_key IS NULL)::BIGINT AS n_no_product,
       (bool_or(r.product_id IS NOT NULL) AND bool_or(r.product_key IS NOT NULL)) AS mixed
FROM r LEFT JOIN listed l ON r.product_id = l.product_id JOIN d ON r.request_id = d.request_id
GROUP BY r.request_id"""


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.dedupe_catalog(load_products(spark, root))


def dedupe_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per product, the last line winning."""
    return _catalog(spark, root)


_CATALOG_ROWS = (
    "catalog AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id "
    "ORDER BY list_seq DESC) AS rn FROM products) WHERE rn = 1)"
)

DEDUPE_CATALOG_SQL = f"""WITH {_CATALOG_ROWS}
SELECT product_id, product_name, category, list_seq FROM catalog"""


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products listed on more than one catalog line."""
    return cat.catalog_conflicts(load_products(spark, root))


CATALOG_CONFLICTS_SQL = """
SELECT product_id, count(*)::BIGINT AS n_lines, count(DISTINCT product_name)::BIGINT AS n_names,
       arg_max(product_name, list_seq) AS winning_name
FROM products GROUP BY product_id HAVING count(*) >= 2"""


SEED_PRODUCT_ID = 100017


def lookup_product(spark: SparkSession, root: str) -> DataFrame:
    """The seed product's catalog name; fails when the id is unknown."""
    return cat.lookup_product(_catalog(spark, root), SEED_PRODUCT_ID)


LOOKUP_PRODUCT_SQL = f"""WITH {_CATALOG_ROWS}
SELECT product_id, product_name FROM catalog WHERE product_id = {SEED_PRODUCT_ID}"""


def attach_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row with its catalog name (null when unlisted)."""
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    return cat.attach_product_names(ratings, _catalog(spark, root))


ATTACH_PRODUCT_NAMES_SQL = f"""WITH {_OBS}, {_CATALOG_ROWS}
SELECT o.user_id, o.product_id, o.rating, c.product_name
FROM obs o LEFT JOIN catalog c ON o.product_id = c.product_id"""


def unseen_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each asking shopper paired with every catalog product its rows do not name."""
    requests = load_request_ratings(spark, root)
    return prep.unseen_candidates(requests, _catalog(spark, root))


UNSEEN_CANDIDATES_SQL = f"""WITH {_CATALOG_ROWS},
askers AS (SELECT DISTINCT request_id FROM request_ratings WHERE product_id IS NOT NULL)
SELECT a.request_id, c.product_id FROM askers a CROSS JOIN catalog c
WHERE NOT EXISTS (SELECT 1 FROM request_ratings r
                  WHERE r.request_id = a.request_id AND r.product_id = c.product_id)"""
