"""Reports on shopper behaviour over the stored tables, each with a plain SQL statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import behaviour
from shelfwise.session import read_table
from shelfwise.sources.tables import load_purchases, load_ratings

_RATED = """rated AS (SELECT user_id, product_id, rating, rated_at FROM ratings
  WHERE rated_at IS NOT NULL AND lower(CAST(rating AS VARCHAR)) NOT IN ('nan', 'inf', '-inf'))"""


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten parts most often bought in one order with each part."""
    lines = read_table(spark, root, "lineitem").select(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key"))
    return behaviour.bought_together(lines)


BOUGHT_TOGETHER_SQL = """WITH items AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
pairs AS (SELECT a.p AS part_key, b.p AS other_part_key, count(*) AS n_orders FROM items a JOIN items b ON a.o = b.o AND a.p <> b.p GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part_key ORDER BY n_orders DESC, other_part_key) AS rank FROM pairs)
SELECT part_key, rank, other_part_key, n_orders, n_orders / (SELECT count(*) FROM items WHERE p = part_key) AS share FROM ranked WHERE rank <= 10"""


def rating_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ratings per product against the time before its latest re-listing."""
    return behaviour.rating_drift(load_ratings(spark, root, ["product_id", "rating", "rated_at"]), read_table(spark, root, "catalog_listings"))


RATING_DRIFT_SQL = f"""WITH {_RATED},
relisted AS (SELECT product_id, max(listed_at) AS relisted_at FROM catalog_listings GROUP BY product_id HAVING count(DISTINCT listed_at) >= 2),
earlier AS (SELECT product_id, avg(rating) AS mean_before FROM rated JOIN relisted USING (product_id) WHERE rated_at < relisted_at GROUP BY product_id),
months AS (SELECT product_id, CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings, avg(rating) AS mean_rating FROM rated GROUP BY ALL)
SELECT product_id, month, n_ratings, mean_rating, relisted_at, mean_before,
       CASE WHEN CAST(month AS TIMESTAMPTZ) >= relisted_at THEN round(mean_rating - mean_before, 6) END AS drift
FROM months LEFT JOIN relisted USING (product_id) LEFT JOIN earlier USING (product_id)"""


def shopper_retention(spark: SparkSession, root: str) -> DataFrame:
    """How each month's new shoppers return, and what they spend."""
    return behaviour.shopper_retention(load_purchases(spark, root).select("user_id", "quantity", "unit_price", "bought_at"))


SHOPPER_RETENTION_SQL = """WITH lines AS (SELECT user_id, quantity, quantity * unit_price AS amount, CAST(date_trunc('month', bought_at) AS DATE) AS month FROM purchases),
firsts AS (SELECT user_id, min(month) AS cohort FROM lines WHERE quantity > 0 GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n_shoppers FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, n_shoppers, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM lines)) + 1)) AS month_no FROM sizes),
used AS (SELECT cohort, date_diff('month', cohort, month) AS month_no, count(DISTINCT user_id) FILTER (WHERE quantity > 0) AS n_active, sum(amount) AS revenue
         FROM lines JOIN firsts USING (user_id) WHERE month >= cohort GROUP BY ALL)
SELECT cohort, CAST(month_no AS INTEGER) AS month_no, n_shoppers, coalesce(n_active, 0) AS n_active,
       ((20000 * coalesce(n_active, 0) + n_shoppers) // (2 * n_shoppers)) / 100 AS retention_pct, CAST(coalesce(revenue, 0) AS DECIMAL(38, 2)) AS revenue
FROM grid LEFT JOIN used USING (cohort, month_no)"""


def verified_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ratings by buyers against all others, per product."""
    return behaviour.verified_rating_summary(load_ratings(spark, root, ["user_id", "product_id", "rating", "rated_at"]), load_purchases(spark, root))


VERIFIED_RATING_SUMMARY_SQL = f"""WITH {_RATED},
marked AS (SELECT product_id, rating, EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = r.user_id AND p.product_id = r.product_id
                                              AND p.quantity > 0 AND p.bought_at <= r.rated_at) AS verified FROM rated r)
SELECT product_id, count(*) AS n_ratings, count(*) FILTER (WHERE verified) AS n_verified,
       avg(rating) FILTER (WHERE verified) AS verified_mean, avg(rating) FILTER (WHERE NOT verified) AS other_mean
FROM marked GROUP BY product_id"""
