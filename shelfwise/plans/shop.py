"""Jobs over purchases and shopper activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog as cat
from shelfwise.operators import shop
from shelfwise.sources.tables import load_products, load_purchases, load_ratings

SEGMENT_PRODUCT_ID = 100017


def customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Segments of the shoppers who rated products named like product 100017."""
    catalog = cat.dedupe_catalog(load_products(spark, root))
    name = cat.lookup_product(catalog, SEGMENT_PRODUCT_ID).first()["product_name"]
    ratings = load_ratings(spark, root, ["user_id", "product_id", "rating"])
    return shop.customer_segmentation(ratings, catalog, name)


def profitability(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, profit and margin per purchased product."""
    catalog = cat.dedupe_catalog(load_products(spark, root))
    return shop.profitability(load_purchases(spark, root), catalog)


def ratings_from_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Order-count ratings per shopper and product."""
    return shop.ratings_from_purchases(load_purchases(spark, root))


_CATALOG = "catalog AS (SELECT product_id, arg_max(product_name, list_seq) AS product_name FROM products GROUP BY product_id)"

CUSTOMER_SEGMENTATION_SQL = f"""WITH {_CATALOG},
obs AS (SELECT user_id, product_id, rating FROM ratings WHERE lower(CAST(rating AS VARCHAR)) <> 'nan'),
targets AS (SELECT product_id FROM catalog
            WHERE product_name = (SELECT product_name FROM catalog WHERE product_id = {SEGMENT_PRODUCT_ID})),
liking AS (SELECT user_id, avg(rating) AS mean_rating FROM obs WHERE product_id IN (SELECT product_id FROM targets)
           GROUP BY user_id),
per AS (SELECT l.user_id, (SELECT count(*) FROM obs o WHERE o.user_id = l.user_id)::BIGINT AS n_ratings, l.mean_rating
        FROM liking l),
a AS (SELECT avg(n_ratings) AS avg_n, round(avg(mean_rating), 9) AS avg_mean FROM per)
SELECT user_id, n_ratings, mean_rating,
       CASE WHEN n_ratings >= avg_n AND round(mean_rating, 9) >= avg_mean THEN 'loyal'
            WHEN n_ratings < avg_n AND round(mean_rating, 9) >= avg_mean THEN 'enthusiast'
            WHEN n_ratings >= avg_n AND round(mean_rating, 9) < avg_mean THEN 'critic'
            ELSE 'casual' END AS segment
FROM per, a"""

PROFITABILITY_SQL = f"""WITH {_CATALOG},
per AS (SELECT product_id, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS revenue,
               CAST(coalesce(sum(quantity * unit_cost), 0) AS DECIMAL(38, 2)) AS cost,
               count(*) FILTER (WHERE unit_cost IS NULL)::BIGINT AS n_unknown_cost
        FROM purchases GROUP BY product_id)
SELECT p.product_id, c.product_name, revenue, cost, CAST(revenue - cost AS DECIMAL(38, 2)) AS profit, n_unknown_cost,
       CASE WHEN revenue = 0 THEN NULL
            ELSE round(CAST((revenue - cost) AS DECIMAL(38, 10)) * 100 / revenue, 2)::DOUBLE END AS margin_pct
FROM per p LEFT JOIN catalog c ON p.product_id = c.product_id"""

RATINGS_FROM_PURCHASES_SQL = """
SELECT user_id, product_id, count(*)::BIGINT AS n_orders, least(count(*), 5)::DOUBLE AS rating
FROM purchases WHERE quantity > 0 GROUP BY user_id, product_id"""
