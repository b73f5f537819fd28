"""Summaries of the rating store, exact and sketch-based, and request checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_stats(ratings: DataFrame) -> DataFrame:
    """One row: rating rows, and exact distinct users and products."""
    return ratings.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
        F.count_distinct("product_id").cast("bigint").alias("n_products"),
    )


def approx_rating_stats(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact row count, HyperLogLog++ estimates of distinct users and products.

    Each task keeps a fixed-size sketch per column, so the cost stays one
    streaming pass whatever the number of distinct ids; ``rsd`` is the target
    relative standard deviation.
    """
    return ratings.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users"),
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("n_products"),
    )


def approx_product_popularity(
    ratings: DataFrame,
    min_share: float = 0.01,
    max_items_tracked: int = 10_000,
) -> DataFrame:
    """Products holding at least ``min_share`` of all rows, with estimated counts.

    A frequent-items sketch (``approx_top_k``) with ``max_items_tracked``
    counters is merged across tasks, so memory is bounded whatever the number of
    products. Its count error is below ``3.5 / max_items_tracked`` of all rows
    (0.035% by default). Products are reported when their estimate reaches
    ``0.75 * min_share`` of the rows: every product at ``min_share`` or more is
    included and none below half of it.
    """
    k = int(2.0 / min_share) + 1
    n = ratings.agg(F.count(F.lit(1)).alias("n"))
    top = ratings.agg(
        F.expr(f"approx_top_k(product_id, {k}, {max_items_tracked})").alias("top")
    )
    hits = top.select(F.explode("top").alias("h")).select(
        F.col("h.item").cast("bigint").alias("product_id"),
        F.col("h.count").cast("bigint").alias("est_count"),
    )
    threshold = n.select((F.col("n") * F.lit(0.75 * min_share)).alias("t")).scalar()
    return hits.where(F.col("est_count") >= threshold)


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: row count and approximate 25th, 50th and 75th percentile ratings.

    ``percentile_approx`` keeps a bounded quantile summary per group that
    merges across partitions, so a product with a large share of the rows never
    needs its ratings gathered or sorted in one place. The rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"), q.alias("q")
    ).select(
        "product_id", "n_ratings",
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
    )


def product_rating_summary(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per rated product: rows, distinct users, mean, out-of-range scores and catalog name."""
    out_of_range = (F.col("rating") < 1) | (F.col("rating") > 5)
    per = ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(out_of_range).cast("bigint").alias("n_out_of_range"),
    )
    names = catalog.select("product_id", "product_name")
    return per.join(names, "product_id", "left").select(
        "product_id", "product_name", "n_ratings", "n_users", "mean_rating", "n_out_of_range"
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Each (user, product)'s current rating.

    The latest ``rated_at`` wins and a null ``rated_at`` loses to any time; ties
    go to the later ``loaded_at``, then the higher rating (exact repeats are
    one row). ``max_by`` over a struct ordering key aggregates partially before
    the shuffle, so a pair re-delivered many times is reduced on each partition.
    """
    key = F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.col("rated_at"), F.col("loaded_at"), F.col("rating"),
    )
    best = F.max_by(F.struct("rating", "rated_at", "loaded_at"), key)
    return ratings.groupBy("user_id", "product_id").agg(best.alias("w")).select(
        "user_id", "product_id",
        F.col("w.rating").alias("rating"),
        F.col("w.rated_at").alias("rated_at"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def validate_request_ratings(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per request: rows, exact repeats, unknown products, rows with no product, mixed id worlds."""
    listed = products.select("product_id").distinct().withColumn("_listed", F.lit(True))
    rows = requests.join(listed, "product_id", "left")
    cols = list(requests.columns)
    unknown = F.col("product_id").isNotNull() & F.col("_listed").isNull()
    no_product = F.col("product_id").isNull() & F.col("product_key").isNull()
    # Repeats: rows beyond the first of each group of equal rows, which all
    # share one request_id, so a per-request distinct count gives them.
    grouped = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(F.struct(*cols)).alias("_distinct"),
        F.count_if(unknown).cast("bigint").alias("n_unknown"),
        F.count_if(no_product).cast("bigint").alias("n_no_product"),
        (F.bool_or(F.col("product_id").isNotNull()) & F.bool_or(F.col("product_key").isNotNull())).alias("mixed"),
    )
    return grouped.select(
        "request_id", "n_rows",
        (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeated"),
        "n_unknown", "n_no_product", "mixed",
    )


def unknown_request_rows(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Request rows naming a product id that never occurs in the catalog (for quarantine)."""
    listed = products.select("product_id").distinct()
    return requests.where(F.col("product_id").isNotNull()).join(listed, "product_id", "left_anti")
