"""Shopper segments, product profitability and purchase-derived ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import join_lookup

SEGMENTS = ("loyal", "enthusiast", "critic", "casual")


def customer_segmentation(ratings: DataFrame, catalog: DataFrame, product_name: str) -> DataFrame:
    """Segment the shoppers who rated any product named ``product_name`` (exact match).

    ``n_ratings`` counts a shopper's rows over all products, ``mean_rating``
    averages their rows on the named products. Against the averages of both
    over the shoppers listed: ``loyal`` (both at or above), ``enthusiast``
    (fewer ratings, liking at or above), ``critic`` (more ratings, liking
    below) or ``casual`` (both below). All per-shopper work is grouped sums
    with map-side combining; the two averages enter as scalar subqueries.
    """
    targets = catalog.where(F.col("product_name") == F.lit(product_name)).select("product_id")
    on_target = join_lookup(ratings, targets, "product_id", "left_semi")
    liking = on_target.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))
    raters = liking.select("user_id")
    activity = join_lookup(ratings, raters, "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings")
    )
    per_user = activity.join(liking, "user_id")
    avg_n = per_user.agg(F.avg("n_ratings")).scalar()
    avg_mean = per_user.agg(F.avg("mean_rating")).scalar()
    busy = F.col("n_ratings") >= avg_n
    # The average of equal doubles can exceed them in the last digits.
    fond = F.round("mean_rating", 9) >= F.round(avg_mean, 9)
    segment = (
        F.when(busy & fond, F.lit("loyal"))
        .when(~busy & fond, F.lit("enthusiast"))
        .when(busy & ~fond, F.lit("critic"))
        .otherwise(F.lit("casual"))
    )
    return per_user.select("user_id", "n_ratings", "mean_rating", segment.alias("segment"))


def profitability(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per purchased product: revenue, cost, profit, unknown-cost lines and margin.

    Returns net against sales through their negative quantities. Money is
    summed in decimals, exactly; the margin is a percentage rounded half up to
    two decimals, null when revenue is zero.
    """
    money = "decimal(38,2)"
    line_revenue = (F.col("quantity").cast(money) * F.col("unit_price")).cast(money)
    line_cost = (F.col("quantity").cast(money) * F.col("unit_cost")).cast(money)
    per = purchases.groupBy("product_id").agg(
        F.sum(line_revenue).cast(money).alias("revenue"),
        F.coalesce(F.sum(line_cost), F.lit(0).cast(money)).cast(money).alias("cost"),
        F.count_if(F.col("unit_cost").isNull()).cast("bigint").alias("n_unknown_cost"),
    )
    profit = (F.col("revenue") - F.col("cost")).cast(money)
    margin = F.when(F.col("revenue") == 0, F.lit(None).cast("double")).otherwise(
        # Hundredths of a percent from whole cents, so that the quotient is rounded only once.
        F.expr("sign(profit) * sign(revenue) * ((abs(cast(profit * 100 as decimal(30,0))) * 20000 + abs(cast(revenue * 100 as decimal(30,0))))"
               " div (2 * abs(cast(revenue * 100 as decimal(30,0))))) / 100").cast("double")
    )
    names = catalog.select("product_id", "product_name")
    return (
        per.withColumn("profit", profit)
        .withColumn("margin_pct", margin)
        .join(names, "product_id", "left")
        .select("product_id", "product_name", "revenue", "cost", "profit", "n_unknown_cost", "margin_pct")
    )


def ratings_from_purchases(purchases: DataFrame) -> DataFrame:
    """1-to-5 ratings from order counts: lines with a positive quantity per (user, product), capped at 5."""
    bought = purchases.where(F.col("quantity") > 0)
    per = bought.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"))
    return per.select(
        "user_id", "product_id", "n_orders", F.least(F.col("n_orders"), F.lit(5)).cast("double").alias("rating")
    )
