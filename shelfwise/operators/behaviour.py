"""How shoppers behave over time: what they buy together, whether they return, and how scores move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import top_per_group
from shelfwise.session import join_lookup


def _month(moment: Column) -> Column:
    return F.trunc(moment.cast("date"), "month")


def _half_up(part: str, whole: str, digits: int) -> Column:
    """``part / whole`` for whole numbers from 0 up, rounded half up exactly once."""
    scale = 10**digits
    return (F.expr(f"({part} * {2 * scale} + {whole}) div (2 * {whole})") / scale).cast("double")


def bought_together(order_lines: DataFrame, k: int = 10) -> DataFrame:
    """For every part the ``k`` parts that most orders contain together with it.

    ``order_lines`` holds order_key and part_key; rows without a part are left
    out and repeated parts of an order count once. ``share`` is the part's orders
    that contain the other one. Pairs are formed once, lower key first, counted
    before the shuffle and turned round only after counting. An order is expected
    to hold few parts: its pairs grow with the square of their number.
    """
    lines = order_lines.where("part_key IS NOT NULL").select("order_key", "part_key")
    items = lines.where("order_key IS NOT NULL").distinct()
    # Both sides are the same plan, columns not renamed, so that Spark gathers the orders' parts once.
    pairs = (items.alias("a").join(items.alias("b"), F.expr("a.order_key = b.order_key AND a.part_key < b.part_key"))
             .groupBy(F.col("a.part_key").alias("part_key"), F.col("b.part_key").alias("other_part_key")).agg(F.count(F.lit(1)).alias("n_orders")))
    # Each counted pair gives both its rows; a union of the two directions would form and count all pairs twice.
    both = pairs.select(F.stack(F.lit(2), "part_key", "other_part_key", "other_part_key", "part_key").alias("part_key", "other_part_key"), "n_orders")
    top = top_per_group(both, ["part_key"], k, [F.desc("n_orders"), F.asc("other_part_key")])
    # Lines without an order count as one order of their parts.
    orders = items.union(lines.where("order_key IS NULL").distinct()).groupBy("part_key").agg(F.count(F.lit(1)).alias("all_orders"))
    return top.join(orders, "part_key").select("part_key", "rank", "other_part_key", "n_orders", (F.col("n_orders") / F.col("all_orders")).alias("share"))


def rating_drift(ratings: DataFrame, listings: DataFrame) -> DataFrame:
    """Monthly count and mean of each product's ratings, against its mean before its latest re-listing.

    Ratings need a finite score and a time. A product is re-listed if it has two
    different listing times. ``drift`` is given in months that begin at or after
    the re-listing. The ratings are reduced to months before anything else, so a
    product with many of them is no larger than another.
    """
    listed = listings.where("listed_at IS NOT NULL").groupBy("product_id").agg(F.max("listed_at").alias("relisted_at"), F.min("listed_at").alias("first_at"))
    relisted = listed.where("relisted_at > first_at").select("product_id", "relisted_at")
    known = join_lookup(ratings.where(F.col("rated_at").isNotNull() & (F.abs("rating") < float("inf"))), relisted, "product_id", "left")
    earlier = F.when(F.col("rated_at") < F.col("relisted_at"), F.col("rating"))
    months = known.groupBy("product_id", _month(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"), F.max("relisted_at").alias("relisted_at"),
        F.sum(earlier).alias("sum_before"), F.count(earlier).alias("n_before"))
    product = Window.partitionBy("product_id")
    before = months.withColumn("mean_before", F.try_divide(F.sum("sum_before").over(product), F.sum("n_before").over(product)))
    drift = F.when(F.col("month").cast("timestamp") >= F.col("relisted_at"), F.round(F.col("mean_rating") - F.col("mean_before"), 6))
    return before.select("product_id", "month", "n_ratings", "mean_rating", "relisted_at", "mean_before", drift.alias("drift"))


def shopper_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of its shoppers bought again, and what they spent.

    A purchase has a positive quantity; returns lower the revenue only. Months
    without a purchase have rows too, up to the latest month of any order line.
    """
    month = _month(F.col("bought_at"))
    amount = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    monthly = purchases.groupBy("user_id", month.alias("month")).agg(
        F.max((F.col("quantity") > 0).cast("int")).alias("active"), F.sum(amount).cast("decimal(38,2)").alias("revenue"))
    first = F.min(F.when(F.col("active") == 1, F.col("month"))).over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort").cast("int")
    by_month = (monthly.withColumn("cohort", first).where("month >= cohort").groupBy("cohort", since.alias("month_no"))
                .agg(F.sum("active").alias("n_active"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    # All of a cohort's shoppers are active in its own month.
    sizes = by_month.where("month_no = 0").select("cohort", F.col("n_active").alias("n_shoppers"))
    last = purchases.agg(F.max(month)).scalar()
    grid = sizes.select("cohort", "n_shoppers", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))).alias("month_no"))
    filled = grid.join(by_month, ["cohort", "month_no"], "left").withColumn("n_active", F.coalesce("n_active", F.lit(0)).cast("bigint"))
    return filled.select("cohort", "month_no", "n_shoppers", "n_active", _half_up("100 * n_active", "n_shoppers", 2).alias("retention_pct"),
                         F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def verified_rating_summary(ratings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per product: ratings by shoppers who had bought it by then, and all others.

    Purchases are reduced to the first one of each shopper and product, so no
    rating can count twice.
    """
    bought = purchases.where("quantity > 0").groupBy("user_id", "product_id").agg(F.min("bought_at").alias("first_bought"))
    rated = ratings.where(F.col("rated_at").isNotNull() & (F.abs("rating") < float("inf"))).select("user_id", "product_id", "rating", "rated_at")
    verified = F.coalesce(F.col("first_bought") <= F.col("rated_at"), F.lit(False))
    return rated.join(bought, ["user_id", "product_id"], "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_if(verified).alias("n_verified"),
        F.avg(F.when(verified, F.col("rating"))).alias("verified_mean"), F.avg(F.when(~verified, F.col("rating"))).alias("other_mean"))
