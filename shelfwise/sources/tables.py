"""Typed loaders for the shop's stored tables.

Each loader reads one Parquet table under a root folder and selects only the
columns its callers need, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import read_table

RATING_COLUMNS = ("user_id", "product_id", "rating", "rated_at", "loaded_at")


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose score is a number: NaN (and null) scores are left out.

    Every repeat is kept; out-of-range scores are kept as they are.
    """
    return ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating"))


def load_ratings(spark: SparkSession, root: str, columns=RATING_COLUMNS) -> DataFrame:
    """The rating store with NaN scores removed."""
    return usable_ratings(read_table(spark, root, "ratings").select(*columns))


def load_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products").select(
        "product_id", "product_name", "category", "list_seq"
    )


def load_purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def load_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_lines").select("file_name", "line_no", "line")


def load_review_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_blocks").select("dump_file", "block_no", "block")


def load_product_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_pages").select(
        "product_key", "url", "status", "html", "fetched_at"
    )


def load_request_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_ratings").select(
        "request_id", "product_id", "product_key", "rating", "asked_at"
    )
