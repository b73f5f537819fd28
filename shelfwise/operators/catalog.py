"""Catalog operators: one name per product, name lookups and catalog checks.

The catalog arrives as lines; a product may be listed again on a later line
with another name, and the line with the largest ``list_seq`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import literal_rows


def dedupe_catalog(products: DataFrame) -> DataFrame:
    """One row per product_id: the columns of its line with the largest list_seq.

    A grouped ``max_by`` aggregates partially on each partition before the
    shuffle, so a product listed many times never gathers its lines in one task.
    Names and categories are copied as written, nulls included.
    """
    best = F.max_by(F.struct("product_name", "category", "list_seq"), "list_seq")
    return (
        products.groupBy("product_id")
        .agg(best.alias("w"))
        .select(
            "product_id",
            F.col("w.product_name").alias("product_name"),
            F.col("w.category").alias("category"),
            F.col("w.list_seq").alias("list_seq"),
        )
    )


def catalog_conflicts(products: DataFrame) -> DataFrame:
    """Products listed on two or more lines, with their distinct names and the winner.

    ``n_names`` counts distinct non-null names exactly as written.
    """
    return (
        products.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("product_name").alias("n_names"),
            F.max_by("product_name", "list_seq").alias("winning_name"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "product_id",
            F.col("n_lines").cast("bigint"),
            F.col("n_names").cast("bigint"),
            "winning_name",
        )
    )


def lookup_product(catalog: DataFrame, product_id: int) -> DataFrame:
    """The catalog row of one product; raises ``LookupError`` when the id is unknown.

    The check is eager on purpose: callers use it to fail before any training.
    """
    rows = (
        catalog.where(F.col("product_id") == F.lit(product_id).cast("bigint"))
        .select("product_id", "product_name")
        .limit(2)
        .collect()
    )
    if not rows:
        raise LookupError(f"product {product_id} is not in the catalog")
    return literal_rows(
        catalog.sparkSession, [(rows[0]["product_id"], rows[0]["product_name"])],
        "product_id BIGINT, product_name STRING",
    )


def attach_product_names(
    rows: DataFrame, catalog: DataFrame, strict: bool = False, name_col: str = "product_name"
) -> DataFrame:
    """Attach the catalog name to each row by product_id, many rows to one name.

    ``catalog`` must hold one row per product (see :func:`dedupe_catalog`), so
    the join never adds rows. An unlisted product gets a null name, or fails the
    job when ``strict`` is set.
    """
    names = catalog.select(
        "product_id", F.col("product_name").alias(name_col), F.lit(True).alias("_listed")
    )
    joined = rows.join(names, "product_id", "left")
    if strict:
        missing = F.raise_error(
            F.concat(F.lit("product has no catalog row: "), F.col("product_id").cast("string"))
        )
        joined = joined.where(F.when(F.col("_listed").isNotNull(), F.lit(True)).otherwise(missing.cast("boolean")))
    return joined.select(*rows.columns, name_col)


def orphan_ratings(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Rated products that never occur in the catalog, with rating and user counts.

    The anti join runs before the aggregation, so only orphan rows are grouped;
    a hot catalog product is never shuffled for it.
    """
    listed = products.select("product_id").distinct()
    return (
        ratings.join(listed, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
            F.count_distinct("user_id").cast("bigint").alias("n_users"),
        )
    )
