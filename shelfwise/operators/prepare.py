"""Preparing ratings for training: seeds, splits, activity filters, sampling and id dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import number_in_order
from shelfwise.session import DEFAULT_MAX_BROADCAST_ROWS, join_lookup, literal_rows

SPLIT_TRAINING = "training"
SPLIT_VALIDATION = "validation"
SPLIT_TEST = "test"


def observed_pairs(ratings: DataFrame) -> DataFrame:
    """The (user, product) pair of every rating row; a pair rated k times appears k times."""
    return ratings.select("user_id", "product_id")


def add_seed_ratings(ratings: DataFrame, seeds: DataFrame) -> DataFrame:
    """UNION ALL of the rating store and asking shoppers' seed ratings (nothing removed)."""
    cols = ["user_id", "product_id", "rating"]
    return ratings.select(*cols).unionByName(seeds.select(*cols))


def request_seed_ratings(requests: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Seed rows of asking shoppers in the catalog id world: request_id serves as user_id.

    Rows without a product_id are left out. With ``distinct_rows``, exact
    repeated request rows count once.
    """
    rows = requests.where(F.col("product_id").isNotNull())
    if distinct_rows:
        rows = rows.dropDuplicates()
    return rows.select(
        F.col("request_id").alias("user_id"), "product_id", F.col("rating").cast("double")
    )


def pair_bucket(user_col: str = "user_id", product_col: str = "product_id") -> "F.Column":
    """The split key of a pair: ``(user_id * 31 + product_id) mod 10``; repeats share it."""
    return F.pmod(F.col(user_col) * F.lit(31) + F.col(product_col), F.lit(10)).cast("int")


def hashed_pair_bucket(user_col: str = "user_id", product_col: str = "product_id") -> "F.Column":
    """A split key from a 64-bit hash of the pair, in 0..9; repeats share it."""
    return F.pmod(F.xxhash64(F.col(user_col), F.col(product_col)), F.lit(10)).cast("int")


def split_of(bucket_col: str = "bucket", bounds: tuple[int, int] = (6, 8)) -> "F.Column":
    """``training`` below ``bounds[0]``, ``validation`` below ``bounds[1]``, else ``test``."""
    b = F.col(bucket_col)
    return (
        F.when(b < bounds[0], F.lit(SPLIT_TRAINING))
        .when(b < bounds[1], F.lit(SPLIT_VALIDATION))
        .otherwise(F.lit(SPLIT_TEST))
    )


def split_ratings(ratings: DataFrame, bucket=None, bounds: tuple[int, int] = (6, 8)) -> DataFrame:
    """Add ``bucket`` (default :func:`pair_bucket`) and ``split`` to every rating row."""
    b = pair_bucket() if bucket is None else bucket
    return ratings.withColumn("bucket", b).withColumn("split", split_of("bucket", bounds))


def split_counts(split_rows: DataFrame) -> DataFrame:
    """Row counts of the training, validation and test splits, in one aggregate pass."""
    s = F.col("split")
    return split_rows.agg(
        F.count_if(s == SPLIT_TRAINING).cast("bigint").alias("n_training"),
        F.count_if(s == SPLIT_VALIDATION).cast("bigint").alias("n_validation"),
        F.count_if(s == SPLIT_TEST).cast("bigint").alias("n_test"),
    )


def _active_users(ratings: DataFrame, min_n: int, max_n: int) -> DataFrame:
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") >= min_n) & (F.col("n") < max_n)).select("user_id")


def filter_users_by_activity(
    ratings: DataFrame, min_n: int, max_n: int,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Every row of users with ``min_n <= rows < max_n`` (rows, not distinct products).

    Counting is a grouped count with map-side combining, and rows are kept by a
    semi join with the qualifying users, so no user's rows are gathered whole;
    the busiest users fail the upper bound and never reach one task.
    """
    keep = _active_users(ratings, min_n, max_n)
    return join_lookup(ratings, keep, "user_id", "left_semi", max_broadcast_rows=max_broadcast_rows)


def filter_retention(ratings: DataFrame, min_n: int, max_n: int) -> DataFrame:
    """``n_kept`` rows that :func:`filter_users_by_activity` keeps out of ``n_total``.

    Computed from per-user counts alone, without re-reading the rows.
    """
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    inside = (F.col("n") >= min_n) & (F.col("n") < max_n)
    return counts.agg(
        F.coalesce(F.sum(F.when(inside, F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("n_kept"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
    )


def sample_products(ratings: DataFrame, n: int = 1, seed: int = 42) -> DataFrame:
    """``n`` distinct rated products drawn uniformly without replacement, repeatable by seed.

    Each distinct id gets the key ``xxhash64(seed, id)``; the ``n`` smallest keys
    win. The draw depends only on the seed and the ids, never on partitioning,
    and every product is equally likely whatever its row count.
    """
    ids = ratings.select("product_id").distinct()
    key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("product_id"))
    return ids.orderBy(key, F.col("product_id")).limit(n).select("product_id")


def group_by_product(ratings: DataFrame) -> DataFrame:
    """One row per product: its row count and all its (user_id, rating) pairs, sorted.

    The list is the product's whole history in one value, so a very popular
    product yields a very large row; keep this out of hot paths.
    """
    return ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.array_sort(F.collect_list(F.struct("user_id", "rating"))).alias("ratings"),
    )


def dense_index(
    values: DataFrame,
    key_col: str,
    reserved: Sequence = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the distinct non-null values of ``key_col`` from 0 without gaps, ascending.

    ``reserved`` keys take the first indices in the order given, and the other
    keys follow. Numbering uses :func:`number_in_order`, so no single task
    sees all keys. Returns ``key, idx INT``; an index beyond the 32-bit range
    fails the job.
    """
    spark = values.sparkSession
    keys = values.select(F.col(key_col).alias("key")).where(F.col("key").isNotNull()).distinct()
    if reserved:
        keys = keys.where(~F.col("key").isin(list(reserved)))
    numbered = number_in_order(keys, ["key"], "idx", start=len(reserved), num_partitions=num_partitions)
    numbered = numbered.select("key", F.col("idx").cast("int").alias("idx"))
    if reserved:
        key_type = keys.schema["key"].dataType.simpleString()
        head = literal_rows(spark, [(k, i) for i, k in enumerate(reserved)], f"key {key_type}, idx INT")
        numbered = head.unionByName(numbered)
    return numbered


def build_id_dictionary(
    ratings: DataFrame, reserved_users: Sequence = (-1,)
) -> DataFrame:
    """Dense 32-bit indices for users and products: ``kind, key, idx``.

    Users and products are numbered separately from 0 in ascending id order;
    the reserved asking user takes user index 0 and shifts the others by one.
    """
    users = dense_index(ratings, "user_id", reserved=reserved_users).select(
        F.lit("user").alias("kind"), F.col("key").cast("bigint"), "idx"
    )
    products = dense_index(ratings, "product_id").select(
        F.lit("product").alias("kind"), F.col("key").cast("bigint"), "idx"
    )
    return users.unionByName(products)


def encode_keys(
    rows: DataFrame,
    user_dict: DataFrame,
    product_dict: DataFrame,
    user_col: str = "user_key",
    product_col: str = "product_key",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replace key columns by dictionary indices ``user_idx`` and ``product_idx``.

    A key missing from its dictionary fails the job.
    """
    u = user_dict.select(F.col("key").alias(user_col), F.col("idx").alias("user_idx"))
    p = product_dict.select(F.col("key").alias(product_col), F.col("idx").alias("product_idx"))
    out = join_lookup(rows, u, user_col, "left", max_broadcast_rows=max_broadcast_rows)
    out = join_lookup(out, p, product_col, "left", max_broadcast_rows=max_broadcast_rows)
    fail_u = F.raise_error(F.concat(F.lit("unknown user key: "), F.col(user_col).cast("string")))
    fail_p = F.raise_error(F.concat(F.lit("unknown product key: "), F.col(product_col).cast("string")))
    return (
        out.where(F.when(F.col("user_idx").isNotNull(), F.lit(True)).otherwise(fail_u.cast("boolean")))
        .where(F.when(F.col("product_idx").isNotNull(), F.lit(True)).otherwise(fail_p.cast("boolean")))
        .drop(user_col, product_col)
    )


def decode_keys(
    rows: DataFrame,
    user_dict: DataFrame,
    product_dict: DataFrame,
    user_col: str = "user_key",
    product_col: str = "product_key",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The inverse of :func:`encode_keys`; an index missing from its dictionary fails the job."""
    u = user_dict.select(F.col("idx").alias("user_idx"), F.col("key").alias(user_col))
    p = product_dict.select(F.col("idx").alias("product_idx"), F.col("key").alias(product_col))
    out = join_lookup(rows, u, "user_idx", "left", max_broadcast_rows=max_broadcast_rows)
    out = join_lookup(out, p, "product_idx", "left", max_broadcast_rows=max_broadcast_rows)
    fail_u = F.raise_error(F.concat(F.lit("unknown user index: "), F.col("user_idx").cast("string")))
    fail_p = F.raise_error(F.concat(F.lit("unknown product index: "), F.col("product_idx").cast("string")))
    return (
        out.where(F.when(F.col(user_col).isNotNull(), F.lit(True)).otherwise(fail_u.cast("boolean")))
        .where(F.when(F.col(product_col).isNotNull(), F.lit(True)).otherwise(fail_p.cast("boolean")))
        .drop("user_idx", "product_idx")
    )


def unseen_candidates(
    requests: DataFrame, catalog: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Each asking shopper paired with every catalog product its rows do not name.

    The result is by definition asking shoppers times catalog products, for any
    number of either. The shoppers are dealt out over all tasks and the pairs
    are made and checked where they arise: while the catalog and the named
    products are small enough to broadcast, no pair is shuffled. Ranked
    recommendations never build this table; they ask the model for each
    shopper's top products directly.
    """
    named = requests.where(F.col("product_id").isNotNull())
    # A fixed number of partitions, since the few shoppers would else be joined into one task.
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shoppers = named.select("request_id").repartition(parts, "request_id").distinct()
    products = catalog.select("product_id")
    if products.count() <= max_broadcast_rows:
        products = F.broadcast(products)
    seeded = named.select("request_id", "product_id").distinct()
    pairs = join_lookup(shoppers.crossJoin(products), seeded, ["request_id", "product_id"], "left_anti",
                        max_broadcast_rows=max_broadcast_rows)
    return pairs.select("request_id", "product_id")
