"""Global order positions without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize


def number_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    pos_col: str = "pos",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_col``: each row's position in the global ``order``, from ``start``.

    ``row_number()`` over an unpartitioned window would move every row into one
    task. Instead the rows are range partitioned on the order, sorted within
    partitions and stamped with their partition index and place, then frozen
    (written out) so the stamps cannot change on a recomputation. A row's
    position is its partition's offset plus its place inside the partition;
    only one count per partition is combined in a single place and broadcast
    back. Rows equal in the order get consecutive
    positions in an unspecified order among themselves.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id packs the range partition's index above bit 33 and the row's place
    # below. It is stamped before the rows are frozen, because a later read may
    # split or order the frozen files differently.
    ordered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    frozen = materialize(ordered)
    located = frozen.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_place", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # offsets has one row per partition: a bounded broadcast.
    numbered = located.join(F.broadcast(offsets), "_part").withColumn(
        pos_col, (F.col("_off") + F.col("_place") + F.lit(start)).cast("bigint")
    )
    return numbered.drop("_id", "_part", "_place", "_off")
