"""Ranking operators: overall and per-group top-k, listings and score shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.formatting import numbered_line, one_decimal, score_text


def top_predictions(
    scored: DataFrame, k: int = 5, tie_cols: Sequence[str] = ("user_id", "product_id")
) -> DataFrame:
    """The ``k`` rows with the highest prediction over all rows, numbered from 1.

    Ties go to the smaller ``tie_cols``. Spark plans ``orderBy(...).limit(k)`` as
    a per-partition top-k followed by a merge of ``k`` rows per partition, so
    no full sort happens. Repeated rows count separately.
    """
    order = [F.col("prediction").desc(), *[F.col(c).asc() for c in tie_cols]]
    top = scored.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows after the limit.
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_per_group(
    scored: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order_cols: Sequence,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, with a dense ``rank`` from 1.

    ``row_number`` with a ``rank <= k`` filter becomes a group limit that Spark
    also applies before the shuffle, so a huge group sends at most ``k`` rows per
    map partition across the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def top_for_users(scored: DataFrame, k: int = 50) -> DataFrame:
    """Each user's ``k`` highest-scored rows, ties by product_id, numbered from 1."""
    ranked = top_per_group(
        scored, ["user_id"], k, [F.col("prediction").desc(), F.col("product_id").asc()]
    )
    return ranked.select("user_id", "rank", "product_id", "prediction")


def score_share(rows: DataFrame, by: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    """Add ``share_pct``: each row's percentage of its list's total rounded score.

    The percentage is rounded half up to one decimal and is null when the
    total is zero. ``by`` names the list key; an empty ``by`` is one list (use
    it only on a bounded result such as a top-k).
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    # Whole tenths, so that sums are exact and the quotient is rounded only once.
    tenths = (F.col(score_col).cast("decimal(20,1)") * 10).cast("decimal(20,0)")
    shared = rows.withColumn("_tenths", tenths).withColumn("_total", F.sum("_tenths").over(w))
    share = F.expr("sign(_tenths) * sign(_total) * ((abs(_tenths) * 2000 + abs(_total)) div (2 * abs(_total))) / 10").cast("double")
    return shared.withColumn("share_pct", F.when(F.col("_total") != 0, share)).drop("_tenths", "_total")


def format_results(rows: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Add ``score`` (one decimal, half up) and ``score_text`` (``'%.1f'``)."""
    return rows.withColumn("score", one_decimal(prediction_col)).withColumn(
        "score_text", score_text(prediction_col)
    )


def ranked_listing(rows: DataFrame, rank_col: str = "rank", name_col: str = "product_name") -> DataFrame:
    """Add ``line``: ``' 1: name'`` for each ranked row."""
    return rows.withColumn("line", numbered_line(rank_col, name_col))
