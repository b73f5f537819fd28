"""JSON forms of result records, and strict readers for them.

A result record is a product name and a score text, exported under the keys
``productId`` and ``nooforders`` (the names the shop's pages read). Writers
are ``to_json`` over structs, so every string is escaped. Readers parse into
``VARIANT`` and check each field's type, so a number is never silently read
as a string and one bad element never nulls a whole array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_KEY = "productId"
SCORE_KEY = "nooforders"


def _record(name: Column, score: Column) -> Column:
    return F.struct(name.alias(NAME_KEY), score.alias(SCORE_KEY))


def result_json(name_col: str = "product_name", score_col: str = "score_text", pretty: bool = False) -> Column:
    """One object with both fields as strings; nulls are written as JSON null."""
    opts = {"ignoreNullFields": "false"}
    if pretty:
        opts["pretty"] = "true"
    return F.to_json(_record(F.col(name_col), F.col(score_col)), opts)


def result_json_numeric(name_col: str = "product_name", prediction_col: str = "prediction") -> Column:
    """One compact object whose score is a JSON number with one decimal (``5.3``)."""
    score = F.round(F.col(prediction_col), 1).cast("decimal(20,1)")
    return F.to_json(_record(F.col(name_col), score), {"ignoreNullFields": "false"})


def results_to_json_array(
    rows: DataFrame, by: list[str], rank_col: str = "rank",
    name_col: str = "product_name", score_col: str = "score_text",
) -> DataFrame:
    """One bare JSON array per list (``by``), its objects in rank order.

    Each list is one output value, so it is gathered in one task; lists here
    are bounded top-k recommendations, never whole histories.
    """
    items = F.struct(F.col(rank_col).alias("r"), _record(F.col(name_col), F.col(score_col)).alias("o"))
    grouped = rows.groupBy(*by).agg(F.sort_array(F.collect_list(items)).alias("_items"))
    ordered = F.transform("_items", lambda x: x["o"])
    return grouped.select(*by, F.to_json(ordered, {"ignoreNullFields": "false"}).alias("json"))


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _valid_record(v: Column) -> Column:
    return _is_string(_field(v, NAME_KEY)) & _is_string(_field(v, SCORE_KEY))


def results_from_json(rows: DataFrame, column: str) -> DataFrame:
    """Strictly read one result object per row.

    Adds ``product_name``, ``score_text`` and ``error``: null on success,
    ``json`` when the text is not JSON, ``object`` when it is not an object,
    ``field`` when either field is missing or not a string. Other fields are
    ignored.
    """
    v = F.try_parse_json(F.col(column))
    kind = F.schema_of_variant(v)
    is_object = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    error = (
        F.when(v.isNull(), F.lit("json"))
        .when(~is_object, F.lit("object"))
        .when(~_valid_record(v), F.lit("field"))
    )
    ok = error.isNull()
    return rows.select(
        "*",
        F.when(ok, F.try_variant_get(v, f"$.{NAME_KEY}", "string")).alias("product_name"),
        F.when(ok, F.try_variant_get(v, f"$.{SCORE_KEY}", "string")).alias("score_text"),
        error.alias("error"),
    )


def results_from_json_array(rows: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Read result arrays: one row per valid element with its 0-based ``pos``.

    Invalid elements (not an object, or a field missing or not a string) are
    dropped silently. A text that is not JSON, or not an array, gives one row
    with ``error`` set (``json`` or ``array``) and null fields.
    """
    v = F.try_parse_json(F.col(column))
    kind = F.schema_of_variant(v)
    is_array = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    error = F.when(v.isNull(), F.lit("json")).when(~is_array, F.lit("array"))
    base = rows.select(*keep, v.alias("_v"), error.alias("error"))
    good = base.where(F.col("error").isNull()).select(
        *keep, F.posexplode(F.col("_v").try_cast("array<variant>")).alias("pos", "_e"), "error"
    ).where(_valid_record(F.col("_e")))
    good = good.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("_e", f"$.{NAME_KEY}", "string").alias("product_name"),
        F.try_variant_get("_e", f"$.{SCORE_KEY}", "string").alias("score_text"),
        "error",
    )
    bad = base.where(F.col("error").isNotNull()).select(
        *keep, F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("string").alias("score_text"), "error",
    )
    return good.unionByName(bad)
