"""Readers for uploaded text files, held as lines ``(file_name, line_no, line)``.

A file's name fixes its format:

=====================  ===========================================  ==========
name                   fields                                        kind
=====================  ===========================================  ==========
``ratings-*.csv``      ``user_id,product_id,score`` (integer ids)   ratings
``products-*.csv``     ``product_id,name[,more fields]``            products
``keyed-*.csv``        ``user_key,product_key,score``               keyed
``items-*.csv``        ``product_key,user_key,score``               items
``ratings-*.dat``      ``user_key::product_key::score``             colon
=====================  ===========================================  ==========

Files have no quoting, so lines are split on the separator, never parsed as
CSV. One trailing carriage return is dropped; a line that is then empty is
blank and yields nothing. Nothing else is trimmed. Every other line is either
valid or kept with ``valid = false`` and null fields, so a bad line never fails
a job unless strict mode is asked for. All checks are column expressions, so
lines are parsed where they are read, in parallel, with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File name patterns of each kind (regular expressions over the whole name).
KIND_PATTERNS = {
    "ratings": r"^ratings-.*\.csv$",
    "products": r"^products-.*\.csv$",
    "keyed": r"^keyed-.*\.csv$",
    "items": r"^items-.*\.csv$",
    "colon": r"^ratings-.*\.dat$",
}

# What separates the fields of a kind, where it is not a comma.
SEPARATORS = {"colon": "::"}

# Both patterns end in \z, since $ would also match before a final line break.
# An id: optional minus sign and ASCII digits (range checked by the cast).
ID_PATTERN = r"\A-?[0-9]+\z"
# A plain decimal: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def file_kind(name_col: str = "file_name") -> Column:
    """The format a file's name fixes, or null for an unknown name."""
    name = F.col(name_col)
    expr = None
    for kind, pattern in KIND_PATTERNS.items():
        cond = name.rlike(pattern)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit(None).cast("string"))


def strip_one_cr(line_col: str = "line") -> Column:
    """The line without one trailing carriage return."""
    line = F.col(line_col)
    return F.when(line.endswith("\r"), F.expr(f"substring({line_col}, 1, length({line_col}) - 1)")).otherwise(line)


def parse_id(text: Column) -> Column:
    """A 64-bit id from text, or null when it is not an id or out of range."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_score(text: Column) -> Column:
    """A finite score from plain decimal text, else null (NaN and infinities are invalid)."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def _split_fields(rows: DataFrame, separator: Column | str) -> DataFrame:
    """``rows`` with the fields ``_f`` of each ``text``, and the ids and the score that they may hold.

    Each is a column of its own, so the checks of all formats refer to it instead of repeating it.
    """
    rows = rows.withColumn("_f", F.split(F.col("text"), separator, -1))
    first, second, third = (F.get(F.col("_f"), i) for i in range(3))
    return rows.withColumns({"_first_id": parse_id(first), "_second_id": parse_id(second), "_score": parse_score(third)})


def _format(kind: str) -> tuple[list[tuple[Column, str]], dict[str, Column]]:
    """The checks of one kind's fields, in order, and the values they yield."""
    first, second = (F.get(F.col("_f"), i) for i in range(2))
    if kind == "products":
        product = F.col("_first_id")
        checks = [(F.size("_f") >= 2, "field count"), (product.isNotNull(), "product id")]
        return checks, {"product_id": product, "product_name": second}
    score = F.col("_score")
    if kind == "ratings":
        user, product = F.col("_first_id"), F.col("_second_id")
        keys = [(user.isNotNull(), "user id"), (product.isNotNull(), "product id")]
        values = {"user_id": user, "product_id": product, "rating": score}
    else:
        user, product = (second, first) if kind == "items" else (first, second)
        keys = [(user != "", "user key"), (product != "", "product key")]
        values = {"user_key": user, "product_key": product, "rating": score}
    return [(F.size("_f") == 3, "field count"), *keys, (score.isNotNull(), "score")], values


def _reason(kind: str) -> Column:
    """Why a line of this kind is invalid: its first failed check, or null when it is valid."""
    reason = F.lit(None).cast("string")
    for ok, why in reversed(_format(kind)[0]):
        reason = F.when(F.coalesce(ok, F.lit(False)), reason).otherwise(F.lit(why))
    return reason


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """The non-blank lines of one kind's files with fields, ``valid``, ``reason`` and the line ``text``."""
    texts = lines.where(F.col("file_name").rlike(KIND_PATTERNS[kind])).select("file_name", "line_no", strip_one_cr("line").alias("text"))
    parsed = _split_fields(texts.where(F.col("text") != ""), SEPARATORS.get(kind, ",")).withColumn("reason", _reason(kind))
    valid = F.col("reason").isNull()
    values = [F.when(valid, value).alias(name) for name, value in _format(kind)[1].items()]
    return parsed.select("file_name", "line_no", "text", *values, valid.alias("valid"), "reason")


PARSED = {
    "user_id": "bigint", "product_id": "bigint", "product_name": "string", "user_key": "string",
    "product_key": "string", "rating": "double",
}


def parse_all_lines(lines: DataFrame) -> DataFrame:
    """Each line of every file, read once: ``kind``, the fields of its format, ``valid``, ``reason`` and ``text``.

    Blank lines have an empty text and no reason; a null line counts as blank.
    Other lines of files with an unknown name are invalid.
    """
    lines = lines.withColumn("line", F.coalesce("line", F.lit("")))
    rows = lines.select("file_name", "line_no", strip_one_cr("line").alias("text"), file_kind().alias("kind"))
    separator = F.lit(",")
    for kind, other in SEPARATORS.items():
        separator = F.when(F.col("kind") == kind, F.lit(other)).otherwise(separator)
    rows = _split_fields(rows, separator)
    reason = F.when(F.col("text") == "", F.lit(None).cast("string"))
    for kind in KIND_PATTERNS:
        reason = reason.when(F.col("kind") == kind, _reason(kind))
    rows = rows.withColumn("reason", reason.otherwise(F.lit("file name")))
    rows = rows.withColumn("valid", (F.col("text") != "") & F.col("reason").isNull())
    found = dict.fromkeys(PARSED, F.lit(None))
    for kind in KIND_PATTERNS:
        valid = F.col("valid") & (F.col("kind") == kind)
        for name, value in _format(kind)[1].items():
            found[name] = F.when(valid, value).otherwise(found[name])
    fields = [value.cast(PARSED[name]).alias(name) for name, value in found.items()]
    return rows.select("file_name", "line_no", "text", "kind", *fields, "valid", "reason")


def _strict(df: DataFrame, strict: bool) -> DataFrame:
    if not strict:
        return df
    fail = F.raise_error(
        F.concat(F.lit("invalid line "), F.col("line_no").cast("string"), F.lit(" of "),
                 F.col("file_name"), F.lit(": "), F.col("reason"))
    )
    # In a filter, the check also runs when the caller drops every column it reads.
    return df.where(F.when(F.col("valid"), F.lit(True)).otherwise(fail.cast("boolean")))


def _public(df: DataFrame, cols: list[str], strict: bool) -> DataFrame:
    return _strict(df, strict).select("file_name", "line_no", *cols, "valid")


def read_rating_files(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``ratings-*.csv``: exactly three comma fields, two ids and a score."""
    return _public(parse_lines(lines, "ratings"), ["user_id", "product_id", "rating"], strict)


def read_product_files(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``products-*.csv``: an id, then a name cut at the next comma; further fields ignored."""
    return _public(parse_lines(lines, "products"), ["product_id", "product_name"], strict)


def read_keyed_rating_files(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``keyed-*.csv``: ``user_key,product_key,score`` with string keys kept exactly."""
    return _public(parse_lines(lines, "keyed"), ["user_key", "product_key", "rating"], strict)


def read_item_first_rating_files(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``items-*.csv``: ``product_key,user_key,score``, returned user first."""
    return _public(parse_lines(lines, "items"), ["user_key", "product_key", "rating"], strict)


def read_double_colon_rating_files(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``ratings-*.dat``: ``user_key::product_key::score``; single colons do not separate."""
    return _public(parse_lines(lines, "colon"), ["user_key", "product_key", "rating"], strict)


READERS = {
    "ratings": read_rating_files,
    "products": read_product_files,
    "keyed": read_keyed_rating_files,
    "items": read_item_first_rating_files,
    "colon": read_double_colon_rating_files,
}
