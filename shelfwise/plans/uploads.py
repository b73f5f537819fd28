"""Landing uploaded rating and catalog files as typed tables, and writing sorted rating files.

Ingest parses every uploaded line once, by the format its file name fixes, and
writes these tables under one folder, each partitioned by ``load_id``:

* ``ratings``: integer-id ratings (``ratings-*.csv``)
* ``catalog``: catalog lines (``products-*.csv``)
* ``string_ratings``: string-id ratings, user first (``keyed``, ``items``, ``colon``)
* ``quarantine``: rejected lines with their number and reason
* ``report``: the files of each load with their line counts, written last

A load counts from the moment its report is written, and a file's newest load
replaces all that earlier ones brought, whichever tables those rows were in.
Nothing written is changed or removed, so a run stopped half way leaves the
tables as they were. Read them with :func:`read_uploads` and
:func:`read_upload_report`, which leave replaced and unfinished loads out.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators.ordering import number_in_order
from shelfwise.session import output_dir, read_written
from shelfwise.sources import uploads as up
from shelfwise.sources.tables import load_ratings, load_upload_lines

STRING_KINDS = ("keyed", "items", "colon")
UPLOAD_TABLES = {
    "ratings": "user_id BIGINT, product_id BIGINT, rating DOUBLE, line_no BIGINT, file_name STRING",
    "catalog": "product_id BIGINT, product_name STRING, line_no BIGINT, file_name STRING",
    "string_ratings": "user_key STRING, product_key STRING, rating DOUBLE, kind STRING, line_no BIGINT, file_name STRING",
    "quarantine": "line_no BIGINT, line STRING, reason STRING, kind STRING, file_name STRING",
    "report": "file_name STRING, kind STRING, n_lines BIGINT, n_blank BIGINT, n_loaded BIGINT, n_rejected BIGINT, starts BOOLEAN",
}


def read_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of ``ratings-*.csv`` uploads, checked."""
    return up.read_rating_files(load_upload_lines(spark, root))


def read_product_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of ``products-*.csv`` uploads, checked."""
    return up.read_product_files(load_upload_lines(spark, root))


def read_keyed_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of ``keyed-*.csv`` uploads, checked."""
    return up.read_keyed_rating_files(load_upload_lines(spark, root))


def read_item_first_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of ``items-*.csv`` uploads, checked and returned user first."""
    return up.read_item_first_rating_files(load_upload_lines(spark, root))


def read_double_colon_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of ``ratings-*.dat`` uploads, checked."""
    return up.read_double_colon_rating_files(load_upload_lines(spark, root))


def ingest_lines(lines: DataFrame, out_dir: str, load_id: int | None = None, whole_files: bool = True) -> DataFrame:
    """Load ``lines`` into the tables under ``out_dir`` and return the report of all files there.

    Loads are ordered by ``load_id``, by default the time in nanoseconds; a
    load repeated under the same id with the same lines replaces itself. With
    ``whole_files`` false, a load without a file's line 1 continues the file
    instead of replacing it.
    """
    return ingest_parsed(up.parse_all_lines(lines), out_dir, load_id, whole_files)


def ingest_parsed(parsed: DataFrame, out_dir: str, load_id: int | None = None, whole_files: bool = True) -> DataFrame:
    """:func:`ingest_lines` for lines that :func:`shelfwise.sources.uploads.parse_all_lines` has parsed."""
    load_id = time.time_ns() if load_id is None else load_id
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    valid, blank = F.col("valid"), F.col("text") == ""
    report = parsed.groupBy("file_name").agg(
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(valid).alias("n_loaded"),
        F.count_if(~valid & ~blank).alias("n_rejected"),
        (F.lit(whole_files) | (F.min("line_no") == 1)).alias("starts"),
    )
    tables = {
        "ratings": parsed.where(valid & (F.col("kind") == "ratings")),
        "catalog": parsed.where(valid & (F.col("kind") == "products")),
        "string_ratings": parsed.where(valid & F.col("kind").isin(*STRING_KINDS)),
        "quarantine": parsed.where(~valid & ~blank).withColumnRenamed("text", "line"),
        "report": report,
    }
    for name, rows in tables.items():
        (rows.to(StructType.fromDDL(UPLOAD_TABLES[name])).withColumn("load_id", F.lit(load_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(f"{out_dir.rstrip('/')}/{name}"))
    parsed.unpersist()
    return read_upload_report(parsed.sparkSession, out_dir)


def _loads(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_written(spark, f"{out_dir.rstrip('/')}/{name}", StructType.fromDDL(UPLOAD_TABLES[name] + ", load_id BIGINT"))


def _current_loads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Report rows of each file's newest load and of those that continue it."""
    newest = F.max(F.when(F.col("starts"), F.col("load_id"))).over(Window.partitionBy("file_name"))
    loads = _loads(spark, out_dir, "report").withColumn("newest", newest)
    return loads.where(F.col("newest").isNull() | (F.col("load_id") >= F.col("newest")))


def read_uploads(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current rows of ``ratings``, ``catalog``, ``string_ratings`` or ``quarantine`` under ``out_dir``."""
    current = _current_loads(spark, out_dir).select("file_name", "load_id")
    return _loads(spark, out_dir, name).join(current, ["file_name", "load_id"], "left_semi").drop("load_id")


def read_upload_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per uploaded file: its kind, and how many lines are blank, loaded and rejected."""
    counts = [F.sum(c).alias(c) for c in ("n_lines", "n_blank", "n_loaded", "n_rejected")]
    return _current_loads(spark, out_dir).groupBy("file_name").agg(F.first("kind").alias("kind"), *counts)


def ingest_uploads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land every uploaded file as typed tables and report what each file loaded.

    Without ``out_dir`` the tables go to a new folder from :func:`output_dir`.
    """
    target = out_dir or output_dir(spark, "uploads")
    return ingest_lines(load_upload_lines(spark, root), target)


def sorted_rating_lines(ratings: DataFrame) -> DataFrame:
    """``pos, line`` of every rating row as ``user_id,product_id,rating`` in byte order."""
    line = F.format_string("%d,%d,%.1f", "user_id", "product_id", "rating")
    return number_in_order(ratings.select(line.alias("line")), ["line"], "pos").select("pos", "line")


def write_lines_in_order(numbered: DataFrame, path: str) -> None:
    """Write ``line`` as one headerless text data set whose part files follow ``pos``.

    ``numbered`` comes from :func:`number_in_order`, whose partitions already
    are the ranges of ``pos`` in order: each becomes a part file, with no shuffle.
    """
    numbered.sortWithinPartitions("pos").select("line").write.mode("errorifexists").text(path)


def write_sorted_rating_lines(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The rating store as byte-ordered ``user,product,score`` lines, written as one text data set.

    Returns the numbered lines; the text goes to ``out_path`` or a new folder
    from :func:`output_dir`.
    """
    numbered = sorted_rating_lines(load_ratings(spark, root, ["user_id", "product_id", "rating"]))
    write_lines_in_order(numbered, out_path or output_dir(spark, "rating-lines"))
    return numbered


# ---------------------------------------------------------------------------
# The same results in plain SQL over the table `upload_lines`, for cross-engine checks.

_LINES = r"""lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM upload_lines)"""
_ID = "'-?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _score_ok(expr: str) -> str:
    return f"(regexp_full_match({expr}, {_DEC}) AND isfinite(TRY_CAST({expr} AS DOUBLE)))"


def _id_ok(expr: str) -> str:
    return f"(regexp_full_match({expr}, {_ID}) AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


READ_RATING_FILES_SQL = f"""WITH {_LINES},
f AS (SELECT file_name, line_no, string_split(text, ',') AS p FROM lines
      WHERE regexp_full_match(file_name, 'ratings-.*\\.csv') AND text <> ''),
c AS (SELECT *, len(p) = 3 AND {_id_ok('p[1]')} AND {_id_ok('p[2]')} AND {_score_ok('p[3]')} AS ok FROM f)
SELECT file_name, line_no,
       CASE WHEN ok THEN CAST(p[1] AS BIGINT) END AS user_id,
       CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS product_id,
       CASE WHEN ok THEN CAST(p[3] AS DOUBLE) END AS rating,
       coalesce(ok, false) AS valid
FROM c"""

READ_PRODUCT_FILES_SQL = f"""WITH {_LINES},
f AS (SELECT file_name, line_no, string_split(text, ',') AS p FROM lines
      WHERE regexp_full_match(file_name, 'products-.*\\.csv') AND text <> ''),
c AS (SELECT *, len(p) >= 2 AND {_id_ok('p[1]')} AS ok FROM f)
SELECT file_name, line_no,
       CASE WHEN ok THEN CAST(p[1] AS BIGINT) END AS product_id,
       CASE WHEN ok THEN p[2] END AS product_name,
       coalesce(ok, false) AS valid
FROM c"""


def _string_reader_sql(pattern: str, sep: str, user: int, product: int) -> str:
    return f"""WITH {_LINES},
f AS (SELECT file_name, line_no, string_split(text, '{sep}') AS p FROM lines
      WHERE regexp_full_match(file_name, '{pattern}') AND text <> ''),
c AS (SELECT *, len(p) = 3 AND p[{user}] <> '' AND p[{product}] <> '' AND {_score_ok('p[3]')} AS ok FROM f)
SELECT file_name, line_no,
       CASE WHEN ok THEN p[{user}] END AS user_key,
       CASE WHEN ok THEN p[{product}] END AS product_key,
       CASE WHEN ok THEN CAST(p[3] AS DOUBLE) END AS rating,
       coalesce(ok, false) AS valid
FROM c"""


READ_KEYED_RATING_FILES_SQL = _string_reader_sql("keyed-.*\\.csv", ",", 1, 2)
READ_ITEM_FIRST_RATING_FILES_SQL = _string_reader_sql("items-.*\\.csv", ",", 2, 1)
READ_DOUBLE_COLON_RATING_FILES_SQL = _string_reader_sql("ratings-.*\\.dat", "::", 1, 2)

WRITE_SORTED_RATING_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line)::BIGINT AS pos, line FROM (
  SELECT printf('%d,%d,%.1f', user_id, product_id, rating) AS line
  FROM ratings WHERE lower(CAST(rating AS VARCHAR)) <> 'nan')"""
