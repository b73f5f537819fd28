"""A content-addressed WARC archive: payload bytes stored once, exact record headers apart.

``write_archive`` writes two tables below a folder. ``payloads`` holds each
distinct payload once under its SHA-256 digest; ``headers`` holds one WARC/1.1
header block per page, byte for byte. ``read_archive`` joins the two again,
after checking each stored payload against the digest that names it, and
``restore_records`` returns whole WARC records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import scratch_folder
from shelfwise.session import read_table

# Shorter payloads are never written as references to an earlier record.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def _line(name: str, value: Column) -> Column:
    """``name: value`` with its line end, or nothing where the value is null; line breaks are escaped."""
    clean = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _header(date: str) -> Column:
    revisit = F.col("record_type") == "revisit"
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_ID}"), F.col("first_id").cast("string"), F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.lit("text/html")),
        _line("Content-Length", F.col("bytes")),
        F.lit("\r\n"),
    ).cast("binary")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every page of ``pages`` (page_id, url, html) below the new folder ``folder``.

    A null html is an empty payload and a null url is left out of the header.
    Of records with equal payloads of at least 100 bytes, those with the
    smallest page_id are responses and the others revisit it; rows that repeat a
    page are separate records. Other columns are not read.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = records.select("page_id", "url", "digest", F.length("payload").cast("long").alias("bytes"))
    first = facts.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("records")).where("records > 1 AND first_id IS NOT NULL")
    typed = facts.join(first, "digest", "left").withColumn("record_type", F.when(
        F.col("first_id").isNull() | F.col("page_id").eqNullSafe(F.col("first_id")), "response").otherwise("revisit"))
    typed.select("digest", _header(date).alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")
    once = records.groupBy("digest").agg(F.first("payload").alias("payload"))
    once.write.option("compression", "zstd").parquet(f"{folder}/payloads")


def _field(name: str, pattern: str) -> Column:
    value = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest are taken anew from the stored payload, not from the
    header. The read fails if a payload does not match the digest it is stored
    under, or if a record's payload is missing.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        F.col("digest").alias("stored_under"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))
    headers = spark.read.parquet(f"{folder}/headers").withColumn("named", _field("WARC-Payload-Digest", "sha256:([0-9a-f]+)"))
    joined = headers.join(payloads, F.col("named") == F.col("stored_under"), "left")
    checked = joined.where(F.when(F.col("payload_digest").eqNullSafe(F.col("named")), True).otherwise(
        F.raise_error(F.concat(F.lit("archived payload missing or damaged: "), F.coalesce("named", F.lit("no digest")))).cast("boolean")))
    return checked.select(
        _field("WARC-Record-ID", f"<{_ID}(-?[0-9]+)>").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        _field("WARC-Type", "([a-z]+)").alias("record_type"), _field("WARC-Refers-To", f"<{_ID}(-?[0-9]+)>").cast("long").alias("refers_to"))


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """page_id and the whole WARC record: header block, payload and closing line ends."""
    headers = spark.read.parquet(f"{folder}/headers")
    whole = F.concat("header", "payload", F.lit("\r\n\r\n").cast("binary"))
    return headers.join(spark.read.parquet(f"{folder}/payloads"), "digest").select(
        _field("WARC-Record-ID", f"<{_ID}(-?[0-9]+)>").cast("long").alias("page_id"), whole.alias("record"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page in a new folder on shared storage and read the archive back."""
    folder = scratch_folder(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder)
