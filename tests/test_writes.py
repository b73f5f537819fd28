"""Jobs that write: idempotent ingest, per-file replacement and whole-export replacement."""

from pathlib import Path

from pyspark.sql import functions as F

from shelfwise.operators.ordering import number_in_order
from shelfwise.plans import uploads as up
from shelfwise.plans.recommendations import read_export, replace_export
from shelfwise.sources import versions
from shelfwise.sources.uploads import parse_all_lines

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def test_ingest_is_idempotent_and_replaces_only_reuploaded_files(spark, scratch_dir):
    # Made up for the test: two uploads, one later re-uploaded with other content.
    first = spark.createDataFrame([
        ("ratings-a.csv", 1, "1,2,3.0"), ("ratings-a.csv", 2, "1,2"), ("ratings-a.csv", 3, ""),
        ("keyed-b.csv", 1, "U1,P1,4.0\r"), ("items-c.csv", 1, "P2,U2,5.0"),
    ], LINES_SCHEMA)
    out = f"{scratch_dir}/landing"
    report = {r["file_name"]: r for r in up.ingest_lines(first, out).collect()}
    assert (report["ratings-a.csv"]["n_loaded"], report["ratings-a.csv"]["n_rejected"],
            report["ratings-a.csv"]["n_blank"]) == (1, 1, 1)
    up.ingest_lines(first, out)
    ratings = up.read_uploads(spark, out, "ratings")
    assert ratings.count() == 1
    strings = up.read_uploads(spark, out, "string_ratings")
    assert sorted((r["user_key"], r["product_key"]) for r in strings.collect()) == [("U1", "P1"), ("U2", "P2")]
    assert up.read_uploads(spark, out, "quarantine").select("reason").first()["reason"] == "field count"

    again = spark.createDataFrame([("ratings-a.csv", 1, "7,8,1.5"), ("ratings-a.csv", 2, "9,9,2.0")], LINES_SCHEMA)
    up.ingest_lines(again, out)
    ratings = up.read_uploads(spark, out, "ratings")
    assert sorted((r["user_id"], r["product_id"]) for r in ratings.collect()) == [(7, 8), (9, 9)]
    assert up.read_uploads(spark, out, "string_ratings").count() == 2
    assert up.read_uploads(spark, out, "quarantine").count() == 0  # the clean upload replaced the bad line too

    report = up.ingest_lines(spark.createDataFrame([("ratings-a.csv", 1, "bad"), ("notes.txt", 1, "x")], LINES_SCHEMA), out)
    assert {r["file_name"]: (r["n_loaded"], r["n_rejected"]) for r in report.collect()} == {
        "ratings-a.csv": (0, 1), "notes.txt": (0, 1), "keyed-b.csv": (1, 0), "items-c.csv": (1, 0)}
    assert up.read_uploads(spark, out, "ratings").count() == 0
    assert up.read_uploads(spark, out, "quarantine").count() == 2


def test_a_load_stopped_before_its_report_changes_nothing(spark, scratch_dir):
    # Made up for the test: rows of a second load whose report was never written.
    out = f"{scratch_dir}/stopped"
    up.ingest_lines(spark.createDataFrame([("ratings-a.csv", 1, "1,2,3.0")], LINES_SCHEMA), out, load_id=1)
    stray = spark.createDataFrame([(8, 8, 1.0, 1, "ratings-a.csv")], up.UPLOAD_TABLES["ratings"])
    stray.write.parquet(f"{out}/ratings/load_id=2")
    assert [r["user_id"] for r in up.read_uploads(spark, out, "ratings").collect()] == [1]


def test_export_replaces_the_previous_one_whole(spark, scratch_dir):
    target = f"{scratch_dir}/export"
    one = spark.createDataFrame([('{"request_id":1,"json":"[]"}',)], "value STRING")
    two = spark.createDataFrame([('{"request_id":2,"json":"[]"}',), ('{"request_id":3,"json":"[]"}',)],
                                "value STRING")
    assert read_export(spark, target).count() == 0
    assert [r["request_id"] for r in replace_export(one, target).collect()] == [1]
    earlier = read_export(spark, target)
    # A writer that stopped before its switch: its data and its draft change nothing.
    two.write.text(versions.new_version(target)[1])
    (Path(target) / "manifests" / "draft-stopped").write_text("{")
    assert [r["request_id"] for r in read_export(spark, target).collect()] == [1]
    got = sorted(r["request_id"] for r in replace_export(two, target).collect())
    assert got == [2, 3]
    # A reader that began before the switch still finds its own export whole.
    assert [r["request_id"] for r in earlier.collect()] == [1]


def test_part_files_follow_the_order(spark, scratch_dir):
    lines = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("line")).repartition(6)
    numbered = number_in_order(lines, ["line"], "pos")
    up.write_lines_in_order(numbered, f"{scratch_dir}/lines")
    parts = [p.read_text().splitlines() for p in sorted(Path(f"{scratch_dir}/lines").glob("part-*"))]
    assert len(parts) > 1
    written = [line for part in parts for line in part]
    assert written == sorted(written) and len(written) == 5000


def test_uploads_are_read_once(spark):
    lines = spark.createDataFrame([("ratings-a.csv", 1, "1,2,3.0")], LINES_SCHEMA)
    plan = parse_all_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and "Union" not in plan
