"""Streaming jobs on small made-up streams, including a stop and restart part way."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.stats import latest_per_pair
from shelfwise.plans.uploads import read_upload_report
from shelfwise.sources import versions
from shelfwise.streaming import jobs

RATING_SCHEMA = "user_id BIGINT, product_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, loaded_at TIMESTAMP"


def _ts(day, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)


# Made up for the test: repeats, a re-rating, a NaN score, a null time and late rows.
RATINGS = [
    (1, 10, 4.0, _ts(0), _ts(0, 1)),
    (1, 10, 4.0, _ts(0), _ts(0, 1)),
    (2, 10, float("nan"), _ts(0), _ts(0, 2)),
    (1, 10, 2.0, _ts(1), _ts(1, 1)),
    (3, 11, 5.0, None, _ts(1, 2)),
    (4, 11, 3.0, _ts(1), _ts(2)),
    (5, 10, 1.0, _ts(0), _ts(9)),
    (6, 12, 2.5, _ts(3), _ts(5)),
    (1, 10, 3.0, _ts(0, 12), _ts(20)),
]
# Made up for the test: the first row again, long after, and a new rating that arrives hours behind the newest one.
STRAGGLERS = [(1, 10, 4.0, _ts(0), _ts(0, 1)), (7, 12, 4.5, _ts(19), _ts(19, 18))]


def _write_batches(spark, rows, schema, folder, start=0):
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{folder}/part-{start + i:05d}")


def _stream(spark, schema, folder):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.mark.parametrize("stop_after", [3, 6])
def test_ingest_and_upsert_survive_a_restart(spark, scratch_dir, stop_after):
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    src = f"{scratch_dir}/in"
    rows = RATINGS + STRAGGLERS

    def run_both():
        _run(jobs.ingest_ratings(_stream(spark, schema, src), f"{scratch_dir}/table", f"{scratch_dir}/q",
                                 f"{scratch_dir}/cp1", available_now=True))
        _run(jobs.upsert_latest_ratings(_stream(spark, schema, src), f"{scratch_dir}/latest",
                                        f"{scratch_dir}/cp2", available_now=True))

    _write_batches(spark, rows[:stop_after], schema, src)
    run_both()
    _write_batches(spark, rows[stop_after:], schema, src, start=stop_after)
    run_both()
    table = spark.read.parquet(f"{scratch_dir}/table").select(*jobs.RATING_KEY)
    expected = spark.createDataFrame(rows, schema).where(~F.isnan("rating")).distinct()
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))
    assert spark.read.parquet(f"{scratch_dir}/q").count() == 1
    latest = jobs.read_latest_ratings(spark, f"{scratch_dir}/latest")
    want = latest_per_pair(spark.createDataFrame(rows, schema).where(~F.isnan("rating")))
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_finds_the_days_of_both_tables_in_one_pass(spark, scratch_dir):
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    src = f"{scratch_dir}/in"
    # Made up for the test: null keys, a null score, a null arrival time and exact repeats beside NaN scores of another day.
    rows = [(None, 10, 4.0, _ts(0), _ts(0)), (None, 10, 4.0, _ts(0), _ts(0)), (1, None, None, None, _ts(1)), (2, 10, 3.0, _ts(0), None),
            (3, 10, float("nan"), _ts(2), _ts(2)), (3, 10, float("nan"), _ts(2), _ts(2))]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def seen(user_id):
        read.add(1)
        return user_id

    _run(jobs.ingest_ratings(_stream(spark, schema, src).withColumn("user_id", seen("user_id")), f"{scratch_dir}/table",
                             f"{scratch_dir}/q", f"{scratch_dir}/cp", available_now=True))
    # Once for the days, once for each table.
    assert read.value == 3 * len(rows)
    kept = spark.read.parquet(f"{scratch_dir}/table").select(*jobs.RATING_KEY).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, {rows[0], rows[2], rows[3]}))
    assert [r["user_id"] for r in spark.read.parquet(f"{scratch_dir}/q").collect()] == [3]


def test_upsert_keeps_one_complete_table(spark, scratch_dir):
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    src, target = f"{scratch_dir}/in", f"{scratch_dir}/target"
    # Made up for the test: one pair rated anew in each of four batches, beside a pair that never changes.
    rows = [(9, 9, 1.0, _ts(0), _ts(0)), *[(1, 1, float(i), _ts(i), _ts(i)) for i in range(4)]]
    _write_batches(spark, rows, schema, src)
    assert jobs.read_latest_ratings(spark, target).count() == 0
    _run(jobs.upsert_latest_ratings(_stream(spark, schema, src), target, f"{scratch_dir}/cp", available_now=True, buckets=1))
    assert sorted(map(tuple, jobs.read_latest_ratings(spark, target).collect())) == [rows[-1], rows[0]]
    # The current files and the ones just replaced are left, all older ones are gone.
    assert len(list(Path(target).glob("data/*/bucket=0"))) == 2
    # A batch that stopped before its switch leaves data that no reader sees.
    spark.createDataFrame([rows[1]], schema).write.parquet(f"{target}/data/stopped/bucket=0")
    assert jobs.read_latest_ratings(spark, target).count() == 2


def test_upsert_reduces_each_batch_once(spark, scratch_dir, monkeypatch):
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    src, target = f"{scratch_dir}/in", f"{scratch_dir}/target"
    # Made up for the test: one pair, rated anew in the second and third batch.
    rows = [(1, 1, float(i), _ts(i), _ts(i)) for i in range(3)]
    _write_batches(spark, rows, schema, src)
    reduced = []
    monkeypatch.setattr(jobs, "latest_per_pair", lambda df: reduced.append(df) or latest_per_pair(df))
    _run(jobs.upsert_latest_ratings(_stream(spark, schema, src), target, f"{scratch_dir}/cp", available_now=True))
    assert len(reduced) == len(list(Path(src).glob("**/*.parquet")))
    assert [tuple(r) for r in jobs.read_latest_ratings(spark, target).collect()] == [rows[-1]]


def test_upsert_finds_the_buckets_of_a_large_batch_from_its_first_rows(spark):
    bucket = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(4)).cast("int")
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def seen(user_id):
        read.add(1)
        return user_id

    def touched(rows, users):
        return jobs._touched_buckets(rows.select(users.alias("user_id"), F.lit(1).alias("product_id")), bucket, 4)

    many = spark.range(0, 100_000, numPartitions=4)
    assert touched(many, seen("id")) == ["0", "1", "2", "3"]
    assert read.value < 50_000
    # Made up for the test: one pair rated over and over before all others, null keys, and batches of a few rows or none.
    assert touched(many, F.when(F.col("id") < 90_000, 7).otherwise(F.col("id"))) == ["0", "1", "2", "3"]
    for few in (many.where("id < 2"), many.where("id < 0")):
        for users in (F.col("id"), F.lit(None).cast("bigint")):
            rows = few.select(users.alias("user_id"), F.lit(1).alias("product_id"))
            assert touched(few, users) == sorted(str(r[0]) for r in rows.select(bucket).distinct().collect())


def test_daily_counts_close_days_and_drop_late_rows(spark, scratch_dir):
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    src = f"{scratch_dir}/in"
    # Made up for the test: a far-future NaN heartbeat closes every remaining day.
    heartbeat = (-1, -1, float("nan"), dt.datetime(2100, 1, 1), dt.datetime(2100, 1, 1))
    # Made up for the test: a rating dated decades after its arrival, which counts in its own day and must not close any other.
    misdated = (8, 10, 5.0, dt.datetime(2090, 1, 1), _ts(0, 3))
    _write_batches(spark, [RATINGS[0], misdated, *RATINGS[1:], heartbeat], schema, src)
    q = jobs.daily_product_counts(_stream(spark, schema, src), f"{scratch_dir}/out", f"{scratch_dir}/cp",
                                  available_now=True)
    _run(q)
    out = {(r["product_id"], r["day"]): (r["n_ratings"], r["sum_rating"])
           for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    d0, d1, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 4)
    # Day 0 closes at day 8: the row loaded on day 9 is late, the one loaded on day 20 too.
    assert out == {(10, d0): (2, 8.0), (10, d1): (1, 2.0), (11, d1): (1, 3.0), (12, d3): (1, 2.5),
                   (10, dt.date(2090, 1, 1)): (1, 5.0)}
    seen = {name: sum(p["observedMetrics"][name][name] for p in q.recentProgress if name in p.get("observedMetrics", {}))
            for name in ("late_rows", "misdated_rows")}
    assert seen == {"late_rows": 2, "misdated_rows": 1}


def test_daily_counts_carry_only_open_days_and_survive_a_replayed_batch(spark, scratch_dir):
    schema = spark.createDataFrame([], RATING_SCHEMA).schema
    src, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    # Made up for the test: a day rated in two batches, then a much later rating that closes it.
    rows = [(1, 10, 4.0, _ts(0), _ts(0, 1)), (2, 10, 3.0, _ts(0), _ts(2)), (3, 11, 5.0, _ts(30), _ts(30, 1))]

    def run():
        _run(jobs.daily_product_counts(_stream(spark, schema, src), out, f"{scratch_dir}/cp", available_now=True))
        kept = spark.read.parquet(versions.data_path(f"{out}/_open", versions.current(spark, f"{out}/_open")["totals"]))
        return [sorted((r["product_id"], r["day"], r["n_ratings"], r["sum_rating"]) for r in df.collect())
                for df in (spark.read.parquet(out), kept)]

    first, last = (10, dt.date(2025, 1, 1), 2, 7.0), (11, dt.date(2025, 1, 31), 1, 5.0)
    _write_batches(spark, rows[:2], schema, src)
    assert run() == [[], [first]]
    _write_batches(spark, rows[2:], schema, src, start=2)
    assert run() == [[first], [last]]
    # Without the mark that the newest batch is done, it runs again.
    newest = max((p for p in Path(f"{scratch_dir}/cp/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    newest.unlink()
    newest.with_name(f".{newest.name}.crc").unlink()
    assert run() == [[first], [last]]


def test_a_file_split_over_two_batches_stays_whole(spark, scratch_dir):
    schema = spark.createDataFrame([], "file_name STRING, line_no BIGINT, line STRING").schema
    # Made up for the test: one file in two parts, then the same file uploaded again.
    parts = [[("ratings-a.csv", 1, "1,2,3.0"), ("ratings-a.csv", 2, "bad")], [("ratings-a.csv", 3, "1,3,4.0")],
             [("ratings-a.csv", 1, "5,6,1.0")]]
    seen = []
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/part-{i}")
        _run(jobs.ingest_uploads(_stream(spark, schema, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/cp", available_now=True))
        seen += [(r["n_lines"], r["n_loaded"], r["n_rejected"]) for r in read_upload_report(spark, f"{scratch_dir}/out").collect()]
    assert seen == [(2, 1, 1), (3, 2, 1), (1, 1, 0)]
