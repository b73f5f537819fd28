"""Structured Streaming jobs over arriving ratings, order lines, uploads and review blocks.

Every job takes a streaming DataFrame, the folders to write, and a checkpoint
location, and returns the started ``StreamingQuery``. Restart safety comes
from Spark's checkpointed offsets plus sinks that make a replayed micro-batch
harmless:

* ``foreachBatch`` writers replace a partition named by the batch id (or a
  key bucket), so running a batch twice writes the same rows once;
* what a job carries from batch to batch (current ratings, open days) changes
  in one step, and a replayed batch starts from what it found the first time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.operators.stats import latest_per_pair
from shelfwise.plans.uploads import ingest_parsed
from shelfwise.session import materialize, read_written, release
from shelfwise.sources import versions
from shelfwise.sources.reviews import parse_review_blocks
from shelfwise.sources.uploads import parse_all_lines

RATING_KEY = ["user_id", "product_id", "rating", "rated_at", "loaded_at"]
RATING_SCHEMA = "user_id BIGINT, product_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, loaded_at TIMESTAMP"


def _replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_ratings(
    stream: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Append arriving ratings to ``table`` once each; NaN scores go to ``quarantine``.

    An exact repeat (all five columns equal) is found by looking it up in what
    earlier batches wrote, so it adds nothing however late it arrives, and a
    new rating is kept however late it is. A repeat carries its original
    ``loaded_at``; the tables are partitioned by that day, and only the days of
    a batch are read. Each batch writes partitions of its own, which a replay
    replaces whole.
    """
    spark = stream.sparkSession
    written = StructType([*stream.select(*RATING_KEY).schema.fields, *StructType.fromDDL("loaded_on DATE, batch_id BIGINT").fields])

    def append_new(rows: DataFrame, days: list, path: str, batch_id: int) -> None:
        if not days:
            return
        earlier = read_written(spark, path, written).where(F.col("loaded_on").isin(days) & (F.col("batch_id") != batch_id)).alias("earlier")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in [*RATING_KEY, "loaded_on"]]
        new = rows.distinct().alias("new").join(earlier, reduce(and_, same), "left_anti")
        # A day's rows are gathered first, or every task would write a file for every day.
        new = new.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "loaded_on")
        _replace_partitions(new, path, ["loaded_on", "batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*RATING_KEY, F.to_date("loaded_at").alias("loaded_on"))
        # One pass finds the days of both tables.
        found = rows.select(F.isnan("rating").alias("bad"), "loaded_on").distinct().collect()
        for path, bad in ((table, False), (quarantine, True)):
            days = [r["loaded_on"] for r in found if r["bad"] == bad]
            append_new(rows.where(F.isnan("rating") == bad), days, path, batch_id)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def upsert_latest_ratings(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = False, buckets: int = 64,
) -> StreamingQuery:
    """Keep each (user, product)'s current rating as one row of ``target``.

    The table is split into ``buckets`` by a hash of the pair. A micro-batch
    merges its rows into the buckets they fall in, writes those anew and then
    switches to them all at once, so :func:`read_latest_ratings` always finds
    one complete table. Merging the same rows again changes nothing, which makes
    a replayed batch harmless. A bucket's replaced files stay for one more
    batch, for readers still at work; then those that this query wrote itself
    are removed. ``buckets`` counts only for a new table.
    """
    mine: set[tuple[str, str]] = set()
    replaced: list[tuple[str, str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = versions.current(spark, target) or {"n_buckets": buckets, "buckets": {}}
        bucket = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(now["n_buckets"])).cast("int")
        arrived = batch.where(~F.isnan("rating")).select(*RATING_KEY)
        touched = _touched_buckets(arrived, bucket, now["n_buckets"])
        if touched:
            rows = arrived
            stored = {b: now["buckets"][b] for b in touched if b in now["buckets"]}
            if stored:
                rows = rows.unionByName(_read_buckets(spark, target, stored))
            # Arriving and stored rows are reduced together, so each is gathered by pair once.
            rows = latest_per_pair(rows)
            name, path = versions.new_version(target)
            # Few files a bucket, yet a large bucket is split over several tasks.
            rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
            versions.publish(spark, target, {**now, "buckets": {**now["buckets"], **dict.fromkeys(touched, name)}})
            for old_bucket, old_name in replaced:
                versions.remove(spark, _bucket_path(target, old_bucket, old_name))
            replaced[:] = [old for old in stored.items() if old in mine]
            mine.difference_update(replaced)
            mine.update((b, name) for b in touched)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def _touched_buckets(rows: DataFrame, bucket: Column, n_buckets: int) -> list[str]:
    """The buckets that ``rows`` fall in, found without a pass over all rows where a few reach every bucket.

    Pairs spread evenly over the buckets, so that is usual; only rows of few pairs need the whole pass.
    """
    found = rows.select(bucket.alias("bucket"))
    first = found.take(30 * n_buckets)
    touched = {r["bucket"] for r in first}
    if len(first) == 30 * n_buckets and len(touched) < n_buckets:
        touched = {r["bucket"] for r in found.distinct().collect()}
    return [str(b) for b in sorted(touched)]


def _bucket_path(target: str, bucket: str, name: str) -> str:
    return f"{versions.data_path(target, name)}/bucket={bucket}"


def _read_buckets(spark: SparkSession, target: str, names: dict[str, str]) -> DataFrame:
    return spark.read.parquet(*[_bucket_path(target, b, name) for b, name in names.items()]).select(*RATING_KEY)


def read_latest_ratings(spark: SparkSession, target: str) -> DataFrame:
    """Each (user, product)'s current rating in ``target``, one row per pair; no rows before the first batch.

    The latest ``rated_at`` wins, null losing; then the later ``loaded_at``;
    then the higher rating.
    """
    now = versions.current(spark, target)
    if now is None:
        return spark.createDataFrame([], RATING_SCHEMA)
    return _read_buckets(spark, target, now["buckets"])


def daily_counts(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    keys: list[str],
    event_col: str,
    arrival_col: str,
    usable: Column,
    count_name: str,
    sums: dict[str, Column],
    close_after_days: int,
    slack_days: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Per (``keys``, UTC day of ``event_col``) counts and sums, each day emitted once after it closes.

    A ``usable`` row counts only if it arrives (``arrival_col``) before its
    day's end plus ``close_after_days``; later rows are dropped and counted in
    the query's observed metric ``late_rows``. The stream's clock is the newest
    arrival less ``slack_days``, by which arrivals may be out of order. Every
    batch adds its rows to the totals of the days still open, writes those that
    the clock has closed to ``out_path`` and keeps only the others, so the work
    of a batch follows its own rows and a few open days. Rows that do not count
    still move the clock; groups with nothing counted are not emitted.
    A row dated more than ``slack_days`` after its own arrival counts in its day
    like any other and closes no day; the observed metric ``misdated_rows``
    tells how many there are. Results are partitioned by the batch that closed
    them, which a replay replaces whole. The open days lie in ``_open`` below
    ``out_path``, where Spark's readers pass over them.
    """
    misdated = F.col(event_col) > F.timestamp_add("DAY", F.lit(slack_days), F.col(arrival_col))
    closes_at = F.timestamp_add("DAY", F.lit(close_after_days + 1), F.col("day").cast("timestamp"))
    rows = stream.where(F.col(event_col).isNotNull()).withColumn("day", F.to_date(event_col))
    rows = rows.withColumn("_usable", usable).withColumn("_timely", F.col(arrival_col) < closes_at)
    rows = rows.observe("misdated_rows", F.count_if(misdated).alias("misdated_rows"))
    rows = rows.observe("late_rows", F.count_if(F.col("_usable") & ~F.col("_timely")).alias("late_rows"))
    counted = F.coalesce(F.col("_usable") & F.col("_timely"), F.lit(False))
    rows = rows.select(*keys, "day", counted.cast("bigint").alias(count_name),
                       *[F.when(counted, value).alias(name) for name, value in sums.items()],
                       F.unix_micros(arrival_col).alias("_arrived"))
    types = {name: rows.schema[name].dataType for name in sums}
    open_days = f"{out_path.rstrip('/')}/_open"
    mine: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = versions.current(spark, open_days) or {"batch": None, "clock": None, "totals": None}
        # A batch that stopped after its switch starts again from what it found the first time.
        found = now["before"] if now["batch"] == batch_id else {"clock": now["clock"], "totals": now["totals"]}

        def closed(clock: int | None) -> Column:
            return F.lit(False) if clock is None else F.unix_micros(closes_at) <= clock - slack_days * 86_400_000_000

        # A day that was emitted stays as it is.
        totals = batch.withColumn(count_name, F.when(~closed(found["clock"]), F.col(count_name)).otherwise(0))
        if found["totals"] is not None:
            totals = totals.unionByName(spark.read.parquet(versions.data_path(open_days, found["totals"])), allowMissingColumns=True)
        totals = totals.groupBy(*keys, "day").agg(
            F.sum(count_name).alias(count_name), *[F.sum(name).cast(types[name]).alias(name) for name in sums],
            F.max("_arrived").alias("_arrived")).persist()
        clock = max((t for t in (found["clock"], totals.agg(F.max("_arrived")).first()[0]) if t is not None), default=None)
        totals_left = totals.where(F.col(count_name) > 0).drop("_arrived")
        totals_left.where(closed(clock)).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")
        name, path = versions.new_version(open_days)
        totals_left.where(~closed(clock)).write.parquet(path)
        versions.publish(spark, open_days, {"batch": batch_id, "clock": clock, "totals": name, "before": found})
        release(totals)
        mine.append(name)
        if len(mine) > 2:
            versions.remove(spark, versions.data_path(open_days, mine.pop(0)))

    return _start(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def daily_product_counts(
    stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Daily rating counts and sums per product; a day closes seven days after it ends.

    Rows with a NaN score or no ``rated_at`` are ignored.
    """
    usable = F.col("rating").isNotNull() & ~F.isnan("rating")
    return daily_counts(stream, out_path, checkpoint, ["product_id"], "rated_at", "loaded_at",
                        usable, "n_ratings", {"sum_rating": F.col("rating")},
                        close_after_days=7, available_now=available_now)


def daily_revenue(
    stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Daily line counts and exact revenue per sales channel; a day closes three days after it ends.

    Channels are trimmed and lower-cased; a missing channel is ``unknown``.
    """
    channel = F.coalesce(F.lower(F.trim(F.col("channel"))), F.lit("unknown"))
    rows = stream.withColumn("channel", channel)
    revenue = (F.col("quantity").cast("decimal(38,2)") * F.col("unit_price")).cast("decimal(38,2)")
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    return daily_counts(rows, out_path, checkpoint, ["channel"], "bought_at", "recorded_at",
                        usable, "n_lines", {"revenue": revenue},
                        close_after_days=3, available_now=available_now)


def ingest_uploads(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Land uploaded files as they arrive, with the same tables and report as the batch ingest.

    A file may be split over several micro-batches, its line 1 first: a batch
    with that line replaces the file, one without it continues it. Loads are
    named by batch id, so a replayed batch replaces itself. ``out_dir`` belongs
    to this one stream; batch loads need a folder of their own.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_parsed(batch, out_dir, load_id=batch_id, whole_files=False)

    # Parsed as a stream: the checks of all formats are set up once, not for every batch.
    return _start(parse_all_lines(stream).writeStream.foreachBatch(write), checkpoint, available_now)


def convert_review_blocks(
    stream: DataFrame, table: str, rejected: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Convert arriving review blocks to string-id ratings; rejected blocks are kept aside.

    Each micro-batch is parsed with the batch parser and written to its batch
    id's partition in both outputs, replaced whole on a replay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_review_blocks(batch).withColumn("batch_id", F.lit(batch_id))
        parsed = materialize(parsed)
        good = parsed.where("accepted").select(
            "dump_file", "block_no", "user_key", "product_key", "rating", "batch_id"
        )
        bad = parsed.where(~F.col("accepted")).select("dump_file", "block_no", "reason", "batch_id")
        _replace_partitions(good, table, ["batch_id"])
        _replace_partitions(bad, rejected, ["batch_id"])
        release(parsed)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)
