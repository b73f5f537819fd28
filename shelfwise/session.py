"""Session-level helpers: table loading, lineage cuts and size-checked joins."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A lookup side is broadcast only when its row count is known to be at most
# this; larger sides fall back to a shuffle join that AQE may still split.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, empty as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return spark.sparkContext.getCheckpointDir() is not None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder (``spark.checkpoint.dir``, shared storage on a
    cluster) the rows are checkpointed there, so later plans start from the
    saved rows and a lost executor never replays earlier work. Without one,
    the rows are persisted to memory and disk, which keeps results right but
    recomputes from lineage after a loss.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if has_checkpoint_dir(df.sparkSession):
        # Cached first, so writing the checkpoint does not compute the plan again.
        frozen = kept.checkpoint(eager=True)
        kept.unpersist()
        return frozen
    kept.count()
    return kept


def release(*frames: DataFrame | None) -> None:
    """Drop cached blocks of frames kept by :func:`materialize` or ``persist``."""
    for df in frames:
        if df is not None and df.is_cached:
            df.unpersist()


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    small_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to a keyed lookup table ``small``.

    ``small`` is broadcast only when its row count (given, or counted here) is
    within ``max_broadcast_rows``; otherwise the join shuffles both sides and
    adaptive execution splits any skewed key of ``big``.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a lookup: {how}")
    n = small.count() if small_rows is None else small_rows
    side = F.broadcast(small) if n <= max_broadcast_rows else small
    return big.join(side, on, how)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written output when the caller names none.

    It lies under ``spark.checkpoint.dir`` when set, else under the session's
    warehouse folder (``spark.sql.warehouse.dir``), both shared storage on a
    cluster. Each call returns a new folder, so runs never overwrite each other.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/shelfwise-output/{name}-{uuid.uuid4().hex}"


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows, built from JVM-side literals.

    Unlike ``createDataFrame`` on Python objects, the rows live in the plan
    itself, so rescanning them (for example inside iterations) starts no
    Python work.
    """
    fields = StructType.fromDDL(schema).fields
    if not rows:
        return spark.range(0, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, fields)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
