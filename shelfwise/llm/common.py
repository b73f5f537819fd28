"""Helpers shared by the corpus operators: stored intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.session import output_dir

# A table is broadcast only after a count has shown that it has at most this many narrow rows.
MAX_BROADCAST_ROWS = 200_000
# Texts are handed to Python code in slices of about this many bytes.
CHUNK_BYTES = 4_000_000
# A narrow table whose size is known is written by this many tasks, and one more for each further lot of rows.
SMALL_TABLE_TASKS = 16
ROWS_PER_TASK = 250_000


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that all executors share (``spark.checkpoint.dir``).

    Where the session has no such setting, as on a single machine, a folder in
    the warehouse serves instead.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return output_dir(spark, name)


def stored(df: DataFrame, name: str, max_rows: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Later steps start from the written rows, so a lost executor costs at most
    the tasks it was running, and a table used twice is computed once. Where
    ``max_rows`` bounds the number of (narrow) rows, tasks and files are no
    more than they need; loops over small tables would else spend their time
    on nearly empty tasks.
    """
    folder = scratch_folder(df.sparkSession, name)
    if max_rows is not None:
        df = df.coalesce(SMALL_TABLE_TASKS + max_rows // ROWS_PER_TASK)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    Meant for narrow stored tables, whose rows are counted from file footers.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def chunks(column: pa.Array) -> Iterator[tuple[int, list]]:
    """Slices of a column with bounded total length, so that one batch never expands all at once."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    part = np.cumsum(sizes) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield start, column.slice(start, end - start).to_pylist()


def replace_column(df: DataFrame, source: str, added: str, function) -> DataFrame:
    """Replace column ``source`` by the columns ``added`` that ``function(values)`` computes, in Arrow batches."""
    kept = [c for c in df.columns if c != source]
    schema = StructType([*df.select(kept).schema.fields, *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = function()
        for batch in batches:
            for start, values in chunks(batch.column(source)):
                same = [batch.column(c).slice(start, len(values)) for c in kept]
                new = apply(values)
                yield pa.RecordBatch.from_arrays([*same, *new.values()], names=[*kept, *new])

    return df.mapInArrow(run, schema)


def computed_column(values: Column, kind: str, function) -> Column:
    """A column of type ``kind`` that ``function()(values)`` computes in Arrow batches.

    Only ``values`` travel to Python; the other columns of a row wait in the JVM,
    so a filter on the result costs no second copy of a text.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = function()
        for batch in batches:
            parts = [apply(part) for _, part in chunks(batch)]
            yield pa.concat_arrays(parts)

    # Marked as not deterministic, since a filter on the column would else be pushed below it and compute it again.
    return F.arrow_udf(run, kind).asNondeterministic()(values)
