"""Flat token files: write encoded documents to them, and count each document's tokens without an index.

A token file is a run of little-endian unsigned ids, of two bytes where the
vocabulary allows and of four otherwise, in which an end-of-document id closes
every document. Files are read in blocks that take no notice of documents. Each
block is searched for the end id by itself. A prefix scan over a few numbers per
block, first within stretches of blocks and then over the stretches of a file,
stitches the documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwise.llm.common import scratch_folder, stored

# The first id that the 50,256 ranks of the vocabulary leave free; it fits two bytes.
END_OF_DOCUMENT = 50256
TOKEN_BYTES = 2
BLOCK_TOKENS = 1 << 17
# So many blocks are scanned in a row by one task.
STRETCH = 4096
# So many bytes of the files are read by one task.
TASK_BYTES = 1 << 24


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark names it, and the path within it."""
    return FileSystem.from_uri(quote(path, safe=":/@") if ":/" in path else path)


def write_token_files(encoded: DataFrame, end_id: int = END_OF_DOCUMENT, token_bytes: int = TOKEN_BYTES) -> str:
    """Write the documents' ``tokens`` as flat files, one per task, into a new shared folder, and return it.

    ``tokens`` are ids as little-endian unsigned 32-bit integers; null counts as
    an empty document. An id that does not fit ``token_bytes`` is an error.
    """
    folder = scratch_folder(encoded.sparkSession, "token-files")
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (system, root) = TaskContext.get(), file_system(folder)
        # Listings pass over hidden files, so what a failed attempt leaves is never read.
        name, hidden = f"{root}/tokens-{task.partitionId():05d}", f"{root}/.attempt-{task.taskAttemptId()}"
        with system.open_output_stream(hidden, buffer_size=1 << 20) as out:
            for batch in batches:
                for tokens in batch.column(0):
                    ids = np.append(np.frombuffer(tokens.as_py() or b"", "<u4"), np.uint32(end_id))
                    if int(ids.max()) >> 8 * token_bytes:
                        raise ValueError(f"id {ids.max()} does not fit {token_bytes} bytes")
                    out.write(ids.astype(f"<u{token_bytes}").tobytes())
        system.move(hidden, name)
        yield pa.RecordBatch.from_arrays([pa.array([name])], names=["file"])

    encoded.select("tokens").mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()
    return folder


def read_token_files(spark: SparkSession, path: str, block_tokens: int = BLOCK_TOKENS, token_bytes: int = TOKEN_BYTES) -> DataFrame:
    """file, block and tokens (bytes) for the token files at ``path``, of any size.

    Spark only lists the files. Their blocks are dealt out to tasks, each of
    which reads the bytes of one block at a time, so ``path`` must lie on
    storage that all executors share and that pyarrow can open.
    """
    size = block_tokens * token_bytes
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    tasks = -(-(files.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    blocks = files.select("file", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("block"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                system, name = file_system(file)
                with system.open_input_file(name) as source:
                    tokens = source.read_at(size, block * size)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([tokens], pa.binary())], names=["file", "block", "tokens"])

    return blocks.repartition(tasks, "file", "block").mapInArrow(read, "file string, block long, tokens binary")


def _find_ends(blocks: DataFrame, end_id: int, token_bytes: int) -> DataFrame:
    """Per block: its number of tokens and the positions of end ids in it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(t.as_py() or b"", dtype=f"<u{token_bytes}") for t in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([
                batch.column("file"), batch.column("block"), pa.array([len(t) for t in tokens], pa.int64()),
                pa.array([np.flatnonzero(t == end_id) for t in tokens], pa.list_(pa.int64()))], names=["file", "block", "size", "ends"])

    return blocks.select("file", F.col("block").cast("long").alias("block"), "tokens").mapInArrow(
        scan, "file string, block long, size long, ends array<bigint>")


def _stitched(ends: DataFrame, stretch: int) -> DataFrame:
    """Per block: how many tokens and documents come before it, where the document open at its start began, and whether it is the last."""
    def before(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    def summed(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    within = before("file", "stretch").orderBy("block")
    blocks = (ends.select("file", "block", F.floor(F.col("block") / stretch).alias("stretch"), "size", F.size("ends").alias("count"), F.array_max("ends").alias("last"))
              .withColumn("offset", summed("size", within)).withColumn("end", F.col("offset") + F.col("last"))
              .withColumn("documents", summed("count", within)).withColumn("last_end", F.max("end").over(within)))
    over = before("file").orderBy("stretch")
    stretches = (blocks.groupBy("file", "stretch").agg(F.sum("size").alias("size"), F.sum("count").alias("count"), F.max("end").alias("end"), F.max("block").alias("last_block"))
                 .withColumn("tokens_before", summed("size", over)).withColumn("documents_before", summed("count", over))
                 .withColumn("end_before", F.max(F.col("tokens_before") + F.col("end")).over(over))
                 .withColumn("final", F.lead("stretch").over(Window.partitionBy("file").orderBy("stretch")).isNull())
                 .select("file", "stretch", "tokens_before", "documents_before", "end_before", "last_block", "final"))
    return blocks.join(stretches, ["file", "stretch"]).select(
        "file", "block", (F.col("tokens_before") + F.col("offset")).alias("offset"), (F.col("documents_before") + F.col("documents")).alias("documents"),
        (F.coalesce(F.col("tokens_before") + F.col("last_end"), "end_before", F.lit(-1)) + 1).alias("open_since"),
        (F.col("final") & (F.col("block") == F.col("last_block"))).alias("is_last"))


def count_document_tokens(blocks: DataFrame, end_id: int = END_OF_DOCUMENT, token_bytes: int = TOKEN_BYTES, stretch: int = STRETCH) -> DataFrame:
    """file, document (from 0), first_token, n_tokens and closed for every document of the files.

    ``blocks`` holds file, block (its order within the file, each once) and
    tokens. The end id is not counted. An empty document has 0 tokens. Tokens
    after a file's last end id form a document that is not ``closed``. Null or
    empty blocks hold nothing; a block must hold whole ids. Without blocks there
    are no rows.
    """
    ends = stored(_find_ends(blocks, end_id, token_bytes), "document-ends")
    placed = ends.join(_stitched(ends, stretch), ["file", "block"])
    closed = placed.select("file", "offset", "documents", "open_since", "ends", F.posexplode("ends").alias("at", "end")).select(
        "file", (F.col("documents") + F.col("at")).alias("document"),
        F.when(F.col("at") == 0, F.col("open_since")).otherwise(F.col("offset") + F.get("ends", F.col("at") - 1) + 1).alias("first_token"),
        (F.col("offset") + F.col("end")).alias("stop"), F.lit(True).alias("closed"))
    rest = placed.where("is_last").select(
        "file", (F.col("documents") + F.size("ends")).alias("document"),
        F.coalesce(F.col("offset") + F.array_max("ends") + 1, F.col("open_since")).alias("first_token"),
        (F.col("offset") + F.col("size")).alias("stop"), F.lit(False).alias("closed")).where("stop > first_token")
    return closed.unionByName(rest).select("file", "document", "first_token", (F.col("stop") - F.col("first_token")).alias("n_tokens"), "closed")
