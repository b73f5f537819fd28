"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a target and a repetition rate
(target / words), and every document is emitted ``floor(rate)`` times plus one
Bernoulli copy whose probability is the rate's fraction. The draw is a hash of
the document and a seed, so reruns agree and no random state is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import small, stored
from shelfwise.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) fixed by the document and the seed."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and the key of each document's draw, without the text."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _document_key().alias("key"))


def source_targets(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source_size and target, in words.

    Sources in code-point order, null last, take the weights in turn and share
    the words of all documents. A target stops at ``max_repeats`` times its
    source's words; the excess goes to the others by weight until none is above.
    With sources sorted by limit / weight, the share per unit of weight that
    remains when the first k stop is largest at the right k, which gives the
    final level without a loop. The windows run over one row per source.
    """
    if max_repeats < 1:
        raise ValueError("max_repeats must be at least 1, or the targets cannot hold all words")
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    limits = totals.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
                           (F.col("source_size") * max_repeats).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    stopped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        limits.withColumn("level", (F.sum("source_size").over(everyone) - stopped) / open_weight)
        .withColumn("level", F.max("level").over(everyone))
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def repetition_rates(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                     seeds: int = SEEDS) -> DataFrame:
    """Per source: its target, the whole and fractional repetition rate, and the seed of its draws.

    A few long documents can pull a small source off its target, so each source
    uses whichever of ``seeds`` seeds brings its words nearest to the target;
    all of them are tried in one pass over the measured documents.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(source_targets(measured, weights, max_repeats).select(
        "*", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction")), "mix-rates")
    drawn = _with_rate(measured, rates).groupBy("source").agg(*[
        F.sum(F.when(_draw(F.col("key"), F.lit(i)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"extra_{i}")
        for i in range(seeds)
    ])
    miss = [F.struct(F.abs(F.col("whole") * F.col("source_size") + F.col(f"extra_{i}") - F.col("target")).alias("miss"),
                     F.lit(i).alias("seed")) for i in range(seeds)]
    best = F.array_min(F.array(*miss))["seed"]
    return stored(_with_rate(drawn, rates).select(*rates.columns, best.alias("seed")), "mix-seeds")


def _with_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    renamed = rates.withColumnRenamed("source", "rate_source")
    return rows.join(small(renamed), F.col("source").eqNullSafe(F.col("rate_source"))).drop("rate_source")


def _copies(key: Column) -> Column:
    return (F.col("whole") + (_draw(key, F.col("seed")) < F.col("fraction")).cast("long")).cast("int")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: size, source_size, target of its source, copies, and taken (words with repeats).

    Null text counts as 0 words; null sources form one source. Rows that repeat
    both id and text get equal numbers of copies. An empty table gives no rows.
    """
    measured = stored(measure_documents(docs), "mix-sizes")
    planned = _with_rate(measured, repetition_rates(measured, weights, max_repeats))
    return planned.select("doc_id", "size", "source_size", "target", _copies(F.col("key")).alias("copies"),
                          (F.col("size") * _copies(F.col("key"))).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with the same columns.

    Nulls, repeated rows and empty tables behave as in :func:`mix_plan`;
    further columns of any name are carried along.
    """
    rates = repetition_rates(stored(measure_documents(docs), "mix-sizes"), weights, max_repeats)
    packed = docs.select(F.struct(*docs.columns).alias("doc"), "source", _document_key().alias("key"))
    copies = F.array_repeat(F.lit(1), _copies(F.col("key")))
    return _with_rate(packed, rates).select("doc", F.explode(copies)).select("doc.*")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document of the corpus, and each source's target."""
    return mix_plan(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
