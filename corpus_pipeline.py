"""Prepare a training corpus from the table ``documents``, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result
is written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, language, mixing, shingle_join
from shelfwise.llm.common import small, stored
from shelfwise.session import read_table

# Below this calibrated probability no language is likelier than all others together.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and fill in missing ``lang`` values.

    The classifier learns from the labelled documents of the same table. Null
    texts and texts without a letter have no language. If no document is
    labelled, all others stay as they are.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct(*docs.columns).alias("doc"), language.recognised_language(spark, F.col("text"), model).alias("found"))
    kept = judged.where((F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*[F.coalesce("doc.lang", "found.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-equal documents (five-word shingles, similarity 0.8), keep that with the smallest doc_id.

    Documents without words or without a doc_id stay. Rows that repeat a doc_id
    stay or go together.
    """
    groups = shingle_join.near_duplicates(docs, words=5, percent=80)
    dropped = stored(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped-documents")
    return docs.join(small(dropped), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to its target weight."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source, n_tokens, tokens, and whether decoding the tokens gives the text again."""
    path = bpe.vocabulary_path()
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256")
    encoded = bpe.encode_texts(docs.select("doc_id", "source", digest, "text"), path)
    intact = F.sha2(bpe.decoded_text(spark, F.col("tokens"), path), 256) == F.col("text_sha256")
    return encoded.select("doc_id", "source", "n_tokens", "tokens", intact.alias("intact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
