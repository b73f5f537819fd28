"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed character n-grams. Document frequencies
come from all labelled documents; the weights are learned on a bounded sample
per language by follow-the-regularised-leader with elastic-net penalties, and a
temperature fitted on sample rows kept out of training calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import computed_column, replace_column
from shelfwise.session import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 15
GRAMS = (1, 2, 3)
# Labelled documents per language, about, that the classifier itself is fitted on.
SAMPLE_PER_LANGUAGE = 800
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4

_PRIMES = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
_LETTER = regex.compile(r"\p{L}")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the hashed character n-grams of the whole lower-cased text."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for size in GRAMS:
        if len(points) >= size:
            mixed = np.full(len(points) - size + 1, size, dtype=np.uint32)
            for i in range(size):
                mixed = (mixed ^ points[i:len(points) - size + 1 + i]) * _PRIMES[i]
                mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """A fitted classifier: bounded arrays, cheap to ship to every task."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[buckets]
        return values / max(float(np.sqrt(values @ values)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 without any letter."""
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        buckets, counts = gram_counts(text)
        chances = _softmax(self.features(buckets, counts) @ self.weights[buckets] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each n-gram bucket occurs, over all rows; summed within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[gram_counts(text.as_py())[0]] += 1
                rows += 1
        seen[BUCKETS] = rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["bucket", "docs"])

    found = labelled.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    total = np.zeros(BUCKETS + 1)
    for row in found.collect():  # at most one row per bucket
        total[row["bucket"]] = row["docs"]
    return total[:BUCKETS], int(total[BUCKETS])


def _sample(labelled: DataFrame, per_language: int) -> list:
    """Labelled rows chosen by a hash of id and text, about ``per_language`` of each language, as n-gram counts."""
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    place = F.xxhash64("doc_id", "text")
    chosen = labelled.where(F.pmod(place, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text", place.alias("place"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_counts(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang"), batch.column("place"),
                pa.array([b.astype(np.uint16).tobytes() for b, _ in grams], pa.binary()),
                pa.array([c.astype(np.uint32).tobytes() for _, c in grams], pa.binary())], names=["lang", "place", "buckets", "counts"])

    return chosen.mapInArrow(count, "lang string, place long, buckets binary, counts binary").collect()


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on labelled documents (doc_id, text, lang).

    Rows with a null text or label, or without a letter, teach nothing. With no
    rows left the model knows no language and answers ``und``.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    seen, documents = _document_frequencies(usable)
    model = LanguageModel([], np.log((1 + documents) / (1 + seen)) + 1, np.zeros((BUCKETS, 0)))
    rows = sorted(_sample(usable, per_language), key=lambda r: (r["place"], r["lang"]))
    model.languages = sorted({r["lang"] for r in rows})
    examples = []
    for row in rows:
        buckets = np.frombuffer(row["buckets"], np.uint16).astype(np.int64)
        examples.append((buckets, model.features(buckets, np.frombuffer(row["counts"], np.uint32)), model.languages.index(row["lang"])))
    kept_out = examples[::5] if len(examples) >= 50 else []
    model.weights = _follow_the_regularised_leader([e for i, e in enumerate(examples) if not kept_out or i % 5], len(model.languages))
    model.temperature = _temperature(model.weights, kept_out)
    return model


def _follow_the_regularised_leader(examples: list, languages: int) -> np.ndarray:
    """FTRL-proximal updates, each example in turn, with per-weight rates and L1 and L2 penalties."""
    total, squares = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for buckets, values, label in examples:
            n = squares[buckets]
            weights = solved(total[buckets], n)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient**2
            total[buckets] += gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * weights
            squares[buckets] = grown
    return solved(total, squares)


def _temperature(weights: np.ndarray, kept_out: list) -> float:
    """The divisor of the logits that makes the kept-out labels likeliest."""
    if not kept_out:
        return 1.0
    logits = np.array([values @ weights[buckets] for buckets, values, _ in kept_out])
    labels = np.array([label for _, _, label in kept_out])
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.25, 10, 60)}
    return float(min(loss, key=loss.get))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing its column ``text``.

    Only the text is read. Select the columns to keep beforehand; their names
    must differ from the new ones.
    """
    judge = _judge(docs.sparkSession, model)
    return replace_column(docs, "text", "lang_pred string, score double", lambda: lambda texts: dict(zip(("lang_pred", "score"), judge(texts))))


def recognised_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The predicted language of ``text`` and its score, as a struct of lang_pred and score."""
    judge = _judge(spark, model)
    return computed_column(text, "lang_pred string, score double",
                           lambda: lambda texts: pa.StructArray.from_arrays(judge(texts), names=["lang_pred", "score"]))


def _judge(spark: SparkSession, model: LanguageModel) -> Callable[[list], list[pa.Array]]:
    shared = spark.sparkContext.broadcast(model)

    def judge(texts: list) -> list[pa.Array]:
        found = [shared.value.predict(text) for text in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return judge


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by id, that no model may learn from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
