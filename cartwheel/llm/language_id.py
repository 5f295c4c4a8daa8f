"""Language identification with a string kernel.

The kernel of two texts is the cosine of their sets of character n-grams of one
to four characters (a blended spectrum of presence, not counts).  Landmark texts
span a Nyström approximation of the kernel's feature space, in which one ridge
regression per language separates it from the rest.  Scores of a batch of texts
are one matrix product.

The model is fitted on the driver from a bounded sample: at most
``SAMPLE_PER_LANG`` labelled texts of each language, sent as n-gram sets of at most
``BUCKETS`` entries.  Every document is then scored over its whole text.

Defined results for odd input: a null text, or one without a letter, is ``und``
with score 0; so is every text when nothing could be learned; null languages
teach nothing; repeated rows are each predicted; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, table

UNKNOWN = "und"
ORDERS = 4
BUCKETS = 1 << 18
SAMPLE_PER_LANG = 300
LANDMARKS_PER_LANG = 75
RIDGE = 1e-2
SHARPNESS = 4.0
BATCH = 128


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_codes(text: str | None) -> np.ndarray:
    """Hashed n-grams of a text, with repeats; empty if it has no letter.

    Letters count in lower case; every other character counts as a blank.
    """
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return np.empty(0, np.uint32)
    chars = np.where(letter, chars, np.uint32(32))
    codes, mixed = [], np.zeros(len(chars), np.uint32)
    for order in range(min(ORDERS, len(chars))):
        mixed = (mixed[:len(chars) - order] * np.uint32(0x01000193) + chars[order:]) \
            * np.uint32(0x9E3779B1)
        codes.append(mixed >> np.uint32(14))
    return np.concatenate(codes)


@dataclass
class Model:
    """``languages`` in order of the columns of ``weights``; ``ngrams`` in order of its rows."""

    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        present = np.zeros(BUCKETS, bool)
        for first in range(0, len(texts), BATCH):
            batch = texts[first:first + BATCH]
            rows = np.zeros((len(batch), len(self.ngrams)), np.float32)
            sizes = np.zeros(len(batch), np.float32)
            for i, text in enumerate(batch):
                codes = ngram_codes(text)
                present[codes] = True
                rows[i] = present[self.ngrams]
                sizes[i] = np.count_nonzero(present)
                present[codes] = False
            margins = rows @ self.weights / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias
            odds = np.exp(SHARPNESS * (margins - margins.max(axis=1, keepdims=True)))
            odds /= odds.sum(axis=1, keepdims=True)
            for i in np.flatnonzero(sizes):
                best = int(odds[i].argmax())
                names[first + i], scores[first + i] = self.languages[best], float(odds[i, best])
        return names, scores


def fit(samples: list[tuple[str, np.ndarray]]) -> Model:
    """Fit on (language, distinct n-gram codes) pairs."""
    samples = [(lang, codes) for lang, codes in samples if len(codes)]
    languages = sorted({lang for lang, _ in samples})
    if not languages:
        return Model([], np.empty(0, np.int64), np.empty((0, 0)), np.empty(0))
    marks, seen = [], dict.fromkeys(languages, 0)
    for i, (lang, _) in enumerate(samples):
        if seen[lang] < LANDMARKS_PER_LANG:
            seen[lang] += 1
            marks.append(i)
    ngrams = np.unique(np.concatenate([samples[i][1] for i in marks]))
    unit = np.zeros((len(samples), len(ngrams)), np.float32)
    for i, (_, codes) in enumerate(samples):
        unit[i] = np.isin(ngrams, codes, assume_unique=True) / np.sqrt(len(codes))
    # Nyström features: kernel to the landmarks times the inverse root of their own kernel.
    values, vectors = np.linalg.eigh((unit[marks] @ unit[marks].T).astype(np.float64))
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    features = (unit @ unit[marks].T).astype(np.float64) @ root
    targets = np.array([[1.0 if lang == name else -1.0 for name in languages]
                        for lang, _ in samples])
    centre, bias = features.mean(axis=0), targets.mean(axis=0)
    moved = features - centre
    solved = np.linalg.solve(moved.T @ moved + RIDGE * len(samples) * np.eye(moved.shape[1])
                             / moved.shape[1], moved.T @ (targets - bias))
    # Folded into one weight per n-gram and language, which gives the same scores.
    return Model(languages, ngrams.astype(np.int64),
                 (unit[marks].T @ (root @ solved)).astype(np.float32),
                 (bias - centre @ solved).astype(np.float32))


def training_sample(docs: DataFrame) -> list[tuple[str, np.ndarray]]:
    """At most ``SAMPLE_PER_LANG`` texts of each language as n-gram sets, in a fixed order."""
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    # Stored first, so that Spark knows that it is small and broadcasts it.
    chosen = stored(
        docs.where(F.col("lang").isNotNull())
        .select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PER_LANG)
        .select("doc_id", F.col("lang").alias("label"), "place"), "language-sample")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.unique(ngram_codes(text)).astype(np.int32)
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("place"), pa.array(codes, pa.list_(pa.int32()))],
                ["label", "place", "codes"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "place", "text")
            .mapInArrow(sets, "label string, place int, codes array<int>").toPandas())
    rows = rows.sort_values(["label", "place"], kind="stable")
    return list(zip(rows["label"], rows["codes"]))


def with_language(docs: DataFrame, model: Model, *carried: str) -> DataFrame:
    """The ``carried`` columns with ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.select(*carried, predict.asNondeterministic()("text").alias("prediction")).select(
        *carried, "prediction.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document with a model learned from the others' labels."""
    docs = table(spark, root, "documents")
    model = fit(training_sample(docs.where(~held_out(F.col("doc_id")))))
    return with_language(docs.withColumn("held_out", held_out(F.col("doc_id"))),
                         model, "doc_id", "held_out")
