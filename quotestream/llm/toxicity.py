"""Toxicity scores by logistic regression with FTRL-proximal updates.

The features of a text are its distinct words, pairs of neighbouring words and pairs with
one word between them, hashed into a table of fixed size.  Every coordinate learns at its
own rate and an L1 penalty keeps most weights at zero, so the fitted model is a short list
of weights that goes to every scoring task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.decontamination import words_of
from quotestream.llm.hashing import hash_words, mix, sorted_distinct
from quotestream.llm.staging import limit_batches

#: Bits of the feature table.
TABLE_BITS = 20
#: About so many documents of each label are used for fitting, drawn by a hash of the id.
FIT_TOXIC, FIT_OTHER = 4_000, 8_000
EPOCHS = 5

_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: str | None) -> np.ndarray:
    """Table places of the text's words, word pairs and skip pairs, with repeats."""
    words = hash_words(words_of(text))
    grams = np.concatenate((words, words[:-1] * _PAIR + words[1:], words[:-2] * _SKIP + words[2:]))
    return (mix(grams) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class FtrlRegression:
    """Logistic regression over binary features; place ``2**TABLE_BITS`` is the bias."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(2**TABLE_BITS + 1)
        self.n = np.zeros(2**TABLE_BITS + 1)

    def weights(self, places: np.ndarray) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1 * (places < 2**TABLE_BITS), 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, places: np.ndarray, label: int) -> None:
        """One step on a text whose distinct ``places`` include the bias."""
        weights = self.weights(places)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        n = self.n[places]
        self.z[places] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * weights
        self.n[places] = n + gradient**2


def fit_toxicity(labelled: DataFrame, documents: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", toxic: int = FIT_TOXIC,
                 other: int = FIT_OTHER) -> dict[int, float]:
    """Fit on about ``toxic`` and ``other`` rows with label 1 and 0 and return the weights
    that are not zero.

    The texts are those of ``labelled`` or, if given, of the ``documents`` with its ids; then
    the sample is drawn from the labels alone and no other text is moved.  Rows without id or
    text or with a label other than 0 or 1 are left out.  The sample is drawn by a hash of the
    id, so the same rows give the same model and copies of a text are drawn one by one; one
    task fits it.  Without usable rows the model has no weights.
    """
    limit_batches(labelled.sparkSession)
    doc_id, text = F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    rows = labelled.select(doc_id, F.col(label_col).cast("int").alias("label"), *([text] if documents is None else []))
    rows = rows.where("doc_id IS NOT NULL AND label IN (0, 1)")
    sizes = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, toxic / sizes.get(1, 1)).otherwise(other / sizes.get(0, 1))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < share * 2**40)
    if documents is not None:
        small = rows.count() <= 2 * (toxic + other)
        rows = documents.select(doc_id, text).join(F.broadcast(rows) if small else rows, "doc_id")
    rows = rows.where("text IS NOT NULL").select("text", "label")
    fitted = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label").mapInArrow(
        _fit, "place long, weight double")
    return {row.place: row.weight for row in fitted.collect()}


def score_toxicity(documents: DataFrame, weights: dict[int, float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) for every row.

    The whole text counts, each feature once.  Null and empty texts get the score of the
    bias alone.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: _score(batches, weights), "doc_id long, score double")


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bias = np.array([2**TABLE_BITS])
    rows = [(np.append(sorted_distinct(features(text)), bias).astype(np.int32), label)
            for batch in batches
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True)]
    if not rows:
        return
    model = FtrlRegression()
    for _ in range(EPOCHS):
        for places, label in rows:
            model.learn(places, label)
    weights = model.weights(np.arange(2**TABLE_BITS + 1))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["place", "weight"])


def _score(batches: Iterator[pa.RecordBatch], weights: dict[int, float]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(2**TABLE_BITS)
    bias = weights.get(2**TABLE_BITS, 0.0)
    for place, weight in weights.items():
        if place < 2**TABLE_BITS:
            table[place] = weight
    for batch in batches:
        sums = []
        for text in batch["text"]:
            places = features(text.as_py())
            sums.append(bias + table[sorted_distinct(places[table[places] != 0])].sum())
        scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])
