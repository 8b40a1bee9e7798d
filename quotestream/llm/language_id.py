"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed byte trigrams of its letters, scaled to length 1.
Each language is described by several centroids, found by clustering a bounded sample of
its texts; the trigram frequencies behind the IDF come from all labelled texts.  The
language of the centroid with the highest cosine wins, and a text that is too far from all
of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.staging import limit_batches

TRIGRAM_BITS = 13
#: About so many texts of each language are clustered, drawn by a hash of the text.
FIT_DOCUMENTS = 600
CENTROIDS = 4
#: A text is rejected when its cosine with the nearest centroid is below what all but this
#: share of the language's own texts reach with their first characters alone.  Short texts
#: are less like any centroid, so texts below the second length are held to the first one.
REJECTED_SHARE = 0.03
OPENINGS = (12, 40)
#: The least cosine in any case, and the only one for languages with fewer texts than this.
LEAST_COSINE, ENOUGH_TEXTS = 0.02, 30
UNKNOWN = "und"

_SIZE = 2**TRIGRAM_BITS
_BLANKS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_letter = regex.compile(r"\p{L}").search


class LanguageModel(NamedTuple):
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    #: Per centroid, the least cosine of short and of other texts.
    least: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed trigrams of the lower-cased UTF-8 bytes, other ASCII as blanks."""
    letters = np.frombuffer(b" %b " % text.lower().encode("utf-8", "surrogatepass").translate(_BLANKS), np.uint8)
    codes = letters.astype(np.uint32)
    grams = codes[:-2] * np.uint32(65536) + codes[1:-1] * np.uint32(256) + codes[2:]
    grams *= np.uint32(2654435761)
    return np.bincount(grams >> np.uint32(32 - TRIGRAM_BITS), minlength=_SIZE)


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    vectors = np.empty((len(texts), _SIZE), np.float32)
    for row, text in zip(vectors, texts, strict=True):
        row[:] = trigram_counts(text)
    vectors = np.log1p(vectors, out=vectors) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit centroids for every language in ``lang_col``.

    Rows without a language, without text or without letters are left out.  Each language
    is clustered by one task, from about ``documents`` of its different texts, at least one.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counted = rows.mapInArrow(_document_frequencies, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    seen = {row.place: row.n for row in counted.collect()}
    total = seen.pop(-1, 0)
    frequency = np.zeros(_SIZE)
    frequency[list(seen)] = list(seen.values())
    idf = np.log((1 + total) / (1 + frequency)).astype(np.float32) + np.float32(0.1)

    rows = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(2**40)))
    sizes = rows.select("lang", "draw").distinct().groupBy("lang").agg(F.count("*").alias("size"), F.min("draw").alias("low"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(
        (F.col("draw") < F.lit(2**40 * documents) / F.col("size")) | (F.col("draw") == F.col("low")))
    drawn = drawn.select("lang", "text").distinct()
    fitted = drawn.groupBy("lang").applyInArrow(
        lambda table: _cluster(table, idf), "lang string, centroid array<float>, least array<float>").collect()
    fitted.sort(key=lambda row: (row.lang, row.centroid))
    return LanguageModel([row.lang for row in fitted],
                         np.array([row.centroid for row in fitted], np.float32).reshape(-1, _SIZE), idf,
                         np.array([row.least for row in fitted], np.float32).reshape(-1, len(OPENINGS)))


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centroid, 0 to 1) and
    ``rejected`` to every row; columns of these names are replaced.

    Texts that are null or have no letters are ``und`` with score 0 and rejected.  When the
    model has no languages the others are ``und`` too, but not rejected.  Other rejected texts keep the nearest
    language in ``lang_pred``.  ``keep`` names the columns to return, by default all.
    """
    names = [c for c in keep or documents.columns if c not in ("lang_pred", "score", "rejected")]
    rows = documents.select(*names, F.col(text_col).cast("string").alias("text to identify"))
    schema = rows.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(True).alias("rejected")).schema
    return rows.mapInArrow(lambda batches: _identify(batches, model), schema)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, in how many texts each trigram occurs, and at -1 the number of texts."""
    seen, total = np.zeros(_SIZE, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += trigram_counts(text.as_py()) > 0
            total += 1
    places = np.append(np.arange(_SIZE, dtype=np.int32), np.int32(-1))
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.append(seen, total))], ["place", "n"])


def _cluster(table: pa.Table, idf: np.ndarray) -> pa.Table:
    """Centroids of one language by k-means on the unit sphere, started far apart."""
    texts = sorted(table["text"].to_pylist())
    vectors = _vectors(texts, idf)
    centres = vectors[:1]
    while len(centres) < min(CENTROIDS, len(vectors)):
        centres = np.vstack([centres, vectors[[np.argmin((vectors @ centres.T).max(axis=1))]]])
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    least = [_least_cosine([t[:size] for t in texts], centres, idf) for size in OPENINGS]
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(centres)),
                     "centroid": pa.array(list(centres), pa.list_(pa.float32())),
                     "least": pa.array([least] * len(centres), pa.list_(pa.float32()))})


def _least_cosine(openings: list[str], centres: np.ndarray, idf: np.ndarray) -> float:
    """The cosine that all but a small share of a language's own openings reach."""
    lettered = [text for text in openings if _letter(text)]
    if len(lettered) < ENOUGH_TEXTS:
        return LEAST_COSINE
    return max(LEAST_COSINE, float(np.quantile((_vectors(lettered, idf) @ centres.T).max(axis=1), REJECTED_SHARE)))


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = part["text to identify"].to_pylist()
            readable = np.array([bool(text and _letter(text)) for text in texts])
            languages, scores, rejected = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), ~readable
            if model.languages and readable.any():
                cosines = _vectors([t for t, ok in zip(texts, readable, strict=True) if ok], model.idf) @ model.centroids.T
                best = np.argmax(cosines, axis=1)
                languages[readable] = np.array(model.languages, object)[best]
                scores[readable] = np.clip(cosines.max(axis=1), 0, 1)
                long = np.array([len(t) >= OPENINGS[-1] for t, ok in zip(texts, readable, strict=True) if ok], int)
                rejected[readable] = scores[readable] < model.least[best, long]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)],
                [*part.schema.names[:-1], "lang_pred", "score", "rejected"])
