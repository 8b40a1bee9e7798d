"""Near-duplicate groups of documents, found by HyperMinHash sketches.

1. Every document becomes a set of word shingles and a sketch of it (``minhash``).
   Documents with equal sets collapse into one, so exact copies cost nothing further.
2. Bands of compressed registers are the candidate keys.  Two sets at the least
   similarity miss each other in every band in about 3 of a million cases; more similar
   ones far more rarely.
3. Each set is compared with the smallest id under each of its keys: first by the
   collision-corrected estimate, then on the full sets.  Confirmed links give groups.
4. Keys whose documents still lie in different groups are compared pair by pair, in
   blocks of bounded size, leaving out what is linked already.  So no link between groups
   is lost, and a large group of copies never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.components import component_labels
from quotestream.llm.minhash import BUCKETS, estimate, registers, shingle_set
from quotestream.llm.staging import Staging

#: Registers in a band.
BAND_ROWS = 6
BANDS = BUCKETS // BAND_ROWS
#: Five standard deviations of the estimate at the least similarity.
MARGIN = 0.125
#: Members of a candidate key that are compared with each other in one go.
BLOCK = 256


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``min_percent`` or more of their union.

    Returns per row ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it is that
    smallest one).  Texts without words, null texts included, have an empty set and link
    with nothing.  Rows that share an id share its links; a null id links with nothing
    and has a null component and ``kept`` true.  ``min_percent`` should be 80 or more:
    below that, bands miss more links.
    """
    staging = Staging(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = staging.keep(texts.mapInArrow(
        lambda batches: _sketch(batches, shingle_words),
        "id long, n_shingles long, digest binary, bands array<long>"))

    sets = sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"))
    keys = sets.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = staging.keep(keys.join(shared.select("key", "first"), "key"))

    chosen = members.select("id").distinct()
    full = staging.keep(texts.join(chosen, "id", "left_semi").mapInArrow(
        lambda batches: _full_sets(batches, shingle_words), "id long, shingles binary, registers binary"))
    pairs = members.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    left = full.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"), F.col("registers").alias("regs_a"))
    right = full.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"), F.col("registers").alias("regs_b"))
    links = staging.keep(pairs.join(right, "b").join(left, "a").mapInArrow(
        lambda batches: _confirm(batches, min_percent), "a long, b long"))
    groups = component_labels(links, staging)

    links = staging.keep(_links_between(members, groups, full, min_percent))
    joined = component_labels(links, staging)
    groups = _relabel(sets.select("id", "digest"), groups, joined)
    result = sketches.join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("label", "id")).alias("component_id"))
    return staging.finish(result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _relabel(sets: DataFrame, groups: DataFrame, joined: DataFrame) -> DataFrame:
    """The group label of every distinct set, by its digest."""
    first = sets.join(groups, "id", "left").select("digest", F.coalesce("label", "id").alias("id"))
    return first.join(joined, "id", "left").select("digest", F.coalesce("label", "id").alias("label"))


def _links_between(members: DataFrame, groups: DataFrame, full: DataFrame, min_percent: int) -> DataFrame:
    """Links between documents that share a key but not a group, as links of groups."""
    labelled = members.join(groups, "id", "left").select("key", "id", F.coalesce("label", "id").alias("label"))
    open_keys = labelled.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("size")).where("low < high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = labelled.join(open_keys.select("key", blocks.alias("blocks")), "key").withColumn(
        "own", F.pmod(F.hash("id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "label", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return (dealt.join(full, "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "id")
            .mapInArrow(lambda batches: _compare_blocks(batches, min_percent), "a long, b long"))


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py(), shingle_words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(_band_keys(registers(shingles)) if len(shingles) else [])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])


def _band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal registers in different bands."""
    rows = values[:BANDS * BAND_ROWS].tobytes()
    width = 2 * BAND_ROWS
    return np.array([xxhash.xxh3_64_intdigest(rows[i * width:(i + 1) * width], i) for i in range(BANDS)],
                    np.uint64).view(np.int64)


def _full_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), shingle_words) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([registers(s).tobytes() if len(s) else b"" for s in sets], pa.binary())],
            ["id", "shingles", "registers"])


def _similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Whether two sorted distinct sets overlap enough."""
    both = np.sort(np.concatenate((left, right)))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= min_percent * (len(both) - common)


def _confirm(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = [
            estimate(np.frombuffer(x.as_py(), np.uint16), np.frombuffer(y.as_py(), np.uint16))
            >= min_percent / 100 - MARGIN
            and _similar(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), min_percent)
            for x, y, a, b in zip(batch["regs_a"], batch["regs_b"], batch["set_a"], batch["set_b"], strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))


def _compare_blocks(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of each (key, i, j) that lie in different groups."""
    place, rows = None, []
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("key", "i", "j", "id", "label", "shingles", "registers")]
        for key, i, j, *row in zip(*columns, strict=True):
            if (key, i, j) != place:
                yield from _compare(rows, place, min_percent)
                place, rows = (key, i, j), []
            rows.append(row)
    yield from _compare(rows, place, min_percent)


def _compare(rows: list[list], place: tuple | None, min_percent: int) -> Iterator[pa.RecordBatch]:
    if len(rows) < 2:
        return
    groups = np.array([row[1] for row in rows])
    if (groups == groups[0]).all():
        return
    sets = [np.frombuffer(row[2], np.uint64) for row in rows]
    sizes = np.array([len(s) for s in sets])
    regs = np.stack([np.frombuffer(row[3], np.uint16) for row in rows])
    original = groups.copy()
    links = []
    for at in range(1, len(rows)):
        near = np.flatnonzero(groups[:at] != groups[at])
        near = near[(100 * np.minimum(sizes[near], sizes[at]) >= min_percent * np.maximum(sizes[near], sizes[at]))]
        near = near[estimate(regs[near], regs[at]) >= min_percent / 100 - MARGIN]
        for other in near:
            if groups[other] != groups[at] and _similar(sets[other], sets[at], min_percent):
                links.append((original[other], original[at]))
                groups[groups == groups[at]] = groups[other]
    if links:
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])
