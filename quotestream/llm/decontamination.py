"""Benchmark passages in documents, found with suffix arrays over the documents.

Every task turns a shard of its documents into one array of word numbers and sorts the
suffixes that can start a match.  Each window of each benchmark item is then looked up by
binary search, which gives all its occurrences at once; neighbouring occurrences of one
item join into the longest verbatim matches.  Only the benchmark travels to the tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.staging import limit_batches

#: Largest benchmark that one run accepts, in bytes of text.  It goes to every task.
MAX_BENCHMARK_BYTES = 64 * 2**20
#: Words of documents in one suffix array.
SHARD_WORDS = 1_000_000

#: A-Z become a-z; ASCII characters other than letters and digits become blanks.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(
    range(128, 256))

_RESULT = ("doc_id long, n_words long, n_hit long, item_ids array<string>, "
           "matches array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of characters outside ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Find where documents repeat ``window`` consecutive words of a benchmark item.

    An item with fewer words counts as one window; one without words (null texts too) or
    without an id is ignored.  Returns one row per document row: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any match), ``item_ids`` (matched items, sorted) and
    ``matches``, the longest verbatim matches as item, first word in the item, first word
    in the document and length.  Null texts have no words.  Raises ``ValueError`` when the
    benchmark exceeds ``MAX_BENCHMARK_BYTES``; split it into several runs then.
    """
    limit_batches(documents.sparkSession)
    items = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; one run takes {MAX_BENCHMARK_BYTES}")
    search = _Search([(row.id, words_of(row.text)) for row in items.collect()], window)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: _search_batches(batches, search), _RESULT)


class _Search:
    """The benchmark's windows, as keys that sort like their words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.numbers = {word: at for at, word in enumerate(sorted({w for _, words in items for w in words}), 1)}
        places = defaultdict(list)
        for item, words in items:
            codes = np.array([self.numbers[w] for w in words], np.uint32)
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                places[_keys(codes[None, start:start + length])[0].tobytes()].append((item, start))
        ordered = sorted(places)
        self.places = [places[key] for key in ordered]
        self.lengths = np.array([len(key) // 3 for key in ordered], np.int64)
        self.low = np.array(ordered, f"S{3 * window}")
        self.high = np.array([key.ljust(3 * window, b"\xff") for key in ordered], f"S{3 * window}")
        self.shortest = int(self.lengths.min()) if ordered else 0

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` (0: a word that no item has) and the windows found there."""
        if not self.shortest or not len(codes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        gaps = np.append(np.flatnonzero(codes == 0), len(codes))
        places = np.arange(len(codes))
        known = gaps[np.searchsorted(gaps, places)] - places
        starts = np.flatnonzero(known >= self.shortest)
        width = np.arange(self.window)
        words = np.append(codes, np.zeros(self.window, codes.dtype))[starts[:, None] + width]
        words[width >= known[starts, None]] = 0
        suffixes = _keys(words).view(f"S{3 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self.low, "left")
        count = np.searchsorted(suffixes, self.high, "right") - first
        found = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count)
        return starts[order[first[found] + inside]], found


def _keys(codes: np.ndarray) -> np.ndarray:
    """Rows of word numbers as bytes in sorting order, three per word and none of them 0
    unless the word is missing."""
    digits = np.stack([codes // 255**2, codes // 255 % 255, codes % 255], axis=-1) + 1
    digits[codes == 0] = 0
    return np.ascontiguousarray(digits.astype(np.uint8).reshape(len(codes), 3 * codes.shape[1]))


def _search_batches(batches: Iterator[pa.RecordBatch], search: _Search) -> Iterator[pa.RecordBatch]:
    ids, shard, size = [], [], 0
    number = search.numbers.get
    for batch in batches:
        for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            words = words_of(text.as_py())
            ids.append(key)
            shard.append(np.fromiter((number(w, 0) for w in words), np.uint32, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                yield _search_shard(ids, shard, search)
                ids, shard, size = [], [], 0
    if ids:
        yield _search_shard(ids, shard, search)


def _search_shard(ids: list, shard: list[np.ndarray], search: _Search) -> pa.RecordBatch:
    lengths = np.array([len(words) for words in shard])
    gap = np.zeros(1, np.uint32)  # keeps matches inside one document
    starts = np.cumsum(lengths + 1) - lengths - 1
    positions, windows = search.occurrences(np.concatenate([x for words in shard for x in (words, gap)]))
    owners = np.searchsorted(starts, positions, "right") - 1
    found = defaultdict(list)
    for owner, position, which in zip(owners.tolist(), (positions - starts[owners]).tolist(), windows.tolist(),
                                      strict=True):
        found[owner].append((position, which))
    rows = [_matches(found.get(at, []), search) for at in range(len(ids))]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array([r[0] for r in rows], pa.int64()),
         pa.array([r[1] for r in rows], pa.list_(pa.string())), pa.array([r[2] for r in rows], _MATCHES)],
        ["doc_id", "n_words", "n_hit", "item_ids", "matches"])


_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()),
                               ("n_words", pa.int32())]))


def _matches(found: list[tuple[int, int]], search: _Search) -> tuple[int, list[str], list[dict]]:
    """Words hit, items matched and the longest matches of one document."""
    hit, reached = 0, 0
    runs: dict[tuple[str, int], list[list[int]]] = defaultdict(list)
    for position, which in sorted(found):
        end = position + int(search.lengths[which])
        hit += max(0, end - max(position, reached))
        reached = max(reached, end)
        for item, start in search.places[which]:
            line = runs[item, position - start]
            if line and position <= line[-1][1]:
                line[-1][1] = end
            else:
                line.append([position, end])
    matches = sorted((item, start - shift, start, end - start)
                     for (item, shift), line in runs.items() for start, end in line)
    names = ("item_id", "item_word", "doc_word", "n_words")
    return hit, sorted({m[0] for m in matches}), [dict(zip(names, m, strict=True)) for m in matches]
