"""Byte-level BPE encoding and decoding of whole document tables.

Encoding cuts texts into pre-tokens (words) and never encodes a word twice:

1. Each task cuts blocks of documents into words.  The distinct words of all blocks are
   shuffled by their hash, so that all occurrences of a word meet in one task, which
   encodes it once.
2. A second pass over the texts cuts the same blocks and gives the position of every word
   in every document, as numbers of the block's distinct words.
3. Ids and positions meet per block, where the positions put the ids in order again.

Cutting twice costs less than storing the positions, which are nearly as large as the
compressed texts.  The texts themselves never move.  A frequent word costs one row entry
per block, however often it occurs.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.staging import limit_batches

#: The split pattern that belongs to the public byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same with explicit characters for letters, numbers and white space.
_LISTED = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"
#: Words after which a block of documents ends.
BLOCK_WORDS = 4_000_000

_WORDS = "block long, words_hash long, part int, data binary"
_BLOCKS = f"{_WORDS}, doc_ids array<long>, doc_words array<int>, positions binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, one row per input row.

    Each match of ``pattern`` is encoded separately by the byte-pair ranks, without special
    tokens.  Null and empty texts have no ids.  Repeated and null document ids are kept.

    ``documents`` is read twice and must give the same rows in the same order, as stored
    tables do; write other results first.  The job fails where the two passes differ.
    """
    limit_batches(documents.sparkSession)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.spark_partition_id().alias("split"), F.col(id_col).cast("long").alias("id"),
                             F.col(text_col).cast("string").alias("text"))
    words = texts.mapInArrow(lambda batches: _cut(batches, pattern, parts, _distinct_words), _WORDS)
    coded = words.repartition("part").mapInArrow(lambda batches: _encode_words(batches, ranks), _WORDS)
    placed = texts.mapInArrow(lambda batches: _cut(batches, pattern, parts, _positions), _BLOCKS)
    return (coded.unionByName(placed, allowMissingColumns=True).repartition("block")
            .sortWithinPartitions("block", F.col("part").asc_nulls_last())
            .mapInArrow(_reassemble, "doc_id long, ids array<int>"))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids_col`` stand for.

    Every id is joined with the token table, which has a fixed size.  Null ids decode to
    no bytes; ids outside the vocabulary fail.  A column named ``decoded`` is replaced.
    """
    kept = tokens.drop("decoded")
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    schema = kept.withColumn("decoded", F.lit(b"")).schema
    return kept.mapInArrow(lambda batches: _decode(batches, table, ids_col), schema)


def _word_finder(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists the matches of ``pattern`` in a text.

    Most texts have only characters up to U+FFFF.  For ``PATTERN``, Python's own ``re`` finds
    their words in half the time, given all letters, numbers and blanks as ranges.
    """
    find_all = regex.compile(pattern).findall
    if pattern != PATTERN:
        return find_all

    def listed(size: int) -> Callable[[str], list[str]]:
        # Surrogates stand in no text.
        characters = "".join(chr(c) for c in range(size) if not 0xD800 <= c < 0xE000)
        classes = {name: "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}"
                                 for run in regex.findall(f"{kind}+", characters))
                   for name, kind in (("L", r"\p{L}"), ("N", r"\p{N}"), ("s", r"\s"))}
        return re.compile(_LISTED.format(**classes)).findall
    find_ascii, find_short = listed(0x80), listed(0x10000)
    beyond = re.compile("[\U00010000-\U0010ffff]").search

    def find(text: str) -> list[str]:
        if text.isascii():
            return find_ascii(text)
        return find_all(text) if beyond(text) else find_short(text)
    return find


def _cut(batches: Iterator[pa.RecordBatch], pattern: str, parts: int,
         describe: Callable[..., pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the texts of a task into blocks of words and describe each block."""
    find = _word_finder(pattern)
    block, doc_ids, doc_words, words, count = None, [], [], [], 0
    for batch in batches:
        if block is None and batch.num_rows:
            block = batch["split"][0].as_py() << 32
        for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            found = pa.array(find(text.as_py() or ""), pa.large_string())
            doc_ids.append(key)
            doc_words.append(len(found))
            words.append(found)
            count += len(found)
            if count >= BLOCK_WORDS:
                yield describe(block, doc_ids, doc_words, *_deal(words, parts))
                block, doc_ids, doc_words, words, count = block + 1, [], [], [], 0
    if doc_ids:
        yield describe(block, doc_ids, doc_words, *_deal(words, parts))


def _deal(words: list[pa.Array], count: int) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Number the distinct words of a block and deal them to ``count`` parts.

    Returns the number of every word in the block, the distinct words by part, their
    numbers in that order, and how many of them each part has.  Words are numbered by
    falling frequency, which makes positions compress well.
    """
    coded = pa.concat_arrays(words).dictionary_encode()
    numbers = coded.indices.to_numpy()
    by_count = np.argsort(-np.bincount(numbers, minlength=len(coded.dictionary)), kind="stable")
    rank = np.empty(len(by_count), np.uint32)
    rank[by_count] = np.arange(len(by_count), dtype=np.uint32)
    distinct = coded.dictionary.take(pa.array(by_count))
    parts = np.fromiter((xxhash.xxh3_64_intdigest(word) % count for word in distinct.to_pylist()), np.uint32,
                        len(distinct))
    # Neighbours in the alphabet compress well together.
    order = pc.array_sort_indices(distinct).to_numpy()
    order = order[np.argsort(parts[order], kind="stable")]
    return rank[numbers], distinct.take(pa.array(order)).cast(pa.string()), order, np.bincount(parts, minlength=count)


def _words_hash(dealt: pa.Array) -> int:
    """A checksum of a block's distinct words, by which its two passes know each other."""
    return xxhash.xxh3_64_intdigest("\0".join(dealt.to_pylist())) >> 1


def _distinct_words(block: int, doc_ids: list, doc_words: list, numbers: np.ndarray, dealt: pa.Array,
                    order: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row per part that has words of the block."""
    used, ends = np.flatnonzero(sizes), np.cumsum(sizes)
    packed = [_pack_words(dealt[ends[part] - sizes[part]:ends[part]]) for part in used]
    return pa.RecordBatch.from_arrays([
        pa.array([block] * len(used), pa.int64()), pa.array([_words_hash(dealt)] * len(used), pa.int64()),
        pa.array(used, pa.int32()), pa.array(packed, pa.binary())], ["block", "words_hash", "part", "data"])


def _positions(block: int, doc_ids: list, doc_words: list, numbers: np.ndarray, dealt: pa.Array,
               order: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row with the position of every word of the block."""
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    return pa.RecordBatch.from_arrays([
        pa.array([block], pa.int64()), pa.array([_words_hash(dealt)], pa.int64()), pa.array([None], pa.int32()),
        pa.array([_pack(place)], pa.binary()), pa.array([doc_ids], pa.list_(pa.int64())),
        pa.array([doc_words], pa.list_(pa.int32())), pa.array([_pack(numbers)], pa.binary()),
    ], ["block", "words_hash", "part", "data", "doc_ids", "doc_words", "positions"])


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers, all their lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "big") + pa.Codec("zstd", 6).compress(planes.tobytes(), asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:8], "big")
    if not count:
        return np.empty(0, np.uint32)
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def _pack_words(words: pa.Array) -> bytes:
    """Words as one compressed Arrow message."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([words], ["words"])
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    data = sink.getvalue()
    return data.size.to_bytes(8, "big") + pa.Codec("zstd", 6).compress(data, asbytes=True)


def _unpack_words(packed: bytes) -> list[str]:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "big"), "zstd")
    return pa.ipc.open_stream(data).read_all()["words"].to_pylist()


def _encode_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word of the task once."""
    encoder = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    known: dict[str, np.ndarray] = {}
    for batch in batches:
        coded = []
        for words in batch["data"]:
            row = []
            for word in _unpack_words(words.as_py()):
                if word not in known:
                    known[word] = np.array(encoder.encode_ordinary(word), np.uint32)
                row.append(known[word])
            lengths = np.array([len(x) for x in row])
            coded.append(_pack(np.concatenate((np.array([len(row)]), lengths, *row))))
        yield pa.RecordBatch.from_arrays([batch["block"], batch["words_hash"], batch["part"],
                                          pa.array(coded, pa.binary())], ["block", "words_hash", "part", "data"])


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lengths, ids, origins = [], [], set()
    for batch in batches:
        for at in range(batch.num_rows):
            numbers = _unpack(batch["data"][at].as_py())
            origin = (batch["block"][at].as_py(), batch["words_hash"][at].as_py())
            if batch["part"][at].is_valid:
                origins.add(origin)
                lengths.append(numbers[1:numbers[0] + 1])
                ids.append(numbers[numbers[0] + 1:])
                continue
            if sum(map(len, lengths)) != len(numbers) or origins - {origin}:
                raise ValueError("the documents differed between two reads; store them before encoding")
            offsets = np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64)
            flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
            ends = np.concatenate(([0], np.cumsum(batch["doc_words"][at].values.to_numpy())))
            yield from _documents(batch["doc_ids"][at].values, ends, numbers[_unpack(batch["positions"][at].as_py())],
                                  pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat)))
            lengths, ids, origins = [], [], set()


def _documents(doc_ids: pa.Array, ends: np.ndarray, words: np.ndarray, by_word: pa.Array) -> Iterator[pa.RecordBatch]:
    """The documents of a block, some hundred thousand words at a time."""
    start = 0
    while start < len(doc_ids):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + 300_000, "right")) - 1)
        chosen = by_word.take(pa.array(words[ends[start]:ends[stop]]))
        ids = np.concatenate(([0], np.cumsum(chosen.value_lengths().to_numpy())))
        lists = pa.ListArray.from_arrays(pa.array(ids[ends[start:stop + 1] - ends[start]].astype(np.int32)),
                                         chosen.flatten())
        yield pa.RecordBatch.from_arrays([doc_ids[start:stop], lists], ["doc_id", "ids"])
        start = stop


def _decode(batches: Iterator[pa.RecordBatch], table: list[bytes], ids_col: str) -> Iterator[pa.RecordBatch]:
    tokens = pa.array(table, pa.binary())
    for batch in batches:
        ids = batch[ids_col]
        if ids.null_count:
            ids = pc.fill_null(ids, pa.scalar([], ids.type))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(ids.value_lengths()))).astype(np.int32)),
                                         tokens.take(ids.flatten()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(lists, pa.scalar(b"", pa.binary()))],
                                         [*batch.schema.names, "decoded"])
