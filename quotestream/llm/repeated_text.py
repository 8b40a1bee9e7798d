"""Removal of long passages that an earlier document already contains.

A passage of ``length`` bytes is cut from a document when the same bytes also start in a
document with a smaller id.  Sorting all suffixes of a corpus would move every byte many
times, so only those that can matter are sorted:

1. Documents are packed into blocks.  In every window of ``length`` bytes the short
   substring with the smallest hash is an anchor, so equal windows have equal anchors.
2. Blocks exchange the hashes of their distinct anchors; those seen only once are done.
3. Shared anchors send their surroundings to one place per anchor.  Prefix polynomial
   hashes give the hash of each window there at once, a merge sort on these hashes brings
   equal windows together with the smallest document first, and the bytes are compared.
4. The answers go back to the blocks, which cut the repeated bytes.

Everything that repeats inside a block is combined before it is sent, so a passage that a
large part of the corpus shares travels once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.hashing import mix
from quotestream.llm.staging import Staging

#: Bytes of an anchor; ``length`` must be larger.
ANCHOR = 20
#: Bytes of text in a block, and bytes that are hashed in one go.
BLOCK_BYTES = 8 * 2**20
STEP = 2**17

_NO_ID = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts in a document
    with a smaller id.

    Texts count as UTF-8 bytes; matches never cross documents and are judged on the texts
    as given.  Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (start and
    end of each maximal removed run) and ``kept`` (the remaining bytes; with
    ``whole_characters`` only those of characters that lost no byte).  Null texts are empty.  Rows that share an id do not affect each other; a null id counts as larger
    than every other.
    """
    spark = documents.sparkSession
    staging = Staging(spark, "repeated-text")
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_col).cast("long").alias("id"),
                             F.col(text_col).cast("string").cast("binary").alias("text"))
    blocks = staging.keep(texts.mapInArrow(lambda batches: _pack_blocks(batches, length),
                                           "block long, ids array<long>, ends array<long>, size long, text binary, "
                                           "anchors binary"))
    hashes = blocks.mapInArrow(lambda batches: _send_anchors(batches, parts), "part int, block long, data binary")
    shared = staging.keep(_by_part(hashes).mapInArrow(_find_shared, "part int, block long, data binary"))
    asked = blocks.join(_by_block(shared, "shared"), "block", "left")
    contexts = asked.mapInArrow(lambda batches: _send_contexts(batches, parts, length),
                                "part int, block long, data binary")
    answers = staging.keep(_by_part(contexts).mapInArrow(lambda batches: _resolve(batches, length),
                                                         "part int, block long, data binary"))
    return asked.join(_by_block(answers, "answers"), "block", "left").mapInArrow(
        lambda batches: _cut(batches, length, whole_characters),
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")


def _by_part(rows: DataFrame) -> DataFrame:
    return rows.repartition("part").sortWithinPartitions("part", "block")


def _by_block(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "data"))).alias(name))


def _pack(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "big") + pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, dtype: type = np.uint8) -> np.ndarray:
    size = int.from_bytes(packed[:8], "big")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b"", dtype)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _prefix_hashes(text: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, along the last axis."""
    terms = (text + np.uint64(1)) * powers[:text.shape[-1]]
    return np.concatenate((np.zeros_like(terms[..., :1]), np.cumsum(terms, axis=-1, dtype=np.uint64)), axis=-1)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of every ``width`` neighbours, by doubling spans."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchor_places(text: np.ndarray, length: int) -> np.ndarray:
    """Places whose substring of ``ANCHOR`` bytes has the smallest hash of some window."""
    width = length - ANCHOR + 1
    powers, inverse = _powers(_BASE, STEP + 4 * length), _powers(_INVERSE, STEP + 4 * length)
    found = [np.empty(0, np.int64)]
    for start in range(0, len(text), STEP):
        low = max(0, start - width + 1)
        prefix = _prefix_hashes(text[low:start + STEP + length + width], powers)
        if len(prefix) <= length:
            continue
        hashes = mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * inverse[:len(prefix) - ANCHOR])
        smallest = _slide(hashes, width, np.minimum)
        edge = np.zeros(width - 1, np.uint64)
        places = low + np.flatnonzero(_slide(np.concatenate((edge, smallest, edge)), width, np.maximum) == hashes)
        found.append(places[(places >= start) & (places < start + STEP)])
    return np.concatenate(found)


def _hashes_at(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the substrings at ascending ``starts``; equal bytes give equal hashes."""
    reach = int(sizes.max(initial=0))
    powers, inverse = _powers(_BASE, STEP + reach + 1), _powers(_INVERSE, STEP + reach + 1)
    result = np.empty(len(starts), np.uint64)
    for start in range(0, len(text), STEP):
        low, high = np.searchsorted(starts, (start, start + STEP))
        if low < high:
            prefix = _prefix_hashes(text[start:start + STEP + reach], powers)
            at = starts[low:high] - start
            result[low:high] = (prefix[at + sizes[low:high]] - prefix[at]) * inverse[at]
    return mix(result ^ sizes.astype(np.uint64))


def _pack_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(key)
            texts.append(text or b"")
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield _packed(block, ids, texts, length)
                block, ids, texts, size = block + 1, [], [], 0
    if ids:
        yield _packed(block, ids, texts, length)


def _packed(block: int, ids: list, texts: list[bytes], length: int) -> pa.RecordBatch:
    ends = np.cumsum([len(text) for text in texts])
    text = np.frombuffer(b"".join(texts), np.uint8)
    places = _anchor_places(text, length)
    places = places[places + ANCHOR <= ends[np.searchsorted(ends, places, "right")]]
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
         pa.array([len(text)]), pa.array([_pack(text)], pa.binary()), pa.array([_pack(np.diff(places, prepend=0))],
                                                                               pa.binary())],
        ["block", "ids", "ends", "size", "text", "anchors"])


class _Block:
    """An unpacked block with its anchors and the hashes at them."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.block = batch["block"][row].as_py()
        self.ids = np.array([_NO_ID if x is None else x for x in batch["ids"][row].as_py()], np.int64)
        self.ends = batch["ends"][row].values.to_numpy()
        self.text = _unpack(batch["text"][row].as_py())
        self.places = np.cumsum(_unpack(batch["anchors"][row].as_py(), np.int64))
        self.hashes = _hashes_at(self.text, self.places, np.full(len(self.places), ANCHOR))
        self.distinct, self.which = np.unique(self.hashes, return_inverse=True)

    def shared_contexts(self, shared: list[dict] | None, length: int) -> None:
        """Find the distinct surroundings of the anchors that other documents share."""
        owner = np.searchsorted(self.ends, self.places, "right")
        first, last = np.full(len(self.distinct), _NO_ID), np.full(len(self.distinct), np.iinfo(np.int64).min)
        np.minimum.at(first, self.which, self.ids[owner])
        np.maximum.at(last, self.which, self.ids[owner])
        asked = first < last
        if shared:
            asked |= np.concatenate([np.unpackbits(_unpack(x["data"])[8:])[:_unpack(x["data"])[:8].view(np.int64)[0]]
                                     for x in shared]).astype(bool)
        chosen = asked[self.which]
        self.at, owner = self.places[chosen], owner[chosen]
        self.documents = self.ids[owner]
        starts = np.concatenate(([0], self.ends))[owner]
        self.left = np.minimum(self.at - starts, length - ANCHOR)
        self.right = np.minimum(self.ends[owner] - self.at, length)
        full = _hashes_at_any(self.text, self.at - self.left, self.left + self.right) ^ mix(self.left.astype(np.uint64))
        anchors = self.hashes[chosen]
        order = np.lexsort((self.documents, full, anchors))
        new = np.ones(len(order), bool)
        new[1:] = (full[order][1:] != full[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
        self.context = np.empty(len(order), np.int64)
        self.context[order] = np.cumsum(new) - 1
        self.examples = order[new]  # the smallest document of each context
        self.anchors = anchors[self.examples]


def _hashes_at_any(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """As ``_hashes_at``, for starts in any order."""
    order = np.argsort(starts, kind="stable")
    result = np.empty(len(starts), np.uint64)
    result[order] = _hashes_at(text, starts[order], sizes[order])
    return result


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the exchange for each hash; ascending hashes give ascending parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _rows(block: int | list, parts: np.ndarray, data: list[bytes]) -> pa.RecordBatch:
    blocks = block if isinstance(block, list) else [block] * len(data)
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(blocks, pa.int64()),
                                       pa.array(data, pa.binary())], ["part", "block", "data"])


def _send_anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            own = _Block(batch, row)
            used, starts = np.unique(_part_of(own.distinct, parts), return_index=True)
            yield _rows(own.block, used, [_pack(np.diff(x, prepend=np.uint64(0)))
                                          for x in np.split(own.distinct, starts[1:])] if len(used) else [])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """The rows of each part, as block and data."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for part, group in groupby(rows, key=lambda row: row[0]):
        yield part, [row[1:] for row in group]


def _find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its anchors another block has too, one bit per anchor."""
    for part, group in _parts(batches):
        lists = [np.cumsum(_unpack(data, np.uint64), dtype=np.uint64) for _, data in group]
        distinct, which, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        flags = np.split(count[which] > 1, np.cumsum([len(x) for x in lists])[:-1])
        yield _rows([block for block, _ in group], np.full(len(group), part), [
            _pack(np.concatenate((np.array([len(x)]).view(np.uint8), np.packbits(x)))) for x in flags])


def _send_contexts(batches: Iterator[pa.RecordBatch], parts: int, length: int) -> Iterator[pa.RecordBatch]:
    """Send the surroundings of shared anchors: left and right reach, document and bytes."""
    before, width = length - ANCHOR, 2 * length - ANCHOR
    for batch in batches:
        for row in range(batch.num_rows):
            own = _Block(batch, row)
            own.shared_contexts(batch["shared"][row].as_py(), length)
            padded = np.concatenate((np.zeros(before, np.uint8), own.text, np.zeros(length, np.uint8)))
            used, starts = np.unique(_part_of(own.anchors, parts), return_index=True)
            data = []
            for some in np.split(own.examples, starts[1:]) if len(used) else []:
                left, right = own.left[some], own.right[some]
                text = padded[own.at[some][:, None] + np.arange(width)]
                place = np.arange(width) - before
                text[(place < -left[:, None]) | (place >= right[:, None])] = 0
                data.append(_pack(np.concatenate((
                    np.array([len(some)]).view(np.uint8), own.documents[some].view(np.uint8),
                    left.astype("<u2").view(np.uint8), right.astype("<u2").view(np.uint8), text.ravel()))))
            yield _rows(own.block, used, data)


def _resolve(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For each context, which of its windows occur in a document smaller than its own."""
    width = 2 * length - ANCHOR
    for part, group in _parts(batches):
        documents, left, right, texts, sizes = [], [], [], [], []
        for _, data in group:
            raw = _unpack(data)
            count = int(raw[:8].view(np.int64)[0])
            ends = np.cumsum([8, 8 * count, 2 * count, 2 * count])
            documents.append(raw[ends[0]:ends[1]].view(np.int64))
            left.append(raw[ends[1]:ends[2]].view("<u2"))
            right.append(raw[ends[2]:ends[3]].view("<u2"))
            texts.append(raw[ends[3]:].reshape(count, width))
            sizes.append(count)
        repeated = _repeated_windows(np.concatenate(documents), np.concatenate(left).astype(np.int64),
                                     np.concatenate(right).astype(np.int64), np.concatenate(texts), length)
        yield _rows([block for block, _ in group], np.full(len(group), part),
                    [_pack(x) for x in np.split(np.packbits(repeated, axis=1), np.cumsum(sizes)[:-1])])


def _repeated_windows(documents: np.ndarray, left: np.ndarray, right: np.ndarray, texts: np.ndarray,
                      length: int) -> np.ndarray:
    """One row per context and one column per window, from the leftmost start on."""
    before, count = length - ANCHOR, length - ANCHOR + 1
    powers, inverse = _powers(_BASE, texts.shape[1] + 1), _powers(_INVERSE, texts.shape[1] + 1)
    places = np.arange(count)
    inside = (places >= before - left[:, None]) & (places + length <= before + right[:, None])
    repeated = np.zeros((len(texts), count), bool)
    anchors = np.empty(len(texts), np.uint64)
    whole = np.empty(len(texts), np.uint64)
    for start in range(0, len(texts), 10_000):
        prefix = _prefix_hashes(texts[start:start + 10_000], powers)
        anchors[start:start + 10_000] = mix((prefix[:, length] - prefix[:, before]) * inverse[before])
        whole[start:start + 10_000] = prefix[:, -1]
    whole = mix(whole) ^ mix((left * 65536 + right).astype(np.uint64))

    # Equal surroundings need no sorting of windows: the smallest document stands for all.
    order = np.lexsort((documents, whole, anchors))
    new = np.ones(len(order), bool)
    new[1:] = (whole[order][1:] != whole[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
    example = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    equal = (documents[example] < documents[order]) & (texts[example] == texts[order]).all(axis=1)
    repeated[order[equal]] = inside[order[equal]]
    alone = order[~equal & (new | (documents[example] != documents[order]))]
    differs = anchors[alone][1:] != anchors[alone][:-1]
    alone = alone[~(np.append(True, differs) & np.append(differs, True))[:len(alone)]]

    # Merge sort the windows of what is left, in slices that keep anchors together.
    edges = np.flatnonzero(np.append(anchors[alone][1:] != anchors[alone][:-1], True)) + 1 if len(alone) else []
    start = 0
    while start < len(alone):
        at = np.searchsorted(edges, start + 10_000, "right")
        stop = int(edges[max(at - 1, np.searchsorted(edges, start, "right"))])
        some = alone[start:stop]
        start = stop
        if len(some) < 2:
            continue
        some = some[np.argsort(documents[some], kind="stable")]
        prefix = _prefix_hashes(texts[some], powers)
        hashes = (prefix[:, length:length + count] - prefix[:, :count]) * inverse[:count]
        row, column = np.nonzero(inside[some])
        keys = hashes[row, column]
        order = np.argsort(keys, kind="mergesort")
        keys, row, column = keys[order], row[order], column[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.flatnonzero(documents[some[row[first]]] < documents[some[row]])
        flat = np.ascontiguousarray(texts[some]).ravel()
        own = row[later] * texts.shape[1] + column[later]
        other = row[first[later]] * texts.shape[1] + column[first[later]]
        same = _equal_bytes(flat, own, other, length)
        repeated[some[row[later[same]]], column[later[same]]] = True
    return repeated


def _equal_bytes(flat: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` (8 or more) bytes at two places agree, eight bytes at a time."""
    words = np.ndarray(max(0, len(flat) - 7), "<u8", flat, strides=(1,))
    same = np.ones(len(left), bool)
    for offset in [*range(0, length - 7, 8), length - 8]:
        same &= words[left + offset] == words[right + offset]
    return same


def _cut(batches: Iterator[pa.RecordBatch], length: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    count = length - ANCHOR + 1
    for batch in batches:
        for row in range(batch.num_rows):
            own = _Block(batch, row)
            own.shared_contexts(batch["shared"][row].as_py(), length)
            answers = batch["answers"][row].as_py() or []
            repeated = np.concatenate([np.zeros((0, -(-count // 8)), np.uint8),
                                       *(_unpack(x["data"]).reshape(-1, -(-count // 8)) for x in answers)])
            change = np.zeros(len(own.text) + 1, np.int32)
            for start in range(0, len(own.at), 100_000):
                some = slice(start, start + 100_000)
                windows = np.unpackbits(repeated[own.context[some]], axis=1)[:, :count].astype(bool)
                # Later documents of this block repeat the one that stood for the context.
                later = own.documents[some] > own.documents[own.examples[own.context[some]]]
                places = np.arange(count) - (length - ANCHOR)
                windows |= (later[:, None] & (places >= -own.left[some][:, None])
                            & (places + length <= own.right[some][:, None]))
                anchor, place = np.nonzero(windows)
                starts = own.at[some][anchor] + places[place]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
            yield from _documents(batch["ids"][row].as_py(), own, np.cumsum(change[:-1]) > 0, whole_characters)


def _documents(ids: list, own: _Block, removed: np.ndarray, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    rows = []
    left = ~removed
    if whole_characters and len(left):
        starts = np.flatnonzero((own.text & 0xC0) != 0x80)
        left = np.repeat(np.logical_and.reduceat(left, starts), np.diff(np.append(starts, len(left))))
    for key, start, end in zip(ids, np.append(0, own.ends[:-1]), own.ends, strict=True):
        cut = removed[start:end]
        edges = np.flatnonzero(np.diff(cut, prepend=False, append=False)).tolist()
        spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
        rows.append((key, len(cut), int(cut.sum()), spans, own.text[start:end][left[start:end]].tobytes()))
        if len(rows) == 1000:
            yield _result(rows)
            rows = []
    if rows:
        yield _result(rows)


def _result(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
             pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)],
                                      ["doc_id", "n_bytes", "n_removed", "spans", "kept"])
