import os
import random
import uuid

import pytest
import regex
import tiktoken

from quotestream.llm import byte_bpe
from tests.llm.text_rows import SCHEMA, copies, rows

ODD = {9000: "it's  we'll \n\n x y 　", 9001: "١٢٣ ²​\x00\x85", 9002: "é \U0001f600\U0001f1e9",
       9003: "a" * 30000, 9004: " " * 5000 + "b", 9005: "日本語のテキスト。 中文", 9006: "<|endoftext|>"}


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def expected(texts, ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return {key: whole.encode_ordinary(text or "") for key, text in texts.items()}


def test_ids_equal_whole_text_encoding_and_decode_back(spark, ranks):
    texts = {**copies(), **ODD}
    table = spark.createDataFrame(rows(texts), SCHEMA).repartition(5)
    found = byte_bpe.decode(byte_bpe.encode(table, ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in found} == expected(texts, ranks)
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {k: v or "" for k, v in texts.items()}


@pytest.mark.parametrize("size", [0x80, 0x10000, 0x110000])
def test_words_equal_the_matches_of_the_pattern(size):
    find, expected_words = byte_bpe._word_finder(byte_bpe.PATTERN), regex.compile(byte_bpe.PATTERN).findall
    characters = [chr(c) for c in range(size) if not 0xD800 <= c < 0xE000]
    draw = random.Random(size)
    mixed = "".join(draw.choice(draw.choice([characters, " \n\t'", "stremvld", "0123"])) for _ in range(200_000))
    for text in ("".join(characters), " ".join(characters), mixed):
        assert find(text) == expected_words(text)


def test_small_blocks_give_the_same_ids(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_WORDS", 50)
    texts = {**copies(), **ODD}
    found = byte_bpe.encode(spark.createDataFrame(rows(texts), SCHEMA).repartition(3), ranks).collect()
    assert {r.doc_id: r.ids for r in found} == expected(texts, ranks)


def test_null_and_repeated_ids_and_empty_tables(spark, ranks):
    table = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    found = byte_bpe.decode(byte_bpe.encode(table, ranks), ranks).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in found) == [
        ("1", b"a b"), ("1", b"a b"), ("2", b""), ("None", b"a b")]
    assert byte_bpe.decode(byte_bpe.encode(table.where("doc_id > 5"), ranks), ranks).collect() == []
    nulls = spark.createDataFrame([(None, "x")], "ids array<int>, decoded string")
    assert [bytes(r.decoded) for r in byte_bpe.decode(nulls, ranks).collect()] == [b""]


def test_texts_that_change_between_two_reads_fail(spark, ranks):
    def changing(frames):
        for frame in frames:
            yield frame.assign(text=[uuid.uuid4().hex for _ in frame.index])

    table = spark.createDataFrame([(1, "a")], "doc_id long, text string").mapInPandas(changing, "doc_id long, text string")
    with pytest.raises(Exception, match="differed between two reads"):
        byte_bpe.encode(table, ranks).collect()
