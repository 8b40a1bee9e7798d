import random
import re

import pytest

from quotestream.llm import decontamination
from quotestream.llm.decontamination import find_contamination
from tests.llm.text_rows import SCHEMA, rows


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items):
    result = {}
    for key, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            parts = words(item_text)
            size = min(10, len(parts))
            windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
            for at in range(len(own)):
                if size and tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item))
        result[key] = (len(own), len(hit), sorted(found))
    return result


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(3)
    vocabulary = [f"W{i}" for i in range(30)] + ["é", "naïve", "日本"]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 9, 10, 11, 40])))) for i in range(1, 25)]
    items += [(98, None), (99, " .,! "), (97, items[5][1]), (96, "x y"), (96, "y  Z")]
    texts = {0: None, 1: "", 2: "...", 3: "w1 " * 30000, 4: "x-Y"}
    for key in range(10, 80):
        parts = draw.choices(vocabulary, k=draw.choice([0, 5, 60]))
        for _ in range(draw.randrange(3)):
            source = draw.choice(items[:24])[1].split()
            start = draw.randrange(len(source))
            at = draw.randrange(len(parts) + 1)
            parts[at:at] = source[start:start + draw.choice([8, 9, 10, 15, 40])]
        texts[key] = draw.choice([" ", ", ", "\n"]).join(parts)
    return texts, items


@pytest.mark.parametrize("shard_words", [100, 2_000_000])
def test_hits_equal_window_comparison(spark, tables, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    texts, items = tables
    found = find_contamination(spark.createDataFrame(rows(texts), SCHEMA),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == expected(texts, items)


def test_longest_matches_have_their_places(spark):
    item = " ".join(f"i{n}" for n in range(30))
    text = "before " + " ".join(f"i{n}" for n in range(5, 25)) + " after"
    found = find_contamination(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                               spark.createDataFrame([("a", item)], "item_id string, text string")).first()
    assert [tuple(m) for m in found.matches] == [("a", 5, 1, 20)]


def test_unrelated_documents_have_no_hits(spark):
    documents = spark.createDataFrame([(1, "nothing in common"), (2, None), (3, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "one two three"), ("b", "four")], "item_id string, text string")
    found = find_contamination(documents, benchmark)
    assert {(r.doc_id, r.n_words, r.n_hit, *r.item_ids) for r in found.collect()} == {(1, 3, 0), (2, 0, 0), (3, 0, 0)}


def test_empty_tables_and_size_bound(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "a b")], "item_id string, text string")
    assert find_contamination(documents, benchmark.where("item_id = 'b'")).first().n_hit == 0
    assert find_contamination(documents.where("doc_id = 2"), benchmark).collect() == []
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 2)
    with pytest.raises(ValueError, match="3 bytes"):
        find_contamination(documents, benchmark)
