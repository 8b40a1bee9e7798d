import re
from itertools import combinations

import pytest

from quotestream.llm.near_duplicates import near_duplicates
from tests.llm.text_rows import SCHEMA, copies, rows


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, size):
    sets = {key: shingles(text, size) for key, text in texts.items()}
    label = {key: key for key in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if v == old else v for k, v in label.items()}
    return {(k, len(sets[k]), label[k], label[k] == k) for k in texts}


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_all_pairs_comparison(spark, size):
    texts = copies()
    table = spark.createDataFrame(rows(texts), SCHEMA)
    found = near_duplicates(table, shingle_words=size)
    assert {tuple(r) for r in found.collect()} == expected(texts, size)


def test_links_between_groups_of_one_key_are_found(spark):
    # Each step changes one of 40 words: neighbours are similar, the ends are not.
    words = [f"w{i}" for i in range(60)]
    texts = {}
    for step in range(30):
        words[2 * step] = f"new{step}"
        texts[1000 - step] = " ".join(words)
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()} == expected(texts, 5)


def test_null_and_repeated_ids(spark):
    table = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, "a b c"), (2, "a b c"), (1, "A b c")],
                                  "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(table).collect()), key=str)
    assert found == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (None, 1, None, True), (None, 1, None, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
