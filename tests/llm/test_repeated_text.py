import random

import pytest

from quotestream.llm import repeated_text
from quotestream.llm.repeated_text import remove_repeats
from tests.llm.text_rows import SCHEMA, copies, rows


def expected(texts, length=50):
    data = {key: (text or "").encode() for key, text in texts.items()}
    first = {}
    for key in sorted(data):
        for at in range(len(data[key]) - length + 1):
            first.setdefault(data[key][at:at + length], key)
    result = {}
    for key, text in data.items():
        cut = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < key:
                cut[at:at + length] = b"\x01" * length
        spans = sum(1 for i, c in enumerate(cut) if c and (i == 0 or not cut[i - 1]))
        result[key] = (len(text), sum(cut), spans, bytes(b for b, c in zip(text, cut) if not c))
    return result


def passages(seed=5):
    """Texts that share passages around the least length, on either side of it."""
    draw = random.Random(seed)
    shared = ["".join(draw.choices("abcdé \U0001f600", k=n)) for n in (30, 44, 45, 47, 49, 50, 51, 60, 200)]
    texts = copies(seed)
    for key in range(6000, 6080):
        texts[key] = "".join(draw.choice(shared) + "".join(draw.choices("wxyz", k=draw.choice([0, 1, 5, 70])))
                             for _ in range(draw.randrange(6)))
    texts.update({7000: "a" * 49, 7001: "a" * 50, 7002: "a" * 500, 7003: "ab" * 100, 7004: "x" + "ab" * 60})
    texts[5008], texts[5009] = "x " * 2000, "x " * 3000
    return texts


@pytest.mark.parametrize(("block", "step"), [(16 * 2**20, 2**17), (3000, 400)])
def test_cuts_equal_comparison_of_all_strings(spark, monkeypatch, block, step):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_text, "STEP", step)
    texts = passages()
    found = remove_repeats(spark.createDataFrame(rows(texts), SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found} == expected(texts)


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=80))
    table = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (4, None)],
                                  "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(table).collect())
    assert found == [("3", 0), ("3", 0), ("4", 0), ("None", 80), ("None", 80)]
    assert remove_repeats(table.where("doc_id = 9")).collect() == []
