import random
import re
from collections import Counter

import pytest

from quotestream.llm import collocations
from quotestream.llm.collocations import find_collocations

SCHEMA = "doc_id long, text string, lang string, words string, count int"


def expected(rows, max_words=3, min_count=10, top=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for at in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[at:at + size])] += 1
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count}
    found = {}
    for (lang, phrase), a in frequent.items():
        size = len(phrase)
        if any(other == lang and len(longer) > size and 100 * n >= 50 * a and any(
                longer[i:i + size] == phrase for i in range(len(longer) - size + 1))
                for (other, longer), n in frequent.items()):
            continue
        cuts = []
        for k in range(1, size):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, phrases in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    vocabulary = ["The", "the", "a", "New", "york", "city", "É", "é", "x y", "日本", "\U0001f600", "￮", "'"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ? "]
    texts = ["".join(draw.choice(vocabulary) + draw.choice(ends) for _ in range(draw.choice([0, 1, 40, 400])))
             for _ in range(60)]
    texts += [None, "", " .,", "a a a a a a a a a a a a a a a", "one long " * 20000] + ["new york city hall"] * 12
    langs = ["en", "fr", None, "und"]
    return [(i, text, draw.choice(langs), "x", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("options", [{}, {"max_words": 4, "min_count": 3}, {"top": 7}, {"max_words": 2}])
def test_phrases_equal_a_count_of_all_phrases(spark, rows, options):
    found = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), **options)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows, **options))


@pytest.mark.parametrize("bits", [2, 4])
def test_words_without_a_number_are_counted_as_well(spark, rows, bits, monkeypatch):
    monkeypatch.setattr(collocations, "WORD_BITS", bits)
    found = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows))


def test_windows_take_little_room(spark):
    """Longer words do not make the rows longer that are moved to count the windows."""
    words = [f"{n:030d}" for n in range(200)]
    texts = spark.createDataFrame([("en", bytearray(" ".join(words).encode()))] * 2, "lang string, text binary")
    windows = collocations._windows(texts, collocations._numbered_words(texts, 1000), 3).collect()
    assert {r.spelled for r in windows} == {None}
    assert len({r.window for r in windows}) == len(words)
    assert sum(r["count"] for r in windows) == 2 * len(words)


def test_scores_are_exact_beyond_64_bits(spark):
    from quotestream.llm.collocations import _scored
    a, left, right = 999_999_999_999, 999_999_999_999, 1_000_000_000_000
    phrases = spark.createDataFrame([("en", "x y", 2, a)], "lang string, phrase string, size int, a long")
    counts = spark.createDataFrame([("en", "x", 1, left), ("en", "y", 1, right)], "lang string, phrase string, size int, count long")
    assert _scored(phrases, counts).first().score == 1_000_000 * a * a // (left * right) == 999_999


def test_empty_tables(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert find_collocations(spark.createDataFrame([(1, None, None, "x", 1)], SCHEMA)).collect() == []
