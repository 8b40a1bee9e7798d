"""Phrases whose words stand together more often than chance, with exact scores.

Every word opens one window of the longest phrase length, which ends early where the piece of text
ends.  Only these windows are counted.  Rolling the counts up drops the last words one after
another, and so sums the windows to the counts of all shorter phrases, words and languages, without
building those phrases from the texts.

Nearly all windows are different, so their size decides how much is moved.  The most frequent words
therefore have numbers, and a window is one number made of those of its words.  Words without a
number are spelled out beside it, so every window is counted as it stands.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.staging import Staging

#: What ends a piece of text, over which no phrase reaches; blanks stand between words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TOKENS = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")

#: Bits of a word's number, at most; each task holds all numbered words in memory.
WORD_BITS = 18
# What stands in a window where it has ended, and for a word that is spelled out.
_END, _SPELLED = 0, 1

# Groups in which the best phrases of a language are chosen before they meet.
_SHARES = 64


def find_collocations(documents: DataFrame, text_col: str = "text", group_col: str = "lang", max_words: int = 3,
                      min_count: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words for each language.

    A phrase that occurs ``a`` times (``min_count`` or more) is cut in two in every way; with
    parts that occur ``l`` and ``r`` times, the cut's score is ``a * a / (l * r)`` in
    millionths, rounded down.  The cut with the lowest score counts, the first of equal ones.
    A phrase is left out if a longer one that contains it and occurs ``min_count`` times has
    ``absorbed_percent`` or more of its occurrences.  Letters A to Z count as small ones.

    Returns per language (null: ``und``) ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``, best first; equal scores are ordered by ``a`` and then by
    the bytes of the phrase.  Null and empty texts have no words.  Repeated rows count again.
    Scores are exact up to 10^15 occurrences.  ``max_words`` is 31 at most.
    """
    staging = Staging(documents.sparkSession, "collocations")
    texts = documents.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang"),
                             F.col(text_col).cast("string").cast("binary").alias("text"))
    numbers = staging.keep(_numbered_words(texts, 2 ** _bits(max_words) - 2))
    counts = _window_counts(_windows(texts, numbers, max_words), max_words).where(
        (F.col("count") >= min_count) | (F.col("size") == 0))
    counts = staging.keep(_as_text(counts, numbers, max_words))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))
    chosen = _scored(phrases, counts)
    longer = phrases.where("size > 2").select("lang", F.explode(_parts(max_words)).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    chosen = chosen.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent))

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each share of a language gives its best first, so that no task sorts all its phrases.
    share = Window.partitionBy("lang", "share").orderBy(*best)
    chosen = chosen.withColumn("share", F.pmod(F.hash("phrase"), F.lit(_SHARES))).withColumn(
        "rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return staging.finish(ranked.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _bits(length: int) -> int:
    """Bits of a window's number that each of its words has."""
    if not 1 < length < 32:
        raise ValueError(f"phrases have 2 to 31 words, not {length}")
    return min(WORD_BITS, 63 // length)


def _tokens(text: bytes | None) -> list[bytes]:
    """The words of a text and the characters that end its pieces."""
    return _TOKENS.findall((text or b"").lower())


def _numbered_words(texts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words, ``limit`` at most, with a ``number`` for each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column("text"):
                found.update(_tokens(text.as_py()))
            for end in PIECE_ENDS:
                found.pop(bytes([end]), None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"])

    words = texts.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))
    # Words are taken by classes of like counts, so that no task sorts the whole vocabulary.
    words = words.withColumn("class", F.floor(F.log2("count") * 16))
    so_far = F.sum("words").over(Window.orderBy(F.col("class").desc()))
    classes = words.groupBy("class").agg(F.count(F.lit(1)).alias("words")).withColumn("words", so_far)
    taken = words.join(F.broadcast(classes.where(F.col("words") <= limit).select("class")), "class")
    number = F.row_number().over(Window.orderBy(F.col("count").desc(), "word")) + _SPELLED
    return taken.select("word", number.cast("long").alias("number"))


def _windows(texts: DataFrame, numbers: DataFrame, length: int) -> DataFrame:
    """The windows that the words open, each with a ``count``: ``lang``, the ``window`` as a number,
    and the words in it that have none, with blanks between (``spelled``, null if all have one)."""
    bits = _bits(length)
    known = texts.sparkSession.sparkContext.broadcast(
        {bytes(word): n for word, n in numbers.collect()} | {bytes([end]): _END for end in PIECE_ENDS})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sizes = [], []
            for text in batch.column("text"):
                before = len(tokens)
                tokens += _tokens(text.as_py())
                tokens.append(b".")  # No window reaches into the next text.
                sizes.append(len(tokens) - before)
            words = np.fromiter(map(known.value.get, tokens, repeat(_SPELLED)), np.int64, len(tokens))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            window, spelled = _joined(words, length, bits)
            opens = np.flatnonzero(words != _END)
            # Sorted, like windows stand together and take less room when they are moved.
            lang = batch.column("lang").dictionary_encode().indices.to_numpy()[rows]
            opens = opens[np.lexsort((window[opens], lang[opens]))]
            # Equal ones become one row; those with spelled words are left to the exchange.
            new = spelled[opens]
            new[:1] = True
            new[1:] |= (np.diff(window[opens]) != 0) | (np.diff(lang[opens]) != 0)
            first = np.flatnonzero(new)
            counts = np.diff(np.append(first, len(opens)))
            opens = opens[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(rows[opens])), pa.array(window[opens]),
                 _spelled_words(tokens, words, opens, spelled[opens], length), pa.array(counts)],
                ["lang", "window", "spelled", "count"])

    return texts.mapInArrow(number, "lang string, window long, spelled binary, count long").withColumn(
        "spelled", F.col("spelled").cast("string"))


def _joined(words: np.ndarray, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The window that opens at each word, and whether any word in it is spelled out."""
    window, inside, spelled = words, words != _END, words == _SPELLED
    for _ in range(1, length):
        words = np.append(words[1:], _END)
        inside = inside & (words != _END)
        window = window << bits | np.where(inside, words, _END)
        spelled = spelled | inside & (words == _SPELLED)
    return window, spelled


def _spelled_words(tokens: list[bytes], words: np.ndarray, opens: np.ndarray, spelled: np.ndarray,
                   length: int) -> pa.Array:
    """For each window its words without a number, null where there are none."""
    numbers, found = words.tolist(), []
    for start in opens[spelled].tolist():
        parts = []
        for at in range(start, start + length):
            if numbers[at] == _END:
                break
            if numbers[at] == _SPELLED:
                parts.append(tokens[at])
        found.append(b" ".join(parts))
    return pa.array(found, pa.binary()).take(pa.array(np.cumsum(spelled) - 1, mask=~spelled))


def _word(window: Column, at: int, length: int) -> Column:
    """The number of the word at a place of the window."""
    bits = _bits(length)
    return F.shiftright(window, bits * (length - 1 - at)).bitwiseAND(F.lit(2**bits - 1))


def _window_counts(windows: DataFrame, length: int) -> DataFrame:
    """Occurrences of every phrase of 1 to ``length`` words, and of all words under an empty window."""
    longest = windows.groupBy("lang", "window", "spelled").agg(F.sum("count").alias("count"))
    window, bits, starts = F.col("window"), _bits(length), []
    for size in range(1, length):
        spelled = sum(((_word(window, at, length) == _SPELLED).cast("int") for at in range(size)), F.lit(0))
        starts += [window.bitwiseAND(F.lit(-(1 << bits * (length - size)))).alias(f"window{size}"),
                   F.when(spelled > 0, F.call_function("substring_index", F.col("spelled"), F.lit(" "), spelled)).alias(
                       f"spelled{size}")]
    # A ROLLUP whose levels are the first words of the window, each level as one number.
    levels = [[f"window{size}", f"spelled{size}"] for size in range(1, length)]
    sums = longest.select("lang", "count", *starts).groupingSets(
        [["lang"], *[["lang", *level] for level in levels]], "lang", *[c for level in levels for c in level]).agg(
        F.sum("count").alias("count"))
    sums = sums.select("lang", F.coalesce(*[level[0] for level in levels], F.lit(_END)).alias("window"),
                       F.coalesce(*[level[1] for level in levels]).alias("spelled"), "count", F.coalesce(*[
                           F.when(F.col(f"window{size}").isNotNull(), F.lit(size)) for size in range(1, length)],
                           F.lit(0)).alias("size"))
    # A window that the end of the piece cut short is no phrase of its full length.  The condition
    # holds the count, so it is applied behind the exchange and both parts share that.
    full = longest.select("lang", "window", "spelled", F.when(
        _word(window, length - 1, length) != _END, F.col("count")).alias("count"), F.lit(length).alias("size"))
    return full.where(F.col("count").isNotNull()).unionByName(sums.where(_size(window, length) == F.col("size")))


def _size(window: Column, length: int) -> Column:
    return sum(((_word(window, at, length) != _END).cast("int") for at in range(length)), F.lit(0))


def _as_text(counts: DataFrame, numbers: DataFrame, length: int) -> DataFrame:
    """The counts with each window as a ``phrase`` of words."""
    words, seen = [], F.lit(0)
    for at in range(length):
        number = _word(F.col("window"), at, length)
        names = numbers.select(F.col("number").alias(f"number{at}"), F.col("word").cast("string").alias(f"word{at}"))
        counts = counts.join(F.broadcast(names), number == F.col(f"number{at}"), "left")
        words.append(F.when(number == _SPELLED, F.get(F.split("spelled", " "), seen)).otherwise(F.col(f"word{at}")))
        seen = seen + (number == _SPELLED).cast("int")
    return counts.select("lang", F.concat_ws(" ", *words).alias("phrase"), "size", "count")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Every phrase with the cut that has the lowest score."""
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ").alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")).where("size > 0")
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")).where("size > 0")
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])

    def exact(name: str) -> str:
        return f"cast({name} AS decimal(15))"
    score = F.expr(f"(1000000 * ({exact('a')} * {exact('a')})) div ({exact('l')} * {exact('r')})")
    return cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("best")).select(
        "lang", "phrase", "a", "best.*")


def _parts(max_words: int) -> Column:
    """All phrases of at least two words inside ``phrase``, without itself."""
    words = F.split("phrase", " ")

    def of_length(length: int) -> Column:
        last = F.greatest(F.size(words) - length + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda start: F.array_join(F.slice(words, start, length), " "))
    # A phrase no longer than the part would name itself, so each takes the shorter parts only.
    return F.flatten(F.array(F.array().cast("array<string>"), *[
        F.when(F.size(words) > length, of_length(length)).otherwise(F.array()) for length in range(2, max_words)]))
