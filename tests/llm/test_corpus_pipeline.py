"""The stages of the corpus pipeline on rows with null and repeated ids."""

import random

import corpus_pipeline

ITEM = "which of these seven rivers flows north through the old harbour town"


def cleaned(spark, folder, rows):
    """The rows that are left before the last stage, as pairs of id and text."""
    spark.createDataFrame([("i", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(key, text, lang, "s", len(text), "extra") for key, text, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, left string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return sorted((row.doc_id or 0, row.text) for row in docs.collect())


def made_up(seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(40))


def test_null_and_repeated_ids(spark, tmp_path):
    a, b, c, d, e = map(made_up, range(5))
    rows = [(None, a), (None, a), (None, f"{b} {ITEM}"), (None, c), (7, d), (7, d), (7, e), (8, f"{d[:100]}{made_up(9)}")]
    found = cleaned(spark, tmp_path, [(key, text, "en") for key, text in rows])
    assert found == sorted([(0, a), (0, c), (7, d), (7, e), (8, made_up(9))])


def test_documents_without_any_language_are_kept(spark):
    docs = spark.createDataFrame([(1, made_up(1), None), (2, made_up(2), None), (3, "12 34", None)],
                                 "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}
