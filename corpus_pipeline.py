"""The corpus pipeline: from raw documents to clean, deduplicated and tokenised ones.

Each stage takes ``(spark, docs, sf_dir)`` with the documents that the stage before it kept
and returns a DataFrame, which is written as Parquet and read again for the next stage.
The first stage numbers the rows in the order of their ids, and the others tell rows apart
by that stored number: ids may be null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm import byte_bpe
from quotestream.llm.decontamination import find_contamination
from quotestream.llm.language_id import fit_languages, identify_languages
from quotestream.llm.near_duplicates import near_duplicates
from quotestream.llm.repeated_text import remove_repeats
from quotestream.session import new_run_dir
from quotestream.sources.tables import read_table


#: The column with the number of a row.  A column of the documents that is called so is replaced.
ROW = "row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """Number the rows in the order of their ids, null ids last."""
    # The first number only spreads rows with the same id over several tasks.
    placed = docs.withColumn(ROW, F.monotonically_increasing_id())
    return placed.orderBy(F.asc_nulls_last("doc_id"), ROW).withColumn(ROW, F.monotonically_increasing_id())


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found, and drop documents without letters or too far
    from every known language."""
    docs = _numbered(docs)
    columns = docs.columns
    found = identify_languages(docs, fit_languages(docs)).where("NOT rejected")
    return found.withColumn("lang", F.col("lang_pred")).select(columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row, by id, of every group of near copies."""
    kept = near_duplicates(docs, id_col=ROW).where("kept").select(F.col("doc_id").alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier row has, and drop documents of which
    nothing is left."""
    rest = f"{ROW}_rest"
    cut = remove_repeats(docs, id_col=ROW, whole_characters=True).where("n_removed > 0").select(
        F.col("doc_id").alias(ROW), F.col("kept").cast("string").alias(rest))
    joined = docs.join(cut, ROW, "left").where(F.col(rest).isNull() | (F.col(rest) != ""))
    joined = joined.withColumns({
        "text": F.coalesce(rest, "text"),
        "n_chars": F.when(F.col(rest).isNull(), F.col("n_chars")).otherwise(F.char_length(rest).cast("long"))})
    return joined.select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), id_col=ROW).where("n_hit > 0")
    return docs.join(found.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is read from shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
