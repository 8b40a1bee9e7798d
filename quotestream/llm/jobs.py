"""Jobs that apply the text operators to the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm import byte_bpe, decontamination, language_id, toxicity
from quotestream.llm.collocations import find_collocations
from quotestream.llm.near_duplicates import near_duplicates
from quotestream.llm.repeated_text import remove_repeats
from quotestream.llm.secrets import RULES, scan_secrets
from quotestream.llm.warc import read_warc, write_warc
from quotestream.session import new_run_dir
from quotestream.sources.tables import read_table


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multi-language byte-level vocabulary and decode the
    ids again: number of ids, digest of the ids and digest of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _crc_bucket(4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(labels, documents))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a language."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _crc_bucket(5) == 0
    model = language_id.fit_languages(documents.where(~held_out))
    return language_id.identify_languages(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and describe every record.

    A revisit has no payload of its own; its size is that of the response it refers to.
    """
    path = new_run_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)
    records = read_warc(spark, path).withColumn("own_bytes", F.length("payload").cast("long"))
    sizes = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("own_bytes").alias("referred_bytes"))
    return records.drop("payload").join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "referred_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to", "complete")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best, for each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, by a ledger that starts empty: their number for each rule and
    their places as ``rule:start:end``."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                         f"{new_run_dir(spark, 'secret-ledger')}/scanned")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
    rules = F.col("findings")["rule"]
    counts = [(F.size(rules) - F.size(F.array_remove(rules, rule.name))).cast("long").alias(f"n_{rule.name}")
              for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def _crc_bucket(count: int) -> Column:
    """A fixed part of the documents, by the checksum of the id's decimal text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count
