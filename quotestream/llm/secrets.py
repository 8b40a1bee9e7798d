"""Secret scans over every stored version of a text, without reading a content twice.

A text is addressed by the digest of its content.  A ledger in shared storage holds one row for
each pair of a content and a rule version that was scanned, with the places found.  A run looks
up which pairs are missing, scans one copy of each content for just those rules, adds them to the
ledger and joins the findings back to all rows that hold the content.  New versions of a rule
get a new number, which makes all contents due for that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.staging import Staging


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, from left to right and without overlaps; those whose ``group`` has
    fewer than ``least`` characters are dropped.  ``version`` must change with the rest."""
    name: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1


#: Values assigned to a telling name, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", 16),
)

_LEDGER = "blob binary, rule string, version int, spans array<struct<start:int,end:int>>"
_PAIR = ["blob", "rule", "version"]


def scan_secrets(texts: DataFrame, ledger: str, rules=RULES, text_col: str = "text") -> DataFrame:
    """Find secrets in all rows of ``texts``, scanning only what ``ledger`` lacks.

    ``ledger`` is a folder in shared storage; it is made by the first run and grows with every
    later one.  Returns the rows without their text, with ``findings``: rule, start and end
    (exclusive) in characters, ordered by start and then as the rules are listed.  A null text
    is an empty one.  Copies are scanned once and all have the findings.  A column that is
    already called ``findings`` is replaced.  When a run is repeated after a failure, or two
    run at once, pairs may be in the ledger twice; they count once.
    """
    spark = texts.sparkSession
    staging = Staging(spark, "secrets")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    current = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])

    pairs = texts.select(blob.alias("blob")).distinct().select("blob", F.inline(current))
    due = staging.keep(pairs.join(_read(spark, ledger), _PAIR, "left_anti").groupBy("blob").agg(
        F.collect_list("rule").alias("due")))
    # One copy of each content; where little is due, Spark filters the texts before moving them.
    contents = texts.select(blob.alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    unseen = contents.join(due.select("blob"), "blob", "left_semi").join(due, "blob")
    unseen.mapInArrow(lambda batches: _scan(batches, rules), _LEDGER).write.mode("append").parquet(ledger)

    found = _read(spark, ledger).where(F.size("spans") > 0).dropDuplicates(_PAIR).select(
        "blob", "spans", F.array_position(current, F.struct("rule", "version")).alias("place"), "rule")
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("place").alias("place"),
                                                    F.col("rule").alias("rule"), s["end"].alias("end")))
    # Written, so that Spark knows how few contents have findings, and can split a content with many copies.
    found = staging.keep(found.where("place > 0").groupBy("blob").agg(
        F.array_sort(F.flatten(F.collect_list(spans))).alias("spans")))
    findings = F.transform(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)),
                           lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    kept = F.struct(*[F.col(f"`{c}`") for c in texts.columns if c not in (text_col, "findings")])
    return staging.finish(texts.select(kept.alias("row"), blob.alias("blob")).join(found, "blob", "left").select(
        "row.*", findings.alias("findings")))


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    """The pairs scanned so far: none before the first run."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def _scan(batches: Iterator[pa.RecordBatch], rules) -> Iterator[pa.RecordBatch]:
    patterns = [(rule, re.compile(rule.pattern)) for rule in rules]
    schema = pa.schema([("blob", pa.binary()), ("rule", pa.string()), ("version", pa.int32()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    for batch in batches:
        rows = []
        for blob, text, due in zip(batch["blob"], batch["text"], batch["due"].to_pylist(), strict=True):
            content = text.as_py()
            for rule, pattern in patterns:
                if rule.name in due:
                    spans = [{"start": m.start(), "end": m.end()} for m in pattern.finditer(content)
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
                    rows.append({"blob": blob.as_py(), "rule": rule.name, "version": rule.version, "spans": spans})
        yield pa.RecordBatch.from_pylist(rows, schema)
