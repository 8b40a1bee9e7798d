"""The ingest chain as one re-runnable Spark application: produce, land, load.

1. produce - turn raw poll results into messages and publish them to the topic, keyed by
   symbol and in the order of the polls, so that the offsets of a symbol follow its polls;
2. land    - stream the topic into a quotes folder with full-precision prices and
   an error folder, under one checkpoint;
3. load    - clean the landed quotes (usable rows, one per symbol and poll time)
   and append the ones the history table lacks.

The polls are stored ones (:func:`run_ingest`) or made on the way (:func:`run_live_ingest`).
A failed stage raises and stops the later ones.  Row counts per stage are
collected with ``observe`` during the stage's own write, without extra scans.
Running the chain again on the same folders leaves the same history rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.payloads import QUOTE_FIELDS
from quotestream.functions.times import parse_quote_ts
from quotestream.operators import history
from quotestream.operators.cleaning import first_per_key, usable_price
from quotestream.operators.responses import poll_targets
from quotestream.session import materialize, new_run_dir
from quotestream.plans.history import append_history, read_history, seed_history_table
from quotestream.plans.polling import quote_api
from quotestream.plans.responses import publish_keyed
from quotestream.sources.landed import read_landed
from quotestream.sources.tables import read_table
from quotestream.streaming.landing import land_quotes_and_errors
from quotestream.streaming.rounds import Ask, poll_rounds


@dataclass
class IngestFolders:
    """Where one deployment of the chain keeps its state."""
    topic: str
    quotes: str
    errors: str
    checkpoint: str
    history: str
    polls: str

    @classmethod
    def under(cls, root: str) -> "IngestFolders":
        return cls(f"{root}/topic", f"{root}/landed", f"{root}/errors", f"{root}/checkpoint", f"{root}/history",
                   f"{root}/polls")


@dataclass
class StageCounts:
    counts: dict = field(default_factory=dict)

    def add(self, stage: str, counts: dict) -> None:
        """Add the counts of a stage, or of one more part of it."""
        earlier = self.counts.get(stage, {})
        self.counts[stage] = {name: earlier.get(name, 0) + n for name, n in counts.items()}

    def __str__(self) -> str:
        return ", ".join(f"{k}: {v}" for k, v in self.counts.items())


def produce(polls: DataFrame, topic: str, counts: StageCounts, order=("response_id",)) -> None:
    obs = Observation()
    publish_keyed(polls, topic, order, counts=obs)
    counts.add("produce", obs.get)


def land(spark: SparkSession, folders: IngestFolders, counts: StageCounts) -> None:
    counts.add("land", land_quotes_and_errors(spark, folders.topic, folders.quotes, folders.errors, folders.checkpoint))


def load(spark: SparkSession, folders: IngestFolders, counts: StageCounts) -> None:
    landed = read_landed(spark, folders.quotes).withColumn("ts", parse_quote_ts("timestamp"))
    usable = landed.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & usable_price("price"))
    kept = materialize(first_per_key(usable, ["symbol", "ts"], ["topic", "partition", "offset"],
                                     ["price", "high", "low", "open"]).withColumnRenamed("ts", "timestamp"), "ingest-load")
    existing = spark.read.schema(history.HISTORY_SCHEMA).parquet(folders.history)
    obs = Observation()
    append_history(history.new_rows(kept, existing).observe(obs, F.count(F.lit(1)).alias("appended")), folders.history)
    counts.add("load", obs.get)


def run_ingest(spark: SparkSession, polls: DataFrame, folders: IngestFolders) -> StageCounts:
    """Run produce, land and load in order; returns the row counts per stage."""
    counts = StageCounts()
    produce(polls, folders.topic, counts)
    land(spark, folders, counts)
    load(spark, folders, counts)
    return counts


def run_live_ingest(spark: SparkSession, targets: DataFrame, ask: Ask, folders: IngestFolders, rounds: int = 10,
                    interval_s: float = 5.0) -> StageCounts:
    """Poll ``targets`` in rounds, publishing each round before the next, then land and load.

    A run that was stopped goes on with the next round (see :func:`poll_rounds`)."""
    counts = StageCounts()
    # A round holds one poll of each symbol, so only the rounds need an order.
    poll_rounds(targets, ask, folders.polls, rounds, interval_s,
                publish=lambda polls: produce(polls, folders.topic, counts, order=()))
    land(spark, folders, counts)
    load(spark, folders, counts)
    return counts


def landed_messages(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """Every landed message: the quote fields, or the symbol and the error text."""
    quotes = read_landed(spark, folders.quotes).select(*QUOTE_FIELDS)
    errors = read_landed(spark, folders.errors).select("symbol", "error")
    return quotes.unionByName(errors, allowMissingColumns=True)


def live_quote_ingest(spark: SparkSession, data_dir: str, ask: Ask | None = None, rounds: int = 10,
                      interval_s: float = 5.0) -> DataFrame:
    """Poll the watch list live into a new history table; returns the landed messages.

    ``ask`` replaces the quote API over HTTP."""
    folders = IngestFolders.under(new_run_dir(spark, "live-ingest"))
    seed_history_table(spark, spark.createDataFrame([], history.HISTORY_SCHEMA), folders.history)
    targets = materialize(poll_targets(read_table(spark, data_dir, "tickers")), "poll-targets")
    counts = run_live_ingest(spark, targets, ask or quote_api(spark), folders, rounds, interval_s)
    print(f"live ingest stage counts: {counts}")
    return landed_messages(spark, folders)


def run_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw polls through topic and landing into the history table; returns the table."""
    folders = IngestFolders.under(new_run_dir(spark, "ingest"))
    seed_history_table(spark, read_table(spark, data_dir, "quote_history"), folders.history)
    counts = run_ingest(spark, read_table(spark, data_dir, "api_responses"), folders)
    print(f"ingest stage counts: {counts}")
    return read_history(spark, folders.history)
