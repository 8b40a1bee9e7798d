"""quotestream: market-quote ingestion and analytics on Apache Spark.

Quote snapshots are polled from an HTTP quote API, published as JSON messages on a
message-log topic, landed into Parquet by Structured Streaming, loaded into a history
table and rolled up into bars and reports.  Every step is a DataFrame transformation
that Catalyst plans and Spark distributes; Python runs only inside the poller tasks.

Layout:

* ``functions`` - column expressions (JSON payloads, timestamps, response bodies).
* ``sources``   - table, topic and API readers.
* ``sinks``     - topic, folder and history-table writers.
* ``operators`` - DataFrame -> DataFrame transformations (cleaning, bars, analytics,
  monitoring, history repair).
* ``streaming`` - Structured Streaming jobs (landing, resumable runs, live views).
* ``plans``     - end-to-end jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
