"""ledgerlens: banking transaction analytics on Apache Spark.

The library turns a transaction ledger and a JSON transaction topic into
validated fact rows, nine daily reports and a fraud monitor with
rate-limited alerts, in batch and in Structured Streaming form.

Layout:

* ``sources``   - table scans, the JSON message codec, topic and report sinks
* ``functions`` - column expressions (signed amounts, tiers, alert text)
* ``operators`` - DataFrame -> DataFrame building blocks (joins, sequences,
  reports, fraud rules)
* ``plans``     - runnable jobs that read tables from a folder and return a
  DataFrame
* ``streaming`` - the streaming ingest and fraud monitor
"""

__version__ = "0.1.0"
