"""sluice: text counting and incremental snapshot ingestion on Apache Spark.

Two families of jobs share one package:

* text: tokenize lines on white space (exactly the characters Python's
  ``str.split()`` splits on) and count words, in batch or as a stream;
* shipments: keep a current-state table (one row per ``shipment_id``) up to
  date from Parquet batch folders, with a batch log, an audit trail and a
  change summary so that failed runs can be retried safely.

Everything is expressed with DataFrame operations so that Catalyst and
adaptive execution plan the work; Python runs inside tasks only where the
built-in functions cannot express the semantics (Unicode case folding and a
per-partition heavy-hitter summary).
"""

__version__ = "0.1.0"
