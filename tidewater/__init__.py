"""tidewater: sensor and user-event stream analytics as Spark DataFrame jobs.

The library turns raw delimited text lines, log-topic messages and typed event
records into typed tables, alerts, summaries, windowed reports, joins and
per-key running state.  Every operator is a plain function from DataFrames to
DataFrames built on Spark's own expressions, so the same code runs on a laptop
and on a large cluster, and where it makes sense on both tables and
Structured Streaming inputs.

Layout:

* ``functions`` - column expressions: strict field parsing, record rendering,
  word tokenizing, time helpers.
* ``sources`` / ``sinks`` - reading tables, text files and topics; writing
  tables, text folders and topics.
* ``operators`` - the batch operators (ingest, routing, windows, joins,
  ordinal state, word counts, user-code hooks).
* ``streaming`` - the same jobs as restartable Structured Streaming queries.
* ``plans`` - ready-made jobs over the standard tables, one function per job,
  each taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
