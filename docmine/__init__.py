"""docmine: turn scanned business documents into tables and analyse them with Spark.

The package is a set of DataFrame -> DataFrame operators (``docmine.operators``),
Column helpers (``docmine.functions``), readers and writers (``docmine.sources``,
``docmine.sinks``), end-to-end jobs over a folder of tables (``docmine.plans``)
and incremental jobs on Structured Streaming (``docmine.streaming``).
"""

__version__ = "0.1.0"
