"""keyflow: keyed event analytics on Spark, for tables and streams.

The library covers four families of jobs over keyed event data:

* fraud detection on card transactions (a small amount directly followed,
  within a timeout, by a large one on the same account),
* word counting over streams of text lines (totals, running counts,
  windowed counts and bounded-memory sketches),
* tumbling-window joins of two student streams, delivered to files,
  tables or JDBC databases,
* per-key tumbling-window aggregates with early (per-tick) results.

Every operator is a function from DataFrames to DataFrames built on Spark SQL
expressions, windows, joins and Structured Streaming. ``keyflow.plans`` holds
the ready-made jobs that read a folder of tables and return a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
