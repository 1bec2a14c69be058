"""fintally: personal-finance and sales analytics as Spark DataFrame jobs.

The package cleans bank statement lines, builds gap-free balance histories and
financial-year calendars, summarises broker trade books, tax workbooks and bond
holdings, builds the sales summary tables of a model shop, and reports on
charge-point usage. Every job is a composition of DataFrame operations, so the
same code runs on a laptop and on a large cluster.

Layout:

* ``functions`` - column expressions (cleaning, parsing, labels).
* ``operators`` - reusable table operators (sequence numbers, forward fill,
  grid slicing, quality gates, pair deduplication).
* ``sources`` / ``sinks`` - readers and writers at the edges of a job.
* ``plans`` - the domain jobs built from the pieces above.
* ``streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
