"""wanderlens: check-in and geotagged-post analytics as Spark DataFrame jobs.

The package is a set of functions from DataFrames to DataFrames:

* ``functions`` - column expressions (great-circle distance, local time,
  weekday names, tokens).
* ``sources`` - readers of the typed tables and the raw tab-separated
  exports, and the text sinks.
* ``operators`` - the reusable jobs: nearest-city assignment, session
  paths, distinct counts, lexicon scoring, de-duplication, merges.
* ``plans`` - one function per report, taking ``(spark, folder)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
