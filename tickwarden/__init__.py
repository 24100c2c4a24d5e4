"""tickwarden: ingest, validate and serve market prices with Spark.

The package is organised by role:

* ``functions`` - column expressions (text cleaning, number and time parsing,
  JSON field extraction, trading-day arithmetic).
* ``sources`` - scans of the landing tables (price events, daily-bar files,
  provider quote responses).
* ``operators`` - DataFrame -> DataFrame building blocks: normalisation,
  quality rules and gates, routing, serving tables, daily bars, monitoring.
* ``plans`` - end-to-end batch jobs that read tables, write zones and return
  their results.
* ``streaming`` - Structured Streaming versions of the ingest jobs.

Every operator is a pure function of DataFrames; paths and clocks are always
parameters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
