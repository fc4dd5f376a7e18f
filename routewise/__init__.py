"""routewise: Spark jobs for an archive of road travel-time measurements.

The archive holds measurements ("observations") that a polling service took
along fixed routes, copied across many overlapping source databases, plus
route metadata, link geometry and calendars.  The package consolidates and
deduplicates the measurements, audits their coverage, publishes the
travel-time and segment layers, finds route variants and computes speed
profiles -- every step a DataFrame plan that Spark partitions and shuffles.

Layout:

* ``sources``   -- declared schemas, table loading, CSV and layer sinks, the
  archive listing.
* ``functions`` -- Column-level helpers (route decoding, coordinate parsing,
  time conversion, WKT parsing, projection to the Israeli grid).
* ``operators`` -- reusable DataFrame operators (distinct measurements,
  null-safe joins, ranking, one-dimensional density clustering, line
  difference, time bins).
* ``plans``     -- the user-facing jobs, each a function of DataFrames plus a
  ``*_job(spark, data_dir)`` wrapper that loads the tables it reads.
* ``streaming`` -- Structured Streaming versions of the distinct store and
  the daily coverage table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
