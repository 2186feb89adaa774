"""tablewright: messy files to checked tables and answers, as Spark jobs.

The package is organised by what a piece of code works on:

* ``functions`` -- Column expressions (cleaning, parsing, rounding, text folding).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
  (latest-row selection, rankings, profiling, as-of lookups, corpus search).
* ``sources``   -- readers and writers (Parquet tables, keyed CSV folders,
  typed catalog tables, file encoding audit).
* ``plans``     -- the analyses themselves, each a function of
  ``(spark, data_dir)`` bound to the named input tables, with the SQL that
  states its result where SQL can.
* ``streaming`` -- Structured Streaming versions of the jobs that must keep a
  result current while input keeps arriving.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
