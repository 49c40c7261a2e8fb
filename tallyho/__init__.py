"""tallyho: segmentation, scoreboard and text-stream analytics on Spark.

The package is organised the way a Spark job is read:

* ``sources``   - readers and writers for the raw tables, databases and streams.
* ``functions`` - column expressions (strict number parsing, word splitting,
  JSON record extraction, time formatting) that stay inside the JVM.
* ``operators`` - DataFrame -> DataFrame building blocks (decode, count,
  match, window, rank).
* ``plans``     - the named jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

from tallyho.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
