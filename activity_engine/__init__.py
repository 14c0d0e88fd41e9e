"""Repository-activity analytics on Spark.

The package turns landed repository, commit and contributor records into clean
tables (silver), activity analytics (gold), data-quality checks and landing
audits.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark built-ins, so Catalyst plans the whole job.

Sub-packages:

* ``functions`` -- column expressions (strict timestamp parsing, path parsing,
  contributor keys, activity periods).
* ``sources`` -- declared schemas, record-table readers, JSON page scans and
  the partitioned page writer.
* ``operators`` -- silver, gold, quality, landing and merge operators.
* ``plans`` -- one job per query: ``job(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming ingest and trends.
"""

from activity_engine.session import configure, workspace

__all__ = ["configure", "workspace"]
