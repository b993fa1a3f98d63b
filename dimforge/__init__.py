"""dimforge: dimensional modelling, activity compaction and feature analysis as Spark jobs.

The package is organised by role:

* ``sources``   -- reading tables and periods, writing snapshots, versioned upserts.
* ``functions`` -- Column-level building blocks (tiers, clocks, bitmasks, vectors, text).
* ``operators`` -- DataFrame -> DataFrame transforms (cumulative dimensions, SCD2,
  facts, activity lists, property graphs, information theory, decision trees).
* ``plans``     -- the jobs a data team runs against the raw tables, one function
  ``(spark, data_dir) -> DataFrame`` per job.
* ``streaming`` -- Structured Streaming runners for incremental loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
