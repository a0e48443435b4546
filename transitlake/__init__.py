"""Spark jobs for a real-time public-transport feed.

The collector stores each poll of a SIRI-style feed as one JSON snapshot in an
hour-partitioned raw zone, announces it on a manifest topic and logs every
collection attempt. The jobs here read those tables with Spark, flatten the
nested snapshots into journey records, and compute the hourly ingest, activity
and delay metrics that the dashboards plot, written as metric points from the
executors.

Layout:

* ``functions``  column expressions (path keys, times, journey ids, line protocol)
* ``sources``    readers for the stored tables and the raw zone
* ``operators``  DataFrame -> DataFrame transformations
* ``sinks``      raw-zone landing, partitioned tables, metric points, topic
* ``plans``      whole jobs, one function per job taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
