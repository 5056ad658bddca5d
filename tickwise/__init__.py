"""tickwise: time-based analytics on keyed event topics with PySpark.

The library reads raw topic dumps (keys and values as bytes, a record time and
an arrival offset), decodes them into typed records and runs the time logic of a
delayed-release and time-window service on Spark DataFrames:

* first-write-wins state per key and delayed release of records once due,
* tumbling, hopping and data-defined sliding windows with a grace period
  measured against topic-wide stream time,
* unmerged window changelogs and running totals over them,
* bulk load and export of the binary record format and JSON events,
* Structured Streaming jobs that keep the same state across micro-batches
  and restarts.

Every operator is a ``DataFrame -> DataFrame`` function; the modules under
``tickwise.plans`` wire them to the tables of a dataset folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
