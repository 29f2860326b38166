"""dockflow: Spark jobs for bike-share availability feeds.

The library reads landed or archived snapshots of two paged JSON feeds (live
availability per station and the station catalogue), validates and
deduplicates them, enriches every availability snapshot with station details
and publishes the result to Parquet, CSV and an append-only history. On top of
the cleaned tables it offers the usual reporting jobs of such a service:
per-poll totals, district and hourly profiles, episodes, freshness and
quality reports, station dimension history and streaming variants.

Everything is lazy DataFrame code: transforms take and return DataFrames, and
the ``(spark, data_dir)`` job functions in :mod:`dockflow.plans` and
:mod:`dockflow.streaming` read the input tables from a folder.
"""

__version__ = "0.1.0"
