"""tidewater: Spark-native jobs for loading, checking and investigating large tables and streams.

The library is a set of plain functions over DataFrames and Columns:

* ``tidewater.sources``   -- file, archive and topic readers and writers
* ``tidewater.functions`` -- Column-level helpers (tokenising, edit-line parsing, JSON, rendering)
* ``tidewater.operators`` -- DataFrame operators (integrity masks, paging, keyed tables,
  hierarchies, traceback, rules, vectors, clustering)
* ``tidewater.streaming`` -- Structured Streaming jobs (running state, windows, delivery)
* ``tidewater.plans``     -- named jobs over a folder of Parquet tables, each ``(spark, base_dir)``
"""

__version__ = "0.1.0"
