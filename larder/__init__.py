"""larder: a Spark-native loader for a retail analytics warehouse.

It snapshots the tables of a shop database and the pages of an out-of-stock
HTTP feed into a raw bronze layer, refines them into typed silver Parquet,
and publishes schema-checked dimension and fact tables.  Every step is a
DataFrame plan; the loads are re-runnable and report the rows they move.
"""

__version__ = "0.1.0"
