"""Structured Streaming jobs that incrementally update output tables.

Each job reads new Parquet files from its source table's directory. By default it processes all
available data and returns the output table; with ``every`` it keeps running at that trigger interval.
When restarted with the same ``output``, it resumes without losing or duplicating rows.

No job sets a watermark, because late rows must never be dropped. Counts are kept in Spark's state
store. The price jobs store bars in a table partitioned by day, and each micro-batch reads only the
affected partitions. All jobs append only the result rows that changed.
"""
