"""Structured Streaming jobs that incrementally update stored tables.

Rides can arrive months late and must still be counted, so no job sets a watermark. State bounded by
the calendar is kept in Spark's state store. State that grows with the number of rides is kept in
Parquet tables partitioned by week, and each batch reads only the partitions that it affects.
"""
