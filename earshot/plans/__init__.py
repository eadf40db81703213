"""Ready-made reports and batch jobs over a folder of tables.

Every report takes ``(spark, tables_dir)`` and returns a lazy DataFrame read
from ``<tables_dir>/<table>.parquet``; the library functions they call take
DataFrames and work on any source.
"""
