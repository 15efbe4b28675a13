"""Report and job operators: functions from DataFrames to a DataFrame.

Every operator is lazy and keeps its work inside Spark built-in
expressions, so Catalyst can prune columns, push filters to the scan and
plan partial aggregation before each shuffle.
"""
