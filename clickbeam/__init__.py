"""clickbeam: web and product analytics as composable Spark DataFrame jobs.

Raw collector request logs become an enriched, month-partitioned event
table; reports (trends, funnels, retention, paths, sessions, overview
tiles, insights, rollups, live views and campaign audiences) are lazy
DataFrame functions over that table, so Catalyst plans and distributes
every one of them.
"""

__version__ = "0.1.0"
