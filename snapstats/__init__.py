"""snapstats: fleet analytics over periodic snapshots of cumulative database counters.

Raw exports (snapshots, wait events, system statistics, statement cursors, statement
text and execution plans) are read as Spark DataFrames and turned into per-interval
deltas, active-session load, statement workload rankings, drill-downs and fleet
inventory reports.  Every operator is a plain function from DataFrames to a
DataFrame, so Catalyst plans each report as one job over the whole fleet.
"""

__version__ = "0.1.0"
