"""tessera: DataFrame jobs for a city permit warehouse, stock direction backtests,
fraud models and film statistics, written on the public PySpark API.

Every job is a plain function from DataFrames (or a tables folder) to a
DataFrame, so Catalyst plans the whole job and the work spreads over the
cluster's executors.
"""

__version__ = "0.1.0"
