"""wardline: hospital records, triage, operations and radiograph jobs on Spark.

Every job is a function from DataFrames to DataFrames, declared with the
DataFrame API so Catalyst can prune, push down and plan the shuffles.
"""

__version__ = "0.1.0"
