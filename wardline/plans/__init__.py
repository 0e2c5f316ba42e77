"""Jobs over the project's tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``.
"""
