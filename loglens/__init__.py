"""loglens: log and text analytics on Spark DataFrames.

Jobs locate client addresses in address-range tables, count words in batches
and streams, aggregate skewed keys, sort records by reusable multi-key rules,
and move tables between text files, JDBC databases and the session catalog.
Every job takes and returns DataFrames; paths, URLs and credentials are
parameters.
"""

UNKNOWN_LABEL = "未知"  # label for addresses that no range rule covers ("unknown")

__all__ = ["UNKNOWN_LABEL"]
