"""featureline: Spark-native feature tables from raw measurement series.

The library turns two delivered measurement series (a ten-measure "wide" series and a
five-measure "narrow" one, keyed by site and instant) into scaled, rule-derived feature
tables, and carries the supporting data work: typed CSV and Parquet input and output,
validation and de-duplication, time-ordered and chunked writes, profiling, saved scaling
models, streaming ingestion and a keyed staff table loaded in batches.

Every function takes and returns Spark DataFrames or Columns and works with whatever
SparkSession the caller provides.
"""

__version__ = "0.1.0"
