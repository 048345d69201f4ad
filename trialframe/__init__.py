"""trialframe: Spark-native analytics for multichannel brain recordings and longitudinal tables.

Subpackages
-----------
sources    reading tables and files, typed CSV scans, sinks, idempotent upserts
functions  column expressions: text tokens, sample indices, distribution tails and quantiles
operators  DataFrame -> DataFrame building blocks (aggregates, windows, signal, statistics, models)
plans      named jobs that combine operators over a folder of tables
streaming  file-stream scoring and running metrics with Structured Streaming
"""

__version__ = "0.1.0"
