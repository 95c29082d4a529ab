"""tallyline: Spark-native retail reporting and vehicle change-stream processing.

Two workloads share one library:

* retail batch: typed loads of daily snapshot tables, landing-area readiness checks,
  the weekly sales and stock report, audits and analytics over sales and stock;
* transit stream: parsing of a change-data-capture log of vehicle positions, keyed
  upserts into a route-partitioned table, ingestion of polled API responses, and
  fleet analytics over the position history.

Every operator is a function from DataFrames to DataFrames built on the DataFrame
API, so the same code runs in batch and inside Structured Streaming micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
