"""chronoledger: warehouse tables on Spark.

Captures inserts, updates and deletes of an order table as a change log, merges the
log into versioned (type-2) order history in batch or with Structured Streaming,
builds a customer phone-contact mart with master-key resolution, duplicate detection
and main-phone ranking, and generates a calendar dimension.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
DataFrame API, so Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
