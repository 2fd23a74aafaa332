"""tidewater: load-and-verify jobs for a Parquet lakehouse, written on Spark.

The library lands source files into a raw zone, lists and profiles what
landed, publishes Parquet data as named tables without losing the previous
version when a write fails, checks each load's schema and row count, and
answers operational questions over trip data, object listings, Parquet
footers and a catalog's commit log.

Everything is expressed with the DataFrame and Spark SQL APIs so that the
optimizer chooses the physical plan; Python runs inside tasks only where a
job genuinely needs it (copying bytes, reading footers).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
