"""Clean, validate and compare daily epidemiological data on Apache Spark.

A *feed* is raw source data: text that may contain duplicates and invalid records. A *panel* is the
cleaned result: one typed row per location and day. A feed can have any number of rows per location
or day, so it is always aggregated before a shuffle. A panel's rows per location are bounded by the
date range, so per-location windows and arrays are safe downstream.
"""

__version__ = "0.1.0"
