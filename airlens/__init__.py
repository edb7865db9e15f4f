"""airlens: air-quality analytics on Spark.

Timestamped, geolocated pollutant readings go in; trailing-window metrics,
AQI bands, state and city rankings, hourly trends, distributions, the
latest conditions per city, feed ingestion and streaming jobs come out.
Every operator is a function from DataFrame to DataFrame built from Spark
built-ins, so Catalyst can push filters into the scan, prune columns and
aggregate partially before each shuffle.
"""

from airlens.schema import READING_COLUMNS, SOURCE_TO_ENGLISH

__all__ = ["READING_COLUMNS", "SOURCE_TO_ENGLISH"]
