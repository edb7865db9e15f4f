"""Declared schemas of the readings, landing feed and request tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Source column names of the readings table mapped to the names used here.
SOURCE_TO_ENGLISH = {
    "id": "reading_id",
    "fecha": "ts",
    "ciudad": "city",
    "estado": "state",
    "latitud": "lat",
    "longitud": "lon",
    "contaminante": "pollutant",
    "aqi": "aqi",
    "categoria": "category",
}

ENGLISH_TO_SOURCE = {v: k for k, v in SOURCE_TO_ENGLISH.items()}

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("aqi", T.IntegerType()),
        T.StructField("category", T.StringType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

SOURCE_READINGS_SCHEMA = T.StructType(
    [T.StructField(ENGLISH_TO_SOURCE[f.name], f.dataType) for f in READINGS_SCHEMA.fields]
)

# Landing rows of delivered reading files: every field arrives as text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("archivo", T.StringType()),
        T.StructField("recibido", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("ciudad", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("latitud", T.StringType()),
        T.StructField("longitud", T.StringType()),
        T.StructField("contaminante", T.StringType()),
        T.StructField("aqi", T.StringType()),
        T.StructField("categoria", T.StringType()),
    ]
)

PARSED_FEED_COLUMNS = READING_COLUMNS + ["source_file", "received_at"]

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("series_pollutant", T.StringType()),
        T.StructField("auto_refresh", T.BooleanType()),
        T.StructField("interval_s", T.IntegerType()),
    ]
)
