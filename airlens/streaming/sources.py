"""Streaming sources over folders of reading and landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.schema import FEED_SCHEMA, SOURCE_READINGS_SCHEMA
from airlens.sources.readings import project_readings


def _file_stream(spark, schema, folder, file_glob, max_files_per_trigger, format):
    reader = spark.readStream.schema(schema).format(format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def readings_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Readings files arriving in ``folder``, renamed and typed as ``read_readings`` does."""
    raw = _file_stream(spark, SOURCE_READINGS_SCHEMA, folder, file_glob, max_files_per_trigger, format)
    return project_readings(raw)


def feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Landing rows arriving in ``folder``, every field as text."""
    return _file_stream(spark, FEED_SCHEMA, folder, file_glob, max_files_per_trigger, format)
