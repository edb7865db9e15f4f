"""Scan the readings table with its declared schema and English column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.functions.time import instant, to_utc_datetime, utc_date
from airlens.schema import ENGLISH_TO_SOURCE, READINGS_SCHEMA, SOURCE_TO_ENGLISH

# Stored types accepted for each declared type: the declared one or a lossless widening.
_ACCEPTED = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.DoubleType(), T.FloatType(), T.IntegerType(), T.LongType()),
    T.StringType(): (T.StringType(),),
    T.TimestampType(): (T.TimestampType(), T.TimestampNTZType()),
}


class ReadingsSchemaError(ValueError):
    """The source lacks a declared column or stores one in a type that cannot be read as declared."""


def check_source_schema(schema: T.StructType) -> None:
    """Raise if a declared column is missing or stored in a type that cannot be read as declared."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for target in READINGS_SCHEMA.fields:
        source_name = ENGLISH_TO_SOURCE[target.name]
        if source_name not in fields:
            problems.append(f"missing column {source_name!r}")
            continue
        stored = fields[source_name]
        if stored not in _ACCEPTED[target.dataType]:
            problems.append(
                f"column {source_name!r} is {stored.simpleString()}, "
                f"declared {target.dataType.simpleString()}"
            )
    if problems:
        raise ReadingsSchemaError("readings source does not match the declared schema: " + "; ".join(problems))


def _nan_to_null(c):
    return F.nanvl(c, F.lit(None).cast("double"))


def project_readings(raw: DataFrame) -> DataFrame:
    """Rename source columns to English, cast to the declared types and null NaN coordinates."""
    check_source_schema(raw.schema)
    cols = []
    for target in READINGS_SCHEMA.fields:
        c = F.col(ENGLISH_TO_SOURCE[target.name])
        if isinstance(raw.schema[ENGLISH_TO_SOURCE[target.name]].dataType, T.TimestampNTZType):
            # Wall-clock values without a zone are taken as UTC.
            c = F.from_utc_timestamp(c.cast("timestamp"), F.current_timezone())
        elif raw.schema[ENGLISH_TO_SOURCE[target.name]].dataType != target.dataType:
            c = c.cast(target.dataType)
        if target.name in ("lat", "lon"):
            c = _nan_to_null(c)
        cols.append(c.alias(target.name))
    return raw.select(*cols)


PARTITION_COLUMN = "day"


def read_readings(
    spark: SparkSession, path: str, format: str = "parquet", since=None, **options
) -> DataFrame:
    """Scan the readings table at ``path``; one row per stored row, nine English columns.

    Only the nine declared columns are projected, so the scan reads nothing else,
    and filters applied later on ``ts`` or ``aqi`` are pushed into the Parquet reader.
    With ``since``, only rows after that instant are read; on a table partitioned
    by UTC ``day`` (as ``write_readings_table`` writes it) whole days before it are
    pruned from the listing as well.
    """
    raw = spark.read.format(format).options(**options).load(path)
    if since is not None:
        raw = raw.where(F.col("fecha") > instant(since))
        if PARTITION_COLUMN in raw.columns:
            raw = raw.where(F.col(PARTITION_COLUMN) >= F.lit(to_utc_datetime(since).date()))
    return project_readings(raw)


def write_readings_table(readings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write readings under their source names, partitioned by the UTC date of the time.

    An existing table at ``path`` is an error unless ``mode`` says otherwise.
    """
    (
        to_source_names(readings)
        .withColumn(PARTITION_COLUMN, utc_date(F.col("fecha")))
        # Let adaptive execution size the write tasks per day: few files, none huge.
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode(mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def to_source_names(readings: DataFrame) -> DataFrame:
    """The nine columns under their source names, for writing back as the readings table."""
    return readings.select(*[F.col(c).alias(ENGLISH_TO_SOURCE[c]) for c in SOURCE_TO_ENGLISH.values()])
