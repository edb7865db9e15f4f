"""Parse raw landing rows of delivered reading files into typed readings.

Every field lands as text. Parsing is built from regular expressions and
``try_*`` casts, so an unreadable value becomes null and never fails a task,
and the whole parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.time import utc_date

# An integer id, optionally signed, with surrounding white space allowed.
ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# YYYY-MM-DD, a space or T, HH:MM, optional :SS with optional fraction, optional Z or +HH:MM/-HH:MM.
TS_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([01][0-9]|2[0-3]):([0-5][0-9])"
    r"(?::([0-5][0-9])(?:\.([0-9]+))?)?(Z|[+-](?:0[0-9]|1[0-8]):[0-5][0-9])?\z"
)
# A signed whole or decimal number with '.' as the mark, surrounding white space allowed.
AQI_PATTERN = r"^\s*([+-]?)([0-9]+)(?:\.[0-9]+)?\s*$"
COORD_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
BLANK_PATTERN = r"^\s*$"

NUMERIC_FIELDS = {"id": "reading_id", "fecha": "ts", "latitud": "lat", "longitud": "lon", "aqi": "aqi"}


def _matches(c: Column, pattern: str) -> Column:
    return F.coalesce(c.rlike(pattern), F.lit(False))


def parse_id(c: Column) -> Column:
    """A reading id from text, or null."""
    return F.when(_matches(c, ID_PATTERN), F.regexp_extract(c, ID_PATTERN, 1).try_cast("bigint"))


def parse_ts(c: Column) -> Column:
    """The instant named by the text; no offset means UTC; impossible dates give null."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, TS_PATTERN, i)

    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    secs = F.concat(F.when(part(6) == "", F.lit("00")).otherwise(part(6)), F.lit("."), frac)
    zone = F.when(part(8).isin("", "Z"), F.lit("UTC")).otherwise(part(8))
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), secs.cast("decimal(8,6)"), zone,
    )
    return F.when(_matches(c, TS_PATTERN), ts)


def parse_aqi(c: Column) -> Column:
    """Signed number truncated toward zero; null outside the int range."""
    whole = F.concat(F.regexp_extract(c, AQI_PATTERN, 1), F.regexp_extract(c, AQI_PATTERN, 2))
    return F.when(_matches(c, AQI_PATTERN), whole.try_cast("int"))


def parse_coord(c: Column) -> Column:
    """A coordinate from text with '.' as the decimal mark, or null."""
    return F.when(_matches(c, COORD_PATTERN), F.regexp_extract(c, COORD_PATTERN, 1).try_cast("double"))


def _text(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def parse_feed(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed reading per landing row; repeats stay; unreadable values are null."""
    cols = [
        parse_id(F.col("id")).alias("reading_id"),
        parse_ts(F.col("fecha")).alias("ts"),
        _text(F.col("ciudad")).alias("city"),
        _text(F.col("estado")).alias("state"),
        parse_coord(F.col("latitud")).alias("lat"),
        parse_coord(F.col("longitud")).alias("lon"),
        _text(F.col("contaminante")).alias("pollutant"),
        parse_aqi(F.col("aqi")).alias("aqi"),
        _text(F.col("categoria")).alias("category"),
        F.col("archivo").alias("source_file"),
        F.col("recibido").alias("received_at"),
    ]
    if keep_raw:
        cols += [F.col("id").alias("raw_id"), F.col("fecha").alias("raw_fecha"), F.col("aqi").alias("raw_aqi")]
    return feed.select(*cols)


def read_feed(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    """Read landing rows as stored, every field as text."""
    return spark.read.format(format).options(**options).load(path)


def write_typed_readings(parsed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed rows as a table partitioned by the UTC date of ts (null ts in its own partition).

    An existing table at ``path`` is an error unless ``mode`` says otherwise.
    """
    # Adaptive execution sizes the write tasks per day: few files, none huge.
    (
        parsed.withColumn("day", utc_date(F.col("ts")))
        .hint("rebalance", "day")
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Landing rows whose id or measurement time cannot be read, with the reason."""
    rid = parse_id(F.col("id"))
    ts = parse_ts(F.col("fecha"))
    reason = (
        F.when(rid.isNull() & ts.isNull(), F.lit("bad_id_ts"))
        .when(rid.isNull(), F.lit("bad_id"))
        .when(ts.isNull(), F.lit("bad_ts"))
    )
    return (
        feed.select(
            F.col("archivo").alias("source_file"),
            F.col("recibido").alias("received_at"),
            F.col("id").alias("raw_id"),
            F.col("fecha").alias("raw_fecha"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def landing_parse_audit(feed: DataFrame) -> DataFrame:
    """Per landing file and numeric or time field: rows, missing values, unreadable values.

    Counts are summed per file in one pass (partial aggregation before the
    shuffle); only the small per-file result is unpivoted into one row per field.
    """
    parsers = {"id": parse_id, "fecha": parse_ts, "latitud": parse_coord, "longitud": parse_coord, "aqi": parse_aqi}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field, parse in parsers.items():
        raw = F.col(field)
        missing = raw.isNull() | _matches(raw, BLANK_PATTERN)
        aggs.append(F.count_if(missing).alias(f"{field}__missing"))
        aggs.append(F.count_if(~missing & parse(raw).isNull()).alias(f"{field}__invalid"))
    per_file = feed.groupBy(F.col("archivo").alias("source_file")).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(field).alias("field"),
                    F.col(f"{field}__missing").alias("n_missing"),
                    F.col(f"{field}__invalid").alias("n_invalid"),
                )
                for field in parsers
            ]
        )
    )
    return per_file.select("source_file", "n_rows", stacked.alias("f")).select(
        "source_file", "f.field", "n_rows", "f.n_missing", "f.n_invalid"
    )
