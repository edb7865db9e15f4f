"""Turning stored readings into an analysis-ready table.

Names arrive in many spellings and readings arrive more than once, which splits
cities, states and pollutants in every panel. Cleaning takes three steps, each a
function of its own, since the first two results are each read twice:

    kept = without_resent(readings)
    cleaned = with_one_spelling(without_missing_codes(kept), spellings(kept))
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.operators.quality import CONTENT_COLUMNS, NAME_COLUMNS
from airlens.schema import READING_COLUMNS

#: The value that stands for a missing AQI.
MISSING_AQI = -999


def without_resent(readings: DataFrame) -> DataFrame:
    """One row of each group of rows that are equal in all but their id: the one with the least id.

    Nulls equal nulls. The only state is the least id, so the rows are combined before the shuffle.
    """
    return readings.groupBy(*CONTENT_COLUMNS).agg(F.min("reading_id").alias("reading_id")).select(*READING_COLUMNS)


@F.pandas_udf(T.StringType())
def _tidy(texts: pd.Series) -> pd.Series:
    """Unicode NFC form without white space at either end; empty texts become null."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text).strip() or None, na_action="ignore")


@F.pandas_udf(T.StringType())
def _lower(texts: pd.Series) -> pd.Series:
    """Unicode default lower case."""
    return texts.map(str.lower, na_action="ignore")


def spellings(readings: DataFrame) -> DataFrame:
    """The texts that need another spelling, as (column, stored, spelling).

    Texts that differ only by case, once tidied, take the spelling that most rows carry; a
    tie goes to the least in binary order. Texts of white space only get a null spelling.
    The Python functions run once for each distinct text.
    """
    texts = (
        readings.select(*NAME_COLUMNS)
        .unpivot([], NAME_COLUMNS, "column", "stored")
        .where(F.col("stored").isNotNull())
        .groupBy("column", "stored")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("tidy", _tidy("stored"))
        .withColumn("key", _lower("tidy"))
    )
    votes = F.sum("n").over(Window.partitionBy("column", "key", "tidy"))
    most = Window.partitionBy("column", "key").orderBy(F.desc("votes"), "tidy")
    return (
        texts.withColumn("votes", votes)
        .select("column", "stored", F.first("tidy").over(most).alias("spelling"))
        .where(~F.col("stored").eqNullSafe(F.col("spelling")))
    )


def with_one_spelling(readings: DataFrame, new_spellings: DataFrame) -> DataFrame:
    """The readings with the texts that ``spellings`` lists replaced.

    Only changed texts are in that table, so it stays small and Spark broadcasts it if
    its size allows; otherwise adaptive execution splits the rows of very common names.
    """
    for column in NAME_COLUMNS:
        changes = new_spellings.where(F.col("column") == column).select("stored", "spelling")
        readings = readings.join(changes, F.col(column) == F.col("stored"), "left").withColumn(
            column, F.when(F.col("stored").isNull(), F.col(column)).otherwise(F.col("spelling"))
        ).drop("stored", "spelling")
    return readings


def without_missing_codes(readings: DataFrame) -> DataFrame:
    """The AQI code for a missing value becomes null, and so do coordinates that are both exactly 0."""
    nowhere = F.coalesce((F.col("lat") == 0) & (F.col("lon") == 0), F.lit(False))
    return readings.withColumns(
        {"aqi": F.nullif("aqi", F.lit(MISSING_AQI))} | {c: F.when(~nowhere, F.col(c)) for c in ("lat", "lon")}
    )
