"""Data-quality audits: re-sent readings and names stored in several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTENT_COLUMNS = ["ts", "city", "state", "lat", "lon", "pollutant", "aqi", "category"]
NAME_COLUMNS = ["city", "state", "pollutant", "category"]


def resent_readings(df: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but the id (null equals null).

    Rows are grouped by 128 bits of hash of their content, so that names and coordinates
    stay out of the shuffle. Hashes skip nulls, hence the flags that say where those are.
    """
    # Adding 0 gives both zeros of a coordinate the same bits.
    content = [F.col(c) + 0.0 if c in ("lat", "lon") else F.col(c) for c in CONTENT_COLUMNS]
    content += [F.col(c).isNull() for c in CONTENT_COLUMNS]
    return (
        df.groupBy(*[F.xxhash64(F.lit(seed), *content).alias(f"hash{seed}") for seed in (1, 2)])
        .agg(F.count(F.lit(1)).alias("n_copies"), F.collect_list("reading_id").alias("ids"))
        .where(F.col("n_copies") >= 2)
        .select(
            F.array_min("ids").alias("first_id"),
            "n_copies",
            F.slice(F.sort_array("ids"), 2, F.col("n_copies").cast("int") - 1).alias("other_ids"),
        )
    )


def _name_key(values: pd.Series) -> pd.Series:
    """NFC form, Unicode default lower case, surrounding white space removed."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower().strip())


name_key = F.pandas_udf(_name_key, T.StringType())


def name_variants(df: DataFrame) -> DataFrame:
    """Names that differ only by case, surrounding spaces or Unicode form.

    Every column is first reduced to its distinct stored texts with their row
    counts, so the Python key function runs once per distinct text, never per row.
    """
    texts = (
        df.select(*NAME_COLUMNS)
        .unpivot([], NAME_COLUMNS, "column", "text")
        .where(F.col("text").isNotNull())
        .groupBy("column", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        texts.withColumn("key", name_key(F.col("text")))
        .groupBy("column", "key")
        .agg(F.sort_array(F.collect_list("text")).alias("variants"), F.sum("n").alias("n_readings"))
        .where(F.size("variants") >= 2)
    )
