"""Train a model that predicts a city's hourly mean AQI for a pollutant from its past hours.

Readings are reduced to hourly means per (city, pollutant). Features are the
means 1, 2, 3 and 24 hours earlier (taken with range frames on the hour number,
so a missing hour gives a missing feature rather than a shifted one), the UTC
hour of day and the pollutant. The missing-value code and other negative AQI
values are left out of the means. The last part of the time span is held out,
and the model is scored there against a persistence baseline (the previous
hour's mean).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.time import MICROS_PER_HOUR, hour_of_day, hour_start

LAGS = (1, 2, 3, 24)
FEATURE_COLUMNS = [f"lag_{k}" for k in LAGS] + ["hour_of_day"]


def hourly_features(df: DataFrame) -> DataFrame:
    """Hourly mean AQI per (city, pollutant) with lagged means and the hour of day as features."""
    hourly = (
        df.where(
            F.col("ts").isNotNull() & F.col("city").isNotNull() & F.col("pollutant").isNotNull()
            & (F.col("aqi") >= 0)
        )
        .groupBy("city", "pollutant", hour_start(F.col("ts")).alias("hour"))
        .agg(F.avg("aqi").alias("label"))
        .withColumn("hour_no", (F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)).cast("long"))
    )
    # One sort per (city, pollutant) serves every lag: the frames differ, the order does not.
    by_series = Window.partitionBy("city", "pollutant").orderBy("hour_no")
    lags = {f"lag_{k}": F.first("label").over(by_series.rangeBetween(-k, -k)) for k in LAGS}
    return (
        hourly.withColumns(lags)
        .withColumn("hour_of_day", hour_of_day(F.col("hour")).cast("double"))
        .where(F.col("lag_1").isNotNull())
        .fillna(-1.0, subset=[f"lag_{k}" for k in LAGS[1:]])
    )


def build_pipeline(max_iter: int = 25, max_depth: int = 5, seed: int = 7) -> Pipeline:
    """Pollutant encoding, feature assembly and a gradient-boosted regressor."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="pollutant", outputCol="pollutant_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["pollutant_idx"], outputCols=["pollutant_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURE_COLUMNS + ["pollutant_vec"], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed),
        ]
    )


def split_by_time(features: DataFrame, holdout_fraction: float = 0.2):
    """Train on the earlier hours, hold out the latest ``holdout_fraction`` of the span."""
    span = features.agg(F.min("hour_no").alias("lo"), F.max("hour_no").alias("hi")).first()
    if span is None or span.lo is None:
        return features, features.limit(0), None
    cut = span.hi - int((span.hi - span.lo) * holdout_fraction)
    return features.where(F.col("hour_no") < cut), features.where(F.col("hour_no") >= cut), cut


def _scores(predictions: DataFrame, prediction_col: str) -> dict:
    ev = RegressionEvaluator(labelCol="label", predictionCol=prediction_col)
    return {m: float(ev.setMetricName(m).evaluate(predictions)) for m in ("rmse", "mae", "r2")}


def train_aqi_model(
    df: DataFrame, model_path: str | None = None, holdout_fraction: float = 0.2, overwrite: bool = False, **params
):
    """Fit on the early span, score on the held-out late span; save the model if a path is given.

    An existing model at ``model_path`` is an error unless ``overwrite`` is set.

    Returns (model, metrics DataFrame with one row per (model, split)).
    """
    features = hourly_features(df).cache()
    try:
        train, test, _ = split_by_time(features, holdout_fraction)
        model: PipelineModel = build_pipeline(**params).fit(train)
        rows = []
        for split, part in (("train", train), ("holdout", test)):
            scored = model.transform(part).withColumn("persistence", F.col("lag_1")).cache()
            n = scored.count()
            if n:
                for name, col in (("gbt", "prediction"), ("persistence", "persistence")):
                    s = _scores(scored, col)
                    rows.append((name, split, n, s["rmse"], s["mae"], s["r2"]))
            scored.unpersist()
        if model_path:
            writer = model.write()
            (writer.overwrite() if overwrite else writer).save(model_path)
    finally:
        features.unpersist()
    metrics = df.sparkSession.createDataFrame(
        rows, "model string, split string, n_rows long, rmse double, mae double, r2 double"
    )
    return model, metrics


def predict_hourly(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score every (city, pollutant, hour) that has a previous hour: predicted against actual mean AQI."""
    return model.transform(hourly_features(df)).select(
        "city", "pollutant", "hour", F.col("label").alias("avg_aqi"), F.col("prediction").alias("predicted_aqi")
    )
