"""The AQI model beats both the training mean and the previous hour on held-out later hours."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from airlens import jobs
from airlens.operators import model


def test_lag_features_use_exact_hours(spark):
    # Hourly readings made up for the test: one series with a gap at 03:00.
    rows = [(i, f"2026-06-01 {h:02d}:00:00", "X", "CA", 1.0, 1.0, "O3", v, "Good")
            for i, (h, v) in enumerate([(0, 10), (1, 20), (2, 30), (4, 50)])]
    df = spark.createDataFrame(rows, "reading_id long, ts string, city string, state string, lat double, "
                                     "lon double, pollutant string, aqi int, category string")
    df = df.withColumn("ts", F.to_timestamp("ts"))
    feats = {r.hour.hour: (r.lag_1, r.lag_2) for r in model.hourly_features(df).collect()}
    assert feats == {1: (10.0, -1.0), 2: (20.0, 10.0)}


def test_holdout_accuracy(spark, sf_dir):
    readings = jobs.readings_table(spark, sf_dir)
    fitted, metrics = model.train_aqi_model(readings)
    scored = model.predict_hourly(fitted, readings)
    assert scored.columns == ["city", "pollutant", "hour", "avg_aqi", "predicted_aqi"]
    assert scored.where("predicted_aqi is null").count() == 0
    m = {(r.model, r.split): r for r in metrics.collect()}
    hold = m[("gbt", "holdout")]
    assert hold.n_rows > 1000
    assert hold.r2 > 0.3
    assert hold.rmse < m[("persistence", "holdout")].rmse


def test_saved_model_can_be_loaded(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/model"
    scores = jobs.aqi_model_training(spark, f"{data_root}/sf0.001", folder=folder)
    assert {r.model_path for r in scores.collect()} == {folder}
    assert PipelineModel.load(folder).stages
