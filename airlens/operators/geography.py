"""Geographic patterns on a grid over the map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.operators.window import trailing_window

#: Side of a map cell in degrees.
CELL = 0.25


def on_the_map(cleaned: DataFrame) -> DataFrame:
    """Readings with an AQI and possible coordinates."""
    return cleaned.where(F.col("aqi").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def cell_of(degrees: Column, size: float = CELL) -> Column:
    """The number of the cell that holds a coordinate; its edge is that many times ``size``."""
    return F.floor(degrees / F.lit(size)).cast("int")


def aqi_hotspots(cleaned: DataFrame, size: float = CELL) -> DataFrame:
    """Per map cell with readings: their number and mean AQI, and the Getis-Ord Gi* score of its neighbourhood.

    A high score marks a cell that is unusually bad together with the cells around it, a low
    one an unusually good area. It is null if all cells are alike or each other's neighbours. Each cell
    hands its mean to the nine cells around and including itself, so cells are never compared
    in pairs; their number is bounded by the map, not by the readings.
    """
    cells = on_the_map(cleaned).groupBy(cell_of(F.col("lat"), size).alias("y"), cell_of(F.col("lon"), size).alias("x")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("aqi").alias("avg_aqi"))
    whole = cells.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("avg_aqi").alias("mean"), F.stddev_pop("avg_aqi").alias("spread"))).scalar()
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    own = (F.col("to.dy") == 0) & (F.col("to.dx") == 0)
    areas = (
        cells.select("*", F.explode(steps).alias("to"))
        .groupBy((F.col("y") + F.col("to.dy")).alias("y"), (F.col("x") + F.col("to.dx")).alias("x"))
        .agg(
            F.max(F.when(own, F.col("n_readings"))).alias("n_readings"),
            F.max(F.when(own, F.col("avg_aqi"))).alias("avg_aqi"),
            F.count(F.lit(1)).alias("w"),
            F.sum("avg_aqi").alias("t"),
        )
        .where(F.col("n_readings").isNotNull())
        .withColumn("whole", whole)
    )
    n, w = F.col("whole.n"), F.col("w")
    divisor = F.col("whole.spread") * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    return areas.select(
        (F.col("y") * F.lit(size)).alias("cell_lat"), (F.col("x") * F.lit(size)).alias("cell_lon"), "n_readings", "avg_aqi",
        F.try_divide(F.col("t") - w * F.col("whole.mean"), divisor).alias("z_score"),
    )


#: Distance in degrees between the points of the map of estimates.
STEP = 0.125
EARTH_KM = 6371.0


def aqi_surface(cleaned: DataFrame, as_of, hours: int = 24, reach_km: float = 100.0) -> DataFrame:
    """Per pollutant and map point: the AQI estimated from the stations within ``reach_km``.

    A station's value is its mean AQI over the window; nearer stations weigh more, by the
    inverse square of the distance. Stations less than a metre away decide alone. Each station
    is dealt to the map points around it only, also across the 180th meridian and the poles,
    so the work grows with the stations and not with the map.
    """
    stations = on_the_map(trailing_window(cleaned, as_of, hours)).where(F.col("pollutant").isNotNull()).groupBy(
        "pollutant", F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon")).agg(F.avg("aqi").alias("value"))
    reach = math.degrees(reach_km / EARTH_KM)
    around = round(360 / STEP)
    # How far the circle extends to either side; all the way round if it holds a pole.
    side = F.when(F.abs("at_lat") + reach < 89.9, F.degrees(F.asin(math.sin(math.radians(reach)) / F.cos(F.radians("at_lat"))))).otherwise(180.0)
    first = F.floor((F.col("at_lon") - side) / STEP)
    last = F.least(F.ceil((F.col("at_lon") + side) / STEP), first + around - 1)
    rows = F.sequence(F.greatest(F.ceil((F.col("at_lat") - reach) / STEP), F.lit(round(-90 / STEP))),
                      F.least(F.floor((F.col("at_lat") + reach) / STEP), F.lit(round(90 / STEP))))
    points = stations.select("*", F.explode(rows).alias("row"), F.sequence(first, last).alias("columns")).select("*", F.explode("columns").alias("column"))
    placed = points.withColumns({"lat": F.col("row") * STEP, "lon": (F.pmod(F.col("column") + around // 2, F.lit(around)) - around // 2) * STEP})
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    arc = half("lat", "at_lat") + F.cos(F.radians("lat")) * F.cos(F.radians("at_lat")) * half("lon", "at_lon")
    near = placed.withColumn("km", 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(arc)))).where(F.col("km") <= reach_km)
    here = F.col("km") < 0.001
    weight = F.when(~here, 1 / F.pow(F.greatest("km", F.lit(0.001)), 2))
    return near.groupBy("pollutant", "lat", "lon").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.coalesce(F.avg(F.when(here, F.col("value"))), F.try_divide(F.sum(F.col("value") * weight), F.sum(weight))).alias("est_aqi"))
