"""Watching monitoring stations: missing hours, stations out of line with their city, pollutants that move together.

A station has no identifier of its own; its coordinates stand in for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.functions.time import MICROS_PER_HOUR, hour_index, hour_start, hours_before, instant, to_utc_datetime
from airlens.schema import READING_COLUMNS

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _hourly_means(cleaned: DataFrame, *station: str) -> DataFrame:
    """Mean AQI per station, pollutant and UTC clock hour, as ``value``; rows with a null in any of these go."""
    complete = cleaned.dropna(subset=["ts", "pollutant", "aqi", *station])
    return complete.groupBy(*station, "pollutant", hour_start(F.col("ts")).alias("hour")).agg(F.avg("aqi").alias("value"))


def station_coverage(readings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Per station: expected and arrived (clock hour, pollutant) pairs of the last ``hours`` whole hours before ``as_of``.

    A station is expected to send every pollutant that it ever sent, in every hour.
    Stations that fell silent stay in the result with a coverage of 0. Readings without an AQI
    have arrived; re-sent ones count once. ``city`` is the newest known city name.
    """
    if hours < 1:
        raise ValueError("hours must be at least 1")
    end = to_utc_datetime(as_of).replace(minute=0, second=0, microsecond=0)
    rows = readings.where(
        (F.col("ts") < instant(end)) & F.col("pollutant").isNotNull()
        & F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    )
    name = F.lower(F.trim(F.col("pollutant"), F.lit(WHITE_SPACE)))
    hour = F.when(F.col("ts") >= instant(hours_before(end, hours)), hour_index(F.col("ts")))
    # One row for each hour of the window, and one for everything before it.
    slots = rows.groupBy("lat", "lon", name.alias("name"), hour.alias("hour")).agg(
        F.max("ts").alias("last_seen"),
        F.max(F.when(F.col("city").isNotNull(), F.struct("ts", "reading_id", "city"))).alias("named"),
    )
    expected = F.lit(hours) * F.count_distinct("name")
    return slots.groupBy("lat", "lon").agg(
        F.max("named").getField("city").alias("city"),
        expected.cast("long").alias("n_expected"),
        F.count("hour").alias("n_arrived"),
        (F.count("hour") / expected).alias("coverage"),
        F.max("last_seen").alias("last_seen"),
    )


def station_bias(cleaned: DataFrame) -> DataFrame:
    """Per station and pollutant: its mean against that of the city's other stations in the same hours.

    Only hours count in which another station of the city and state reports the pollutant.
    The others' mean follows from the hour's total less the station's own value, so
    stations never meet in pairs.
    """
    station = ["city", "state", "lat", "lon"]
    hour = Window.partitionBy("city", "state", "pollutant", "hour")
    compared = (
        _hourly_means(cleaned, *station)
        .withColumns({"stations": F.count(F.lit(1)).over(hour), "total": F.sum("value").over(hour)})
        .where(F.col("stations") > 1)
        .withColumn("others", (F.col("total") - F.col("value")) / (F.col("stations") - 1))
    )
    return compared.groupBy(*station, "pollutant").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("value").alias("station_avg"), F.avg("others").alias("others_avg")
    )


def pollutant_correlation(cleaned: DataFrame) -> DataFrame:
    """Per two pollutants: how closely their hourly means at the same station move together.

    The correlation is null with a single common hour, or if one side never changes.
    A station and hour has one value for each pollutant, so it yields a handful of pairs.
    """
    together = (
        _hourly_means(cleaned, "lat", "lon")
        .groupBy("lat", "lon", "hour")
        .agg(F.sort_array(F.collect_list(F.struct("pollutant", "value"))).alias("values"))
    )
    pairs = F.flatten(F.transform("values", lambda a, i: F.transform(
        F.slice("values", i + 2, F.size("values")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    both = together.select(F.explode(pairs).alias("pair")).select(
        F.col("pair.a.pollutant").alias("pollutant_a"), F.col("pair.b.pollutant").alias("pollutant_b"),
        F.col("pair.a.value").alias("a"), F.col("pair.b.value").alias("b"),
    )
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return both.groupBy("pollutant_a", "pollutant_b").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("a").alias("avg_a"),
        F.avg("b").alias("avg_b"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


def _ranks_in_spans(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray, below: np.ndarray) -> np.ndarray:
    """How many of the values at positions first .. last - 1 are less than ``below``, for each span.

    ``levels`` holds for each bit of the values, from the highest, the running number of zeros (see ``_levels``).
    """
    found = np.zeros(len(first), np.int64)
    for bit, zeros in zip(range(len(levels) - 1, -1, -1), levels):
        a, b, one = zeros[first], zeros[last], (below >> bit) & 1 == 1
        found += np.where(one, b - a, 0)
        first, last = np.where(one, first - a + zeros[-1], a), np.where(one, last - b + zeros[-1], b)
    return found


def _values_in_spans(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The value that is ``nth`` (from 0) in order of size among those at positions first .. last - 1, for each span."""
    found = np.zeros(len(first), np.int64)
    for bit, zeros in zip(range(len(levels) - 1, -1, -1), levels):
        a, b = zeros[first], zeros[last]
        one = nth >= b - a
        nth = np.where(one, nth - (b - a), nth)
        found |= one.astype(np.int64) << bit
        first, last = np.where(one, first - a + zeros[-1], a), np.where(one, last - b + zeros[-1], b)
    return found


def _levels(values: np.ndarray, n_bits: int) -> list[np.ndarray]:
    """A wavelet matrix: the values are dealt by each bit in turn, zeros first, and zeros are counted up to each place."""
    levels = []
    for bit in range(n_bits - 1, -1, -1):
        one = (values >> bit) & 1 == 1
        levels.append(np.append(0, np.cumsum(~one)))
        values = np.concatenate([values[~one], values[one]])
    return levels


def judge_series(series: np.ndarray, at: np.ndarray, aqi: np.ndarray, reach: int, least: int, factor: float) -> tuple[np.ndarray, ...]:
    """Positions of suspect readings, with the median of their surroundings and its median deviation.

    Readings are sorted by ``series`` and time. The work for a reading doesn't depend on the number of its surroundings.
    """
    order = np.unique(at)
    width = len(order) + 1
    place = series * width + np.searchsorted(order, at)
    first = np.searchsorted(place, series * width + np.searchsorted(order, at - reach, "left"), "left")
    last = np.searchsorted(place, series * width + np.searchsorted(order, at + reach, "right"), "left")
    which = np.flatnonzero(last - first >= least)
    first, last, size = first[which], last[which], (last - first)[which]
    low = int(aqi.min(initial=0))
    span = int(aqi.max(initial=0)) - low
    levels = _levels(aqi - low, max(span.bit_length(), 1))
    top = 1 << len(levels)

    # Twice the median, counted from ``low``, so that all is exact in whole numbers.
    middle = _values_in_spans(levels, first, last, (size - 1) // 2) + _values_in_spans(levels, first, last, size // 2)

    def within(radius, rows):
        """How many surroundings differ from the median by at most half of ``radius``."""
        upper = np.clip((middle[rows] + radius) // 2 + 1, 0, top)
        lower = np.clip(-((radius - middle[rows]) // 2), 0, top)
        count = lambda below: np.where(below == top, size[rows], _ranks_in_spans(levels, first[rows], last[rows], np.minimum(below, top - 1)))
        return count(upper) - count(lower)

    # Half of the surroundings must lie nearer to the median than a suspect reading by the factor; few readings are left then.
    off = np.abs(2 * (aqi[which] - low) - middle)
    rows = np.flatnonzero((off > 0) & (within((off / factor).astype(np.int64), np.arange(len(which))) >= (size + 1) // 2))

    def nth_deviation(nth):
        a, b = np.full(len(rows), -1), np.full(len(rows), 2 * top)
        while len(rows) and (b - a).max() > 1:
            half = (a + b) // 2
            enough = within(half, rows) > nth
            a, b = np.where(enough, a, half), np.where(enough, half, b)
        return b

    spread = (nth_deviation((size[rows] - 1) // 2) + nth_deviation(size[rows] // 2)) / 4.0
    suspect = off[rows] / 2.0 > factor * spread
    return which[rows][suspect], middle[rows][suspect] / 2.0 + low, spread[suspect]


def suspect_readings(cleaned: DataFrame, hours: int = 12, least: int = 5, factor: float = 10.0) -> DataFrame:
    """Readings far out of line with their own station's surrounding hours, as a sensor fault gives them.

    The surroundings are the readings of the same station and pollutant up to ``hours`` before
    and after, the reading itself included. A reading is suspect if there are at least ``least``
    of them and it differs from their median by more than ``factor`` times their median deviation.

    A series is cut into blocks of time, so that a busy station doesn't fill one task;
    readings near a block's edge are also surroundings in the next one.
    """
    reach = hours * MICROS_PER_HOUR
    length = 20 * reach
    block = lambda at: F.floor(at / F.lit(length))
    columns = [c for c in READING_COLUMNS if c not in ("state", "category")]
    keys = ["lat", "lon", "pollutant", "block"]
    series = cleaned.dropna(subset=["ts", "lat", "lon", "pollutant", "aqi"]).select(*columns, F.unix_micros("ts").alias("at"))
    series = series.withColumn("block", F.explode(F.sequence(block(F.col("at") - reach), block(F.col("at") + reach))))
    series = series.withColumn("own", F.col("block") == block(F.col("at")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Judges all series that a batch completes; the last one waits for the next batch."""
        waiting: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            complete = None
            if batch is None:
                complete, waiting = waiting, []
            else:
                last = batch.slice(batch.num_rows - 1).select(keys).to_pylist()[0]
                same = np.ones(batch.num_rows, bool)
                for key in keys:
                    same &= pc.equal(batch[key], pa.scalar(last[key], batch[key].type)).to_numpy(zero_copy_only=False)
                begin = int(np.argmax(same))
                joined = waiting and waiting[-1].slice(waiting[-1].num_rows - 1).select(keys).to_pylist()[0] == last
                if begin == 0 and joined:
                    waiting.append(batch)
                    continue
                complete, waiting = [*waiting, batch.slice(0, begin)], [batch.slice(begin)]
            if not sum(part.num_rows for part in complete):
                continue
            rows = pa.Table.from_batches(complete).combine_chunks()
            changes = np.zeros(rows.num_rows, np.int64)
            for key in keys:
                changes[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy()
            found, expected, spread = judge_series(
                np.cumsum(changes), rows["at"].to_numpy(), rows["aqi"].to_numpy().astype(np.int64), reach, least, factor)
            own = rows["own"].to_numpy()[found]
            judged = rows.select(columns).take(pa.array(found[own]))
            judged = judged.append_column("expected_aqi", pa.array(expected[own])).append_column("spread", pa.array(spread[own]))
            yield from judged.to_batches()

    schema = T.StructType([*series.select(*columns).schema.fields, T.StructField("expected_aqi", T.DoubleType()), T.StructField("spread", T.DoubleType())])
    return series.repartition(*keys).sortWithinPartitions(*keys, "at").mapInArrow(judge, schema)
