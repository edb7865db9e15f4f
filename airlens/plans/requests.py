"""Window status and headline metrics for every logged dashboard request, at its own instant.

Each request has its own window ``(requested_at - hours, requested_at]`` and its
own filters, so this is a range join between requests and readings. It is
planned as equi-joins on whole UTC hours, so that no request meets single
readings outside the two hours in which its window begins and ends:

* for the whole hours strictly inside a window, readings are reduced to one row per
  filter choice and aligned block of 1, 2, 4, ... hours; a request joins
  the O(log H) blocks that cover its hours, for its own filters only;
* the readings of an hour meet the requests whose windows begin or end in it, which
  are answered together from running sums;
* a city lies in a window if it was last seen, at the window's end, after the window's
  beginning. So the hour in which a window ends also gets the time at which every
  series was last seen before, which keeps distinct cities and states exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.time import MICROS_PER_HOUR, hour_index

ALL = "Todos"


def normalise_requests(requests: DataFrame, default_hours: int = 24) -> DataFrame:
    """Request settings as the panels read them: null hours mean the default, 'Todos' or null mean all."""

    def choice(c):
        return F.when(F.col(c).isNull() | (F.col(c) == F.lit(ALL)), F.lit(None).cast("string")).otherwise(F.col(c))

    return requests.select(
        "request_id",
        F.col("requested_at").alias("as_of"),
        F.coalesce(F.col("hours"), F.lit(default_hours)).alias("hours"),
        choice("state").alias("state_filter"),
        choice("pollutant").alias("pollutant_filter"),
    )


MAX_LEVEL = 10


def dyadic_cover(first, last, max_level: int = MAX_LEVEL):
    """The maximal aligned blocks (level, blk) inside the hour range [first, last].

    Block (L, i) covers hours i*2^L .. (i+1)*2^L - 1. Each hour of the range lies in
    exactly one returned block; below the top level at most two blocks per level
    qualify (one at each end), so a range of H hours needs O(log H) blocks.
    """
    items = []
    for level in range(max_level):
        size = 1 << level
        for i in (F.floor((first + F.lit(size - 1)) / F.lit(size)), F.floor((last + 1) / F.lit(size)) - 1):
            i = i.cast("long")
            inside = (i * size >= first) & ((i + 1) * size - 1 <= last)
            parent = F.floor(i / F.lit(2)).cast("long")
            parent_inside = (parent * (2 * size) >= first) & ((parent + 1) * (2 * size) - 1 <= last)
            items.append(
                F.when(inside & ~parent_inside, F.struct(F.lit(level).alias("level"), i.alias("blk")))
            )
    top = 1 << max_level
    lo = F.floor((first + F.lit(top - 1)) / F.lit(top)).cast("long")
    hi = (F.floor((last + 1) / F.lit(top)) - 1).cast("long")
    top_blocks = F.when(
        hi >= lo,
        F.transform(F.sequence(lo, hi), lambda i: F.struct(F.lit(max_level).alias("level"), i.alias("blk"))),
    ).otherwise(F.array().cast("array<struct<level:int,blk:bigint>>"))
    return F.array_distinct(
        F.filter(F.concat(F.array(*items), top_blocks), lambda x: x.isNotNull())
    )


def _choices(state: str, pollutant: str) -> Column:
    """The filter choices that let a row through, as (for_state, for_pollutant); null lets every row through."""
    every = F.lit(None).cast("string")
    return F.array_distinct(F.array(*[
        F.struct(s.alias("for_state"), p.alias("for_pollutant")) for s in (every, F.col(state)) for p in (every, F.col(pollutant))]))


def _whole_hours(valid: DataFrame, rows: DataFrame) -> DataFrame:
    """Figures of the whole hours inside each request's window, a row for each block of hours and for each of the
    request's two choices: its own filters and none."""
    hourly = rows.groupBy("hour", "state", "pollutant").agg(
        F.count(F.lit(1)).alias("n"), F.count("aqi").alias("nv"), F.sum(F.col("aqi").cast("long")).alias("s"), F.max("aqi").alias("mx"))
    sums = [F.sum("n").alias("n"), F.sum("nv").alias("nv"), F.sum("s").alias("s"), F.max("mx").alias("mx")]
    chosen = hourly.withColumn("choice", F.explode(_choices("state", "pollutant"))).groupBy("hour", "choice").agg(*sums)
    blocks = (
        chosen.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(MAX_LEVEL))))
        .withColumn("blk", F.floor(F.col("hour") / F.pow(F.lit(2), F.col("level"))).cast("long"))
        .groupBy("level", "blk", "choice.for_state", "choice.for_pollutant").agg(*sums)
    )
    own = F.struct(F.col("state_filter").alias("for_state"), F.col("pollutant_filter").alias("for_pollutant"))
    every = F.struct(*[F.lit(None).cast("string").alias(c) for c in ("for_state", "for_pollutant")])
    covered = (
        valid.select("request_id", own.alias("own"), F.explode(dyadic_cover(F.col("low") + 1, F.col("top") - 1)).alias("c"))
        .withColumn("choice", F.explode(F.array_distinct(F.array("own", every))))
    )
    same = [F.col("c.level") == F.col("level"), F.col("c.blk") == F.col("blk")]
    same += [F.col(f"choice.{c}").eqNullSafe(F.col(c)) for c in ("for_state", "for_pollutant")]
    mine = F.col("choice") == F.col("own")
    return covered.join(blocks, same).select(
        "request_id",
        F.when(F.col("choice") == every, F.col("n")).alias("window_rows"),
        *[F.when(mine, F.col(c)).alias(c) for c in ("n", "nv", "s", "mx")],
        F.lit(0).cast("long").alias("n_cities"), F.lit(0).cast("long").alias("n_states"),
    )


def _seen_before(valid: DataFrame, rows: DataFrame) -> DataFrame:
    """For each hour in which windows end: when each (state, pollutant, city) was last seen before it, if any window reaches back so far."""
    series = ["state", "pollutant", "city"]
    asked = valid.groupBy(F.col("top").alias("hour")).agg(F.min("cut_us").alias("oldest"))
    limits = valid.agg(F.max("top").alias("last_top"), F.max(F.col("top") - F.col("low")).alias("longest"))
    following = F.lead("hour").over(Window.partitionBy(*series).orderBy("hour"))
    until = F.least(F.coalesce("next_hour", "last_top"), F.col("last_top"), F.col("hour") + F.col("longest"))
    return (
        rows.groupBy("hour", *series).agg(F.max("at").alias("at")).withColumn("next_hour", following)
        .crossJoin(F.broadcast(limits)).withColumn("until", until).where(F.col("until") > F.col("hour"))
        .select(F.explode(F.sequence(F.col("hour") + 1, F.col("until"))).alias("hour"), "at", *series)
        .join(asked, "hour").where(F.col("at") > F.col("oldest"))
        .select("hour", "at", *series, F.lit(None).cast("int").alias("aqi"), F.lit(0).alias("stored"))
    )


ANSWERS = "request_id long, window_rows long, n long, nv long, s long, mx int, n_cities long, n_states long"


def _codes(texts: pa.ChunkedArray) -> tuple[np.ndarray, dict[str, int]]:
    """A number for each text, and the texts' numbers; a null gets the number behind the last."""
    encoded = texts.combine_chunks().dictionary_encode()
    known = encoded.dictionary.to_pylist()
    return encoded.indices.fill_null(len(known)).to_numpy(zero_copy_only=False), {text: i for i, text in enumerate(known)}


def _last_seen_after(codes: np.ndarray, n_codes: int, at: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> list[int]:
    """For rows in order of time: how many texts occur in the first ``ends[i]`` rows later than ``cuts[i]``; ends ascend."""
    last = np.full(n_codes + 1, np.iinfo(np.int64).min)
    found, done = [], 0
    for end, cut in zip(ends, cuts):
        last[codes[done:end]] = at[done:end]
        done = end
        found.append(int(np.count_nonzero(last[:n_codes] > cut)))
    return found


def _answer_hour(rows: pa.Table, asked: pa.Table) -> pa.Table:
    """What one hour's readings add to the requests whose windows begin or end in it.

    ``rows`` also holds, with ``stored`` 0, the times at which series were last seen before the hour.
    """
    rows = rows.sort_by("at")
    at, stored = (rows[c].to_numpy() for c in ("at", "stored"))
    has_aqi = rows["aqi"].is_valid().to_numpy()
    aqi = rows["aqi"].fill_null(0).to_numpy().astype(np.int64)
    (state, states), (pollutant, pollutants), (city, cities) = (_codes(rows[c]) for c in ("state", "pollutant", "city"))
    request, cut, as_of, ends = (asked[c].to_numpy() for c in ("request_id", "cut_us", "as_of_us", "ends"))
    before = lambda values: np.append(0, np.cumsum(values, dtype=np.int64))
    rows_before = before(stored)
    by_choice: dict[tuple, list[int]] = {}
    for i, choice in enumerate(zip(asked["state_filter"].to_pylist(), asked["pollutant_filter"].to_pylist())):
        by_choice.setdefault(choice, []).append(i)
    out: dict[str, list] = {c: [] for c in ("request_id", "window_rows", "n", "nv", "s", "mx", "n_cities", "n_states")}

    def add(ids, firsts, lasts, sums, greatest, n_cities, n_states):
        edge = np.where(ends[ids], rows_before[np.searchsorted(at, as_of[ids], "right")],
                        rows_before[-1] - rows_before[np.searchsorted(at, cut[ids], "right")])
        out["request_id"] += request[ids].tolist()
        out["window_rows"] += edge.tolist()
        for name, total in sums.items():
            out[name] += (total[lasts] - total[firsts]).tolist()
        out["mx"] += [int(m) if v else None for m, v in zip(greatest, sums["nv"][lasts] - sums["nv"][firsts])]
        out["n_cities"] += n_cities
        out["n_states"] += n_states

    least = np.iinfo(np.int64).min
    for (of_state, of_pollutant), ids in by_choice.items():
        match = np.ones(len(at), bool)
        if of_state is not None:
            match &= state == states.get(of_state, -1)
        if of_pollutant is not None:
            match &= pollutant == pollutants.get(of_pollutant, -1)
        picked = np.flatnonzero(match)
        times, values = at[picked], np.where(has_aqi[picked], aqi[picked], least)
        sums = {"n": before(stored[picked]), "nv": before(has_aqi[picked]), "s": before(aqi[picked])}
        ids = np.array(ids)
        ending, starting = ids[ends[ids]], ids[~ends[ids]]
        ending = ending[np.argsort(as_of[ending], kind="stable")]
        lasts = np.searchsorted(times, as_of[ending], "right")
        add(ending, np.zeros_like(lasts), lasts, sums, np.append(least, np.maximum.accumulate(values))[lasts],
            _last_seen_after(city[picked], len(cities), times, lasts, cut[ending]),
            _last_seen_after(state[picked], len(states), times, lasts, cut[ending]))
        firsts = np.searchsorted(times, cut[starting], "right")
        none = [0] * len(starting)
        add(starting, firsts, np.full_like(firsts, len(times)), sums, np.append(np.maximum.accumulate(values[::-1])[::-1], least)[firsts], none, none)
    types = {"mx": pa.int32()}
    return pa.table({name: pa.array(values, types.get(name, pa.int64())) for name, values in out.items()})


def panels_for_requests(requests: DataFrame, readings: DataFrame, default_hours: int = 24) -> DataFrame:
    """One row per logged request: status, window and filtered row counts, and headline metrics at its instant."""
    reqs = normalise_requests(requests, default_hours)
    as_of = F.unix_micros("as_of")
    # A window is at least an hour long, so it begins in an earlier clock hour than it ends in.
    valid = reqs.where((F.col("hours") >= 1) & F.col("as_of").isNotNull()).select(
        "request_id", "state_filter", "pollutant_filter", as_of.alias("as_of_us"),
        (as_of - F.col("hours").cast("long") * F.lit(MICROS_PER_HOUR)).alias("cut_us"),
        hour_index(F.col("as_of")).alias("top"), (hour_index(F.col("as_of")) - F.col("hours")).alias("low"),
    )
    rows = readings.where(F.col("ts").isNotNull()).select(
        hour_index(F.col("ts")).alias("hour"), F.unix_micros("ts").alias("at"), "state", "pollutant", "city", "aqi")

    edges = valid.withColumn("hour", F.explode(F.array("low", "top"))).withColumn("ends", F.col("hour") == F.col("top")).drop("low", "top")
    near = rows.join(edges.select("hour").distinct(), "hour", "left_semi").withColumn("stored", F.lit(1))
    partial = (
        near.unionByName(_seen_before(valid, rows)).groupBy("hour")
        .cogroup(edges.groupBy("hour")).applyInArrow(_answer_hour, ANSWERS)
    )
    per_request = _whole_hours(valid, rows).unionByName(partial).groupBy("request_id").agg(
        F.sum("window_rows").alias("window_rows"),
        F.sum("n").alias("filtered_rows"),
        F.try_divide(F.sum("s"), F.sum("nv")).alias("avg_aqi"),
        F.max("mx").alias("max_aqi"),
        F.max("n_cities").alias("n_cities"),
        F.max("n_states").alias("n_states"),
    )

    joined = reqs.select("request_id", "hours").join(per_request, "request_id", "left")
    invalid = F.col("hours") < 1
    window_rows = F.when(invalid, F.lit(0)).otherwise(F.coalesce("window_rows", F.lit(0))).cast("long")
    filtered_rows = F.when(invalid, F.lit(0)).otherwise(F.coalesce("filtered_rows", F.lit(0))).cast("long")
    status = (
        F.when(invalid, F.lit("invalid"))
        .when(window_rows == 0, F.lit("no_data"))
        .when(filtered_rows == 0, F.lit("no_match"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        window_rows.alias("window_rows"),
        filtered_rows.alias("filtered_rows"),
        F.when(~invalid, F.col("avg_aqi")).alias("avg_aqi"),
        F.when(~invalid, F.col("max_aqi")).alias("max_aqi"),
        F.when(invalid, F.lit(0)).otherwise(F.coalesce("n_cities", F.lit(0))).cast("long").alias("n_cities"),
        F.when(invalid, F.lit(0)).otherwise(F.coalesce("n_states", F.lit(0))).cast("long").alias("n_states"),
    )
