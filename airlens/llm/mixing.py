"""Mixing sources to target weights along a time-varying curriculum.

Training time runs from 0 to 1. Each source feeds tokens at a rate that changes
linearly over time; the integral of the rate is the source's cumulative demand.
Documents of a source queue up in hashed order, and the inverse of the demand
turns the tokens queued before a document into the moment at which it is read.
Sorting by that moment interleaves the sources as the schedule asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.tables import WORD, saved

#: Relative weights, given to the sources in order of name and repeated.
WEIGHTS = (1.0, 2.0, 3.0)
#: Change of a source's rate over training, from -1 (all but fades out) to 1 (starts from nothing), likewise.
TILTS = (-0.5, 0.0, 0.5)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _repeated(values: tuple[float, ...], position: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(position - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, max_repeats: int = 3, weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS) -> DataFrame:
    """Per source (columns ``source``, ``size``): its share of all words, at most ``max_repeats`` times its size.

    What a capped source can't take goes to the others by weight until none is
    above its cap. Sources in order of size per weight are capped from the front, so
    running sums give that level directly. One row per source passes here, not documents.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("nth"))
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).withColumn("nth", F.row_number().over(named))
              .withColumn("weight", _repeated(weights, F.col("nth"))).withColumn("tilt", _repeated(tilts, F.col("nth")))
              .withColumn("cap", F.col("source_size").cast("double") * max_repeats))
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    heavy = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = ranked.withColumn("level", left / heavy)
    capped = F.col("cap") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~capped, F.col("level"))).over(all_rows)
    return levelled.select(
        "source", "nth", "source_size", "documents", "tilt", F.when(capped, F.col("cap")).otherwise(shared * F.col("weight")).alias("target"))


def moment(share: Column, tilt: Column) -> Column:
    """The time at which ``share`` of a source's demand is reached: inverse of (1 - tilt) t + tilt t^2."""
    flat = 1 - tilt
    return F.when((tilt == 0) | (share == 0), share).otherwise((F.sqrt(flat * flat + 4 * tilt * share) - flat) / (2 * tilt))


#: Places in a queue are whole numbers below this.
TURNS = 1 << 53


def _turn(key: str, text: str) -> Column:
    """The place in its source's queue: a hash of the document, spread evenly over 0 to ``TURNS``."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 11)


def _block() -> Column:
    """The part of its source's queue that a turn lies in; parts hold about equally many documents."""
    return F.floor(F.col("turn") / F.lit(float(TURNS)) * F.col("n_blocks"))


def source_plan(sized: DataFrame, max_repeats: int = 3, documents_per_block: int = 2000) -> DataFrame:
    """Per source of (source, size, turn): number, target, full ``passes``, words left to take after them, and blocks of its queue."""
    targets = source_targets(sized, max_repeats)
    passes = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(max_repeats)).cast("int")
    return targets.select(
        F.col("source").alias("of"), "nth", "source_size", "target", "tilt", passes.alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("rest"), F.ceil(F.col("documents") / documents_per_block).alias("n_blocks"))


def queued_words(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per block of each source's queue: ``earlier``, the words of all blocks before it."""
    before = Window.partitionBy("nth").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).groupBy("nth", _block().alias("block")).agg(F.sum("size").alias("words"))
    return blocks.select("nth", "block", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))


def mix(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", max_repeats: int = 3) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``size`` in words, its source's size and target, ``taken`` and ``positions``.

    ``positions`` holds the moment of each reading, none if the document is left out: the
    time at which the source's demand reaches the words that are read before it.
    ``taken`` is ``size`` times their number. Every source's documents are read whole as
    often as fits its target; the front of its queue is read once more to fill the rest,
    so the words taken miss the target by less than a document. A null text has size 0
    and, like an empty one, follows its neighbours in the queue. Repeated rows share one
    place in the queue. Null sources form one source.

    The words before a document are those of the earlier blocks of its queue, summed
    first, and those before it in its own block, so no task handles a whole source.
    """
    sized = saved(documents.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _turn(key, text).alias("turn")), "mix_sizes")
    # Few rows, written to files of known size: Spark broadcasts them if they are small.
    plan = saved(source_plan(sized, max_repeats), "mix_plan")
    blocks = saved(queued_words(sized, plan), "mix_blocks")
    inside = Window.partitionBy("nth", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    queued = (
        documents.select(F.struct("*").alias("row"), word_count(F.col(text)).alias("size"), _turn(key, text).alias("turn"))
        .join(plan, F.col(f"row.`{source}`").eqNullSafe(F.col("of"))).withColumn("block", _block())
        .join(blocks, ["nth", "block"])
        .withColumn("before", F.col("earlier") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    )
    once_more = (F.col("before") + F.col("size") / 2 < F.col("rest")) & (F.col("passes") < max_repeats)
    times = F.when(F.col("source_size") == 0, 1).otherwise(F.col("passes") + once_more.cast("int"))
    readings = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: i < times)
    share = lambda i: F.least((F.col("before") + i * F.col("source_size")) / F.greatest("target", F.lit(1.0)), F.lit(1.0))
    positions = F.transform(readings, lambda i: moment(share(i), F.col("tilt")))
    return queued.select("row", "size", "source_size", "target", (F.col("size") * times).alias("taken"), positions.alias("positions"))


def curriculum(documents: DataFrame, **options: str | int) -> DataFrame:
    """The mix as training reads it: rows of ``documents``, repeated or left out, sorted by moment of reading."""
    read = mix(documents, **options).select("row", F.explode("positions").alias("moment"))
    return read.repartitionByRange("moment").sortWithinPartitions("moment").select("row.*")
