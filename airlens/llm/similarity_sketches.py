"""Near-duplicate groups through fast similarity sketching.

A sketch has a fixed number of bins. In round after round, every shingle of a document is thrown
into one bin by a new hash function, and a bin keeps the least value of the first round that
reached it. Late rounds aim at one bin each, so every bin of every non-empty document
fills. Two documents agree in a bin with a probability equal to their Jaccard similarity, with
the concentration of independent hash functions, while long documents need a single round.

Sketches are cut into bands. Documents that share a band are compared on their full
shingle sets inside tasks, so that pairs are never written out. Only links come back.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.near_duplicates import components, first_reachable, ngram_set, shared_values, shingles
from airlens.llm.tables import BASE, mix64, saved, text_chunks

WIDTH = 5
#: Percent of the union that two documents must share.
PERCENT = 85
#: Bins in a band.
ROWS = 4
#: Documents that are compared in one place.
BLOCK = 256


def bands_needed(percent: float, recall: float, rows: int = ROWS) -> int:
    """The number of bands at which two documents of just this similarity share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def sketches(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """The sketch of every document (all of them non-empty), given the hashes of their shingles end to end."""
    documents = len(offsets) - 1
    sketch = np.full(documents * bins, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(documents), np.diff(offsets))
    for turn, salt in enumerate(mix64(np.arange(1, 2 * bins + 1, dtype=np.uint64) * BASE)):
        thrown = mix64(hashes ^ salt)
        at = (thrown % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(sketch, owner * bins + at, (np.uint64(turn) << np.uint64(48)) | (thrown >> np.uint64(16)))
        open_ones = (sketch.reshape(documents, bins) == np.iinfo(np.uint64).max).any(axis=1)
        if not open_ones.any():
            break
        left = open_ones[owner]
        hashes, owner = hashes[left], owner[left]
    return sketch.reshape(documents, bins)


def sketched(text: Column, width: int, bands: int, rows: int = ROWS) -> Column:
    """The number of distinct shingles of a text and the hashes of its bands; a text without words has neither."""

    @F.arrow_udf("n long, bands array<long>")
    def run(texts: pa.Array) -> pa.Array:
        sizes, hashed, ends = [], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for data, offsets in text_chunks(texts):
            hashes, bounds = shingles(data, offsets, width)
            sizes += [len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            filled = np.diff(bounds) > 0
            bins = sketches(hashes, np.append(bounds[:-1][filled], bounds[-1]), bands * rows).reshape(-1, bands, rows)
            band = np.zeros(bins.shape[:2], np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
            for row in range(rows):
                band = mix64(band * BASE + bins[:, :, row])
            hashed.append(band.view(np.int64).ravel())
            ends.append(ends[-1][-1] + np.cumsum(filled * bands))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(hashed)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists], ["n", "bands"])

    return run(text)


def links_within(percent: int):
    """Compares all documents of a group; each one with links gets one to the first document that it can reach."""

    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        shared = shared_values(sets).astype(float)
        first = first_reachable(100 * shared >= percent * (sizes[:, None] + sizes - shared))
        copies = group.column("copy")
        found = np.flatnonzero(first != np.arange(len(sets)))
        return pa.table({"a": copies.take(pa.array(first[found])), "b": copies.take(pa.array(found))})

    return run


def _blocks(n: Column, block: int) -> Column:
    return F.ceil(n / F.lit(block)).cast("int")


def _place(copy: Column, band: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(copy, band), blocks).cast("int")


def _first_comparison(sets: DataFrame, block: int) -> DataFrame:
    """Every document once in each band it shares. A band too large for one block is dealt
    over several, and one of its documents goes to all of them, which joins alike ones across blocks."""
    members = sets.select("copy", "shingles", F.explode("shared").alias("in")).select("copy", "shingles", "in.band", "in.n")
    large = members.where(F.col("n") > block)
    leaders = large.groupBy("band", "n").agg(F.min("copy").alias("leader"))
    everywhere = sets.select("copy", "shingles").join(leaders, F.col("copy") == F.col("leader")).select(
        "copy", "shingles", "band", F.explode(F.sequence(F.lit(0), _blocks(F.col("n"), block) - 1)).alias("place"))
    at = _place(F.col("copy"), F.col("band"), _blocks(F.col("n"), block))
    return members.select("copy", "shingles", "band", at.alias("place")).union(everywhere)


def _second_comparison(sets: DataFrame, labels: DataFrame, block: int) -> DataFrame | None:
    """What the first comparison leaves open: documents of a large band that aren't in its largest group.

    Each of them meets all documents of the band. The largest group's own documents need no more
    comparisons with each other, so they are copied only as often as there are blocks of others.
    """
    members = sets.select("copy", F.explode("shared").alias("in")).select("copy", "in.band", "in.n").where(F.col("n") > block)
    labelled = members.join(labels, F.col("copy") == F.col("node"), "left").select("copy", "band", "n", F.coalesce("label", "copy").alias("label"))
    groups = labelled.groupBy("band", "n", "label").agg(F.count(F.lit(1)).alias("size"))
    largest = groups.groupBy(F.col("band").alias("of"), "n").agg(F.max(F.struct("size", "label")).alias("top")).where("top.size < n")
    largest = saved(largest.select("of", "top.label", _blocks(F.col("top.size"), block).alias("homes"),
                                   _blocks(F.col("n") - F.col("top.size"), block).alias("others")), "open_bands")
    if largest.isEmpty():
        return None
    joined = labelled.drop("n").withColumnRenamed("label", "own").join(largest, F.col("band") == F.col("of"))
    home = F.col("own") == F.col("label")
    at = F.when(home, _place(F.col("copy"), F.col("band"), F.col("homes"))).otherwise(F.col("homes") + _place(F.col("copy"), F.col("band"), F.col("others")))
    end = F.col("homes") + F.col("others") - 1
    met = F.explode(F.when(home, F.sequence("homes", end)).otherwise(F.sequence(F.lit(0), end)))
    pairs = joined.select(F.col("copy").alias("member"), "band", at.alias("at"), met.alias("met"))
    return pairs.join(sets.select("copy", "shingles"), F.col("member") == F.col("copy")).select(
        "copy", "shingles", "band", F.least("at", "met").alias("low"), F.greatest("at", "met").alias("high"))


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH, percent: int = PERCENT,
                          recall: float = 0.9999995, block: int = BLOCK) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if they share at least ``percent`` of all their distinct shingles of
    ``width`` words (A-Z as a-z); a shorter text is one shingle. ``component_id`` is the
    least id that links lead to, and the document with that id is ``kept``. A pair of
    just this similarity is compared with probability ``recall``, a closer one more surely.

    Null, empty and wordless texts have no shingles and no links. Repeated rows get equal
    answers. A null id stays null unless a linked document has an id. Other columns are ignored.
    """
    copy = F.unhex(F.md5(text))
    rows = saved(documents.select(F.col(key).alias("id"), copy.alias("copy"), sketched(F.col(text), width, bands_needed(percent, recall)).alias("s"))
                 .select("id", "copy", "s.n", "s.bands"), "sketches")
    texts = saved(rows.where("n > 0").groupBy("copy").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "sketched_texts")
    members = texts.select("copy", F.explode("bands").alias("band"))
    # Bands with the same documents lead to the same comparisons, so one of them is enough.
    digests = [F.bit_xor(F.xxhash64("copy", F.lit(i))).alias(f"digest{i}") for i in (0, 1)]
    shared = (members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), *digests).where("n > 1")
              .groupBy("n", "digest0", "digest1").agg(F.min("band").alias("of")).select("of", "n"))
    wanted = members.join(shared, F.col("band") == F.col("of")).groupBy(F.col("copy").alias("wanted")).agg(
        F.collect_list(F.struct("band", "n")).alias("shared"))
    sets = saved(documents.select(copy.alias("copy"), F.col(text).alias("text")).join(wanted, F.col("copy") == F.col("wanted"))
                 .dropDuplicates(["copy"]).select("copy", "shared", ngram_set(F.col("text"), width).alias("shingles")), "shingle_sets")
    compare, schema = links_within(percent), "a binary, b binary"
    links = saved(_first_comparison(sets, block).groupBy("band", "place").applyInArrow(compare, schema), "first_links").where("a <> b")
    labels = components(links)
    rest = _second_comparison(sets, labels, block)
    if rest is not None:
        labels = components(links.union(saved(rest.groupBy("band", "low", "high").applyInArrow(compare, schema), "second_links")))
    named = texts.select("copy", "first_id").join(labels, F.col("copy") == F.col("node"), "left").select(
        "copy", "first_id", F.coalesce("label", "copy").alias("label"))
    least = named.groupBy(F.col("label").alias("group")).agg(F.min("first_id").alias("component"))
    found = named.join(least, F.col("label") == F.col("group")).select(F.col("copy").alias("of_copy"), "component")
    component = F.coalesce("component", "id")
    return rows.join(found, F.col("copy") == F.col("of_copy"), "left").select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
