"""Near-duplicate documents: a Jaccard join on word n-grams through MinHash bands.

Each document's n-gram set is summarised by minimum hashes, cut into bands. All texts
that share a band are compared with each other on their full n-gram sets. Large bands
are cut into blocks, and each two blocks meet in a task of their own. A task returns
sums and one link for each text rather than pairs, so that its output grows with the
texts only. Links join texts to classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.tables import BASE, mix64, saved, text_chunks, word_hashes

WIDTH = 5
SIMILARITY = 0.8
#: Minimum hashes in a band.
ROWS = 4
#: Texts of a band that are compared in one place, with each other or with as many others.
BLOCK = 512
#: N-grams that are counted at once.
COLUMNS = 2048


def bands_needed(similarity: float, recall: float, rows: int = ROWS) -> int:
    """The number of bands at which a pair of ``similarity`` shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of each text, and their n + 1 offsets; a shorter text is one n-gram."""
    words, bounds = word_hashes(data, offsets)
    lengths = np.diff(bounds)
    # Texts are set apart by zeros, so that no n-gram reaches into the next text.
    spread = np.zeros(len(words) + len(lengths) * (width - 1) + width, np.uint64)
    shift = np.arange(len(lengths)) * (width - 1)
    spread[np.arange(len(words)) + np.repeat(shift, lengths)] = words
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] + shift - (ends - counts), counts)
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total = total * BASE + spread[at + j]
    return mix64(total), np.append(0, ends)


def band_hashes(hashes: np.ndarray, offsets: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """The band hashes of every text that has n-grams."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    factors = mix64(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((len(starts), bands), np.uint64)
    if len(starts):
        for i in range(bands * rows):
            least = np.minimum.reduceat(mix64(hashes * factors[2 * i] + factors[2 * i + 1]), starts)
            band = i // rows
            out[:, band] = mix64(out[:, band] * BASE + least + np.uint64(band + 1))
    return out.view(np.int64)


def bands_of(text: Column, width: int, bands: int) -> Column:
    """An array of the band hashes; empty for a text without words."""

    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = []
        for data, offsets in text_chunks(texts):
            hashes, bounds = shingles(data, offsets, width)
            values = band_hashes(hashes, bounds, bands)
            ends = np.append(0, np.cumsum((np.diff(bounds) > 0) * bands))
            parts.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.ravel())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return hashed(text)


def ngram_set(text: Column, width: int) -> Column:
    """The set of a text's n-grams as sorted 64-bit hashes, in one binary value."""

    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        sets = []
        for data, offsets in text_chunks(texts):
            hashes, bounds = shingles(data, offsets, width)
            sets += [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(sets, pa.binary())

    return hashed(text)


def shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common, as a square matrix."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    same = values[1:] == values[:-1]
    several = np.append(same, False)[: len(values)] | np.append(False, same)[: len(values)]
    values, owner = values[several], owner[several]
    if not len(values):
        return out
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    for first in range(0, int(column[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), column[b - 1] - first + 1), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        out += held @ held.T
    return out


def first_reachable(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that can be reached from it."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def linked_texts(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the texts of one block, or of two blocks with each other.

    Returns for every text with links their number, and a text of the same class (``a``).
    Pairs that also share an earlier band are left to that one.
    """

    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("ngrams").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        shared = shared_values(sets).astype(float)
        linked = shared / (sizes[:, None] + sizes - shared) >= similarity
        linked &= shared_values([np.array(x, np.int64) for x in group.column("earlier").to_pylist()]) == 0
        if group.column("low")[0] != group.column("high")[0]:
            block = group.column("block").to_numpy()
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        found = np.flatnonzero(linked.any(axis=1))
        copies = group.column("copy")
        return pa.table({"a": copies.take(pa.array(first_reachable(linked)[found])), "b": copies.take(pa.array(found)),
                         "links": pa.array(linked.sum(axis=1)[found], pa.int64())})

    return run


def components(links: DataFrame) -> DataFrame:
    """(node, label) for all nodes of the links (a, b): the smallest node that can be reached.

    Every step takes the smallest label next door, then that label's own label, so
    long chains close in a logarithmic number of steps.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = saved(labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels")
        ahead = lower.select(F.col("node").alias("via"), F.col("label").alias("further"))
        jumped = saved(lower.join(ahead, F.col("label") == F.col("via")).select("node", F.col("further").alias("label"), (F.col("further") != F.col("old")).alias("changed")), "labels")
        labels = jumped.select("node", "label")
        if jumped.filter("changed").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH,
                    similarity: float = SIMILARITY, recall: float = 0.9995, block: int = BLOCK) -> DataFrame:
    """One row per document: ``id``, ``copy`` (digest of its text), ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id among all documents joined by equal texts or by links of
    at least ``similarity``; ``n_links`` counts the other texts that are at least so similar.
    A pair of just this similarity is found with probability ``recall``, a closer one more
    surely. Equal texts are one text, so copies aren't expanded into pairs. A null text
    is in a class of its own. Texts without words are alike only if equal. Repeated
    rows get equal answers.
    """
    bands = bands_needed(similarity, recall)
    rows = saved(documents.select(F.col(key).alias("id"), F.unhex(F.md5(text)).alias("copy"), bands_of(F.col(text), width, bands).alias("bands")), "bands")
    texts = saved(rows.filter("copy IS NOT NULL").groupBy("copy").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "texts")
    members = texts.select("copy", "first_id", F.explode("bands").alias("band"))
    # bands with the same texts give the same pairs, so one of them is enough
    digests = [F.bit_xor(F.xxhash64("copy", F.lit(i))).alias(f"digest{i}") for i in (0, 1)]
    shared = (members.groupBy("band").agg(F.count("*").alias("n"), *digests).filter("n > 1")
              .groupBy("n", "digest0", "digest1").agg(F.min("band").alias("shared")).select("shared", "n"))
    wanted = (members.join(shared, F.col("band") == F.col("shared")).groupBy(F.col("copy").alias("wanted"), F.col("first_id").alias("wanted_id"))
              .agg(F.collect_list(F.struct("band", "n")).alias("shared")))
    sets = (documents.select(F.col(key).alias("id"), F.unhex(F.md5(text)).alias("copy"), F.col(text).alias("text"))
            .join(wanted, F.col("id").eqNullSafe(F.col("wanted_id")) & (F.col("copy") == F.col("wanted")))
            .dropDuplicates(["copy"]).select("copy", "shared", ngram_set(F.col("text"), width).alias("ngrams")))
    blocks = F.ceil(F.col("in.n") / block)
    placed = (sets.select("copy", "ngrams", F.col("shared.band").alias("all"), F.explode("shared").alias("in"))
              .select("copy", "ngrams", F.col("in.band").alias("band"), F.filter("all", lambda x: x < F.col("in.band")).alias("earlier"),
                      F.pmod(F.xxhash64("copy", "in.band"), blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
              .select("copy", "ngrams", "band", "earlier", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = saved(placed.groupBy("band", "low", "high").applyInArrow(linked_texts(similarity), "a binary, b binary, links long"), "found")
    labels = components(found.select("a", "b"))
    partners = found.groupBy(F.col("b").alias("linked")).agg(F.sum("links").alias("links"))
    labelled = (texts.select("copy", "first_id").join(labels, F.col("copy") == F.col("node"), "left")
                .join(partners, F.col("copy") == F.col("linked"), "left")
                .select("copy", "first_id", F.coalesce("label", "copy").alias("label"), F.coalesce("links", F.lit(0)).alias("links")))
    lowest = labelled.groupBy(F.col("label").alias("of")).agg(F.min("first_id").alias("class"))
    classes = labelled.join(lowest, F.col("label") == F.col("of")).select(F.col("copy").alias("text_copy"), "class", "links")
    return rows.join(classes, F.col("copy") == F.col("text_copy"), "left").select(
        "id", "copy", F.coalesce("class", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))


def keep_one_of_each(documents: DataFrame, text: str = "text", key: str = "doc_id", **options: float) -> DataFrame:
    """The documents without near duplicates: of every class, the one with the smallest id stays, once."""
    first = near_duplicates(documents, text, key, **options).filter(F.col("id").eqNullSafe(F.col("class_id"))).select(
        F.col("id").alias("kept_id"), F.col("copy").alias("kept_copy")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.unhex(F.md5(text)).alias("copy"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("kept_id")) & F.col("copy").eqNullSafe(F.col("kept_copy")), "leftsemi")
    return kept.dropDuplicates(["id", "copy"]).select("row.*")
