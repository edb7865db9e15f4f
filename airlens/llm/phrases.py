"""Phrases whose words occur together far more often than their parts suggest.

Phrases grow by one word at a time: two frequent phrases that overlap in all but one word make a
candidate. In each turn the most frequent phrases so far get ranks. Pairs of ranked ones are
counted in tiles of a table that is addressed by both ranks directly; tiles with few pairs, and
all pairs with an unranked part, are sorted and counted instead. Pairs that prove frequent are
ranked anew for the next turn.

What every task holds has a fixed size: a table of the ranks, and a bit for each frequent phrase,
which may let some rare ones through but never hides a frequent one. Counts are added up by
Spark, exactly and whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from airlens.llm.tables import BASE, LOWER_BYTE_VALUES, mix64, powers, saved, text_chunks

LONGEST = 5
LEAST_COUNT = 100
#: Ranks on one side of a tile.
TILE = 1024
#: Places of the table of ranks, a power of two. A phrase whose place is taken by a more frequent one has no rank.
PLACES = 1 << 17
#: Bits that say which phrases are frequent, a power of two.
BITS = 1 << 27
#: Words whose pairs are counted together before they are handed to Spark.
WORDS = 1 << 21
#: 0 for letters and the like, 1 for blanks, 2 for characters that end a piece of text.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: first byte, end, 64-bit hash (A-Z as a-z), and the number of the piece they stand in."""
    kind = KIND[data]
    inside = kind == 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(inside & np.append(True, ~inside[:-1] | edge[1:-1])[: len(data)])
    ends = np.flatnonzero(inside & np.append(~inside[1:] | edge[1:-1], True)[: len(data)]) + 1
    if not len(begins):
        return begins, ends, np.zeros(0, np.uint64), begins
    lengths = ends - begins
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    hashes = mix64(np.add.reduceat(LOWER_BYTE_VALUES[data[inside]] * powers(int(lengths.max()))[at], starts))
    pieces = np.cumsum((kind == 2) + edge[:-1].astype(np.int64))[begins]
    return begins, ends, hashes, pieces


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of the phrase that two overlapping phrases make."""
    return mix64(left * BASE + right)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """``words_of`` for the texts of rows (text, seed), and the seed of every word's language."""
    for batch in batches:
        seeds, first = batch.column("seed").to_numpy().view(np.uint64), 0
        for data, offsets in text_chunks(batch.column("text")):
            begins, ends, hashes, pieces = words_of(data, offsets)
            seed = seeds[first : first + len(offsets) - 1][np.searchsorted(offsets, begins, side="right") - 1]
            first += len(offsets) - 1
            yield data, begins, ends, hashes, pieces, seed


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (seed, name, word, n): the words of each language."""
    for data, begins, ends, hashes, _, seed in _batches(batches):
        names, first, counts = np.unique(mix64(hashes ^ seed), return_index=True, return_counts=True)
        whole = data.tobytes()
        words = [whole[a:b].lower() for a, b in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(seed[first].view(np.int64)), pa.array(names.view(np.int64)),
                                          pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], names=["seed", "name", "word", "n"])


def _place(names: np.ndarray, places: int) -> np.ndarray:
    """The place of each name in a table of ranks: its first bits."""
    return names >> np.uint64(65 - places.bit_length())


@dataclass(frozen=True)
class Frequent:
    """The frequent phrases of one length, in a fixed amount of memory."""

    bits: np.ndarray
    #: By place: the name that holds it, and its rank.
    names: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> Frequent:
        """From rows (name, n). Only the bits and the most frequent names reach the driver."""
        bits = np.zeros(BITS // 64, np.int64)
        place = F.col("name").bitwiseAND(BITS - 1)
        found = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(name & 63 AS INT))")).alias("bits")).toArrow()
        bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        top = phrases.orderBy(F.desc("n"), "name").limit(PLACES // 2).select("name").toArrow().column("name").to_numpy().view(np.uint64)
        names, ranks = np.zeros(PLACES, np.uint64), np.full(PLACES, -1, np.int32)
        places, first = np.unique(_place(top, PLACES), return_index=True)
        names[places], ranks[places] = top[first], np.argsort(np.argsort(first))
        return cls(bits.view(np.uint64), names, ranks)

    def has(self, names: np.ndarray) -> np.ndarray:
        at = names & np.uint64(BITS - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    def rank(self, names: np.ndarray) -> np.ndarray:
        """The rank of each name, -1 without one."""
        place = _place(names, len(self.names))
        return np.where(self.names[place] == names, self.ranks[place], -1)


def count_pairs(left: np.ndarray, right: np.ndarray, frequent: Frequent) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Different pairs of names with their counts."""
    a, b = frequent.rank(left), frequent.rank(right)
    ranked = (a >= 0) & (b >= 0)
    names = np.zeros(frequent.ranks.max() + 1, np.uint64)
    names[frequent.ranks[frequent.ranks >= 0]] = frequent.names[frequent.ranks >= 0]
    side = len(names) // TILE + 1
    a, b = a[ranked].astype(np.int64), b[ranked].astype(np.int64)
    tile = a // TILE * side + b // TILE
    within = a % TILE * TILE + b % TILE
    sizes = np.bincount(tile, minlength=side * side)
    dense = sizes >= TILE * TILE // 16
    for number in np.flatnonzero(dense):
        counts = np.bincount(within[tile == number], minlength=TILE * TILE)
        found = np.flatnonzero(counts)
        yield names[number // side * TILE + found // TILE], names[number % side * TILE + found % TILE], counts[found]
    sparse = ~dense[tile]
    cells, counts = np.unique(tile[sparse] * TILE * TILE + within[sparse], return_counts=True)
    number, found = cells // (TILE * TILE), cells % (TILE * TILE)
    yield names[number // side * TILE + found // TILE], names[number % side * TILE + found % TILE], counts
    left, right = left[~ranked], right[~ranked]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(left)])
    yield left[first], right[first], np.diff(np.append(first, len(left)))


def pair_counter(length: int, frequent: Frequent):
    """Counts, for mapInArrow, the overlapping pairs of frequent phrases of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lefts, rights, held = [], [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            for left, right, n in count_pairs(np.concatenate(lefts), np.concatenate(rights), frequent):
                yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], names=["left", "right", "n"])

        for _, _, _, hashes, pieces, seed in _batches(batches):
            names = mix64(hashes ^ seed)
            for _ in range(length - 1):
                names = joined(names[:-1], names[1:])
            common = frequent.has(names)
            at = np.flatnonzero(common[:-1] & common[1:] & (pieces[: max(len(pieces) - length, 0)] == pieces[length:]))
            lefts.append(names[at])
            rights.append(names[at + 1])
            held += len(at)
            if held >= WORDS:
                yield from counted()
                lefts, rights, held = [], [], 0
        if held:
            yield from counted()

    return run


@F.arrow_udf(LongType())
def _name(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(joined(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)).view(np.int64))


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """Word totals (lang, total), and for each length the frequent phrases.

    Of rows (text, lang, seed), a phrase has: name, lang, words, n, and the counts of its
    beginnings (``heads``) and endings (``tails``), shortest first; from two words on also the
    names of its ``left`` and ``right`` part, which lack one word.
    """
    langs = texts.select("lang", "seed").distinct()
    words = saved(texts.select("text", "seed").mapInArrow(count_words, "seed long, name long, word string, n long")
                  .groupBy("seed", "name", "word").agg(F.sum("n").alias("n")), "words")
    # Written to a file of known size: Spark broadcasts it if it is small, so that no language's phrases meet in one task.
    totals = saved(words.groupBy("seed").agg(F.sum("n").alias("total")).join(langs, "seed").select("lang", "total"), "word_totals")
    none = F.array().cast("array<long>")
    levels = [saved(words.where(F.col("n") >= least).join(langs, "seed").select(
        "name", "lang", F.array("word").alias("words"), "n", none.alias("heads"), none.alias("tails")), "phrases")]
    for length in range(1, longest):
        shorter = levels[-1]
        if shorter.isEmpty():
            break
        pairs = (texts.select("text", "seed").mapInArrow(pair_counter(length, Frequent.of(shorter)), "left long, right long, n long")
                 .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        head = shorter.select(F.col("name").alias("left"), "lang", "words", F.array_append("heads", F.col("n")).alias("heads"))
        tail = shorter.select(F.col("name").alias("right"), F.element_at("words", -1).alias("last"), F.array_append("tails", F.col("n")).alias("tails"))
        levels.append(saved(pairs.join(head, "left").join(tail, "right").select(
            _name("left", "right").alias("name"), "lang", F.array_append("words", F.col("last")).alias("words"), "n", "heads", "tails", "left", "right"), "phrases"))
    return totals, levels


def _lowest_cut(n: Column, total: Column, heads: Column, tails: Column) -> Column:
    """The cut (score, k, l, r) with the lowest score, of those the one after the fewest words."""
    exact = "decimal(19,0)"
    parts = F.size(heads)

    def score(k: Column) -> Column:
        l, r = F.element_at(heads, k), F.element_at(tails, parts + 1 - k)
        return F.struct(F.call_function("div", F.lit(1000).cast("decimal(4,0)") * n.cast(exact) * total.cast(exact), l.cast(exact) * r.cast(exact)).alias("score"),
                        k.alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), parts), score))


def mine_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to ``longest`` words of one piece of text (A-Z as a-z; pieces end at line breaks and
    at ``.,;:!?``) and occurs ``a`` times, at least ``least``. It is cut in two where the score
    1000 * a * n / (l * r), rounded down, is lowest; l and r are how often the parts occur, n the words
    of the language. A phrase that occurs only within a longer one is left out. Ties in score go to the
    more frequent phrase, then to the first in byte order.

    A null language is ``und``; null and empty texts have no words. Repeated rows count as
    often as they stand in the table. Other columns are ignored.
    """
    named = F.coalesce(F.col(lang), F.lit("und"))
    texts = documents.select(F.col(text).alias("text"), named.alias("lang"), F.xxhash64(named).alias("seed"))
    totals, levels = frequent_phrases(texts, longest, least)
    if len(levels) == 1:
        return documents.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    phrases = None
    for phrase, longer in zip(levels[1:], [*levels[2:], None], strict=True):
        rows = phrase.select("name", "lang", "words", "n", "heads", "tails")
        if longer is not None:
            inside = longer.select(F.explode(F.array("left", "right")).alias("part"), F.col("n").alias("within")).groupBy("part").agg(F.max("within").alias("within"))
            rows = rows.join(inside, F.col("name") == F.col("part"), "left").where("within IS NULL OR within < n").drop("part", "within")
        phrases = rows if phrases is None else phrases.union(rows)
    cut = _lowest_cut(F.col("n"), F.col("total"), F.col("heads"), F.col("tails"))
    scored = phrases.join(totals, "lang").withColumn("cut", cut).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.col("total").alias("n"), "cut")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
