"""I-Match fingerprints: hashes of a document's terms under many random lexicons.

Terms within a band of document frequency are kept. Each random lexicon holds one or
two of a document's terms, so a change to a text alters the hashes of only those
lexicons that hold a changed term, and the share of equal hashes tells how alike two
texts are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.tables import SPACES

#: The band: terms that one document in 5 to one in 500 holds, inverse document frequencies of 1.6 to 6.2.
COMMONEST, RAREST = 0.2, 0.002
#: Two texts are compared by their terms in the band if both have this many, else by all their terms: fewer don't tell texts apart.
LEAST_TERMS = 5
#: Terms of the band are known by this many bits of their hash.
LEXICON_BITS = 20
#: Random lexicons for each of two lexicon sizes: LEXICONS of each of DRAWS independent draws.
DRAWS, LEXICONS = 4, 8
#: Draws for the lexicons over all terms.
WHOLE_DRAWS = 2


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text; a null text has none."""
    words = F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), SPACES, " " * len(SPACES)), " ")
    return F.transform(F.array_distinct(F.filter(words, lambda w: w != "")), lambda w: F.xxhash64(w))


def band_terms(documents: DataFrame, text: str = "text") -> np.ndarray:
    """A bit for every term hash prefix, set if a term with it lies in the band.

    The band is a share of all documents, so the number of its terms doesn't grow with
    their number, and the table has a fixed size of 2**LEXICON_BITS bits.
    """
    n = documents.count()
    counts = documents.select(F.explode(distinct_terms(F.col(text))).alias("term")).groupBy("term").count()
    slot = F.shiftrightunsigned("term", 64 - LEXICON_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = (counts.filter(F.col("count").between(RAREST * n, COMMONEST * n))
             .groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")))
    table = np.zeros(1 << LEXICON_BITS - 6, np.int64)
    for row in words.collect():
        table[row["word"]] = row["bits"]
    return table


def with_fingerprint(documents: DataFrame, text: str, band: np.ndarray, to: str) -> DataFrame:
    """Adds column ``to``: sections of hashes, one for each random lexicon, after the kind and size of the lexicons.

    Every text has two sections over all its terms (``all``), and two over its terms in the band (``band``)
    if there are LEAST_TERMS of them. One without words has empty hashes.
    """
    slot = lambda t: F.shiftrightunsigned(t, 64 - LEXICON_BITS)
    in_band = lambda t: F.getbit(F.get(F.lit(band), F.shiftright(slot(t), 6).cast("int")), (slot(t) % 64).cast("int")) == 1
    staged = documents.withColumn("_all", F.sort_array(distinct_terms(F.col(text)))).withColumn("_band", F.filter("_all", in_band))
    level = lambda terms: F.floor(F.log2(F.greatest(F.size(terms), F.lit(1)))).cast("int")
    staged = staged.withColumns({"_all_level": level("_all"), "_band_level": level("_band")})
    sections, made = [], ["_all", "_band", "_all_level", "_band_level"]
    for terms, draws in (("band", DRAWS), ("all", WHOLE_DRAWS)):
        for larger in (0, 1):
            drawn = f"_{terms}_drawn{larger}"
            made.append(drawn)
            staged = staged.withColumn(drawn, F.concat(*[_drawn(f"_{terms}", draw, larger) for draw in range(draws)]))
            section = F.concat_ws(",", F.concat(F.lit(terms), (F.col(f"_{terms}_level") + larger).cast("string")), _hashes(drawn, draws))
            sections.append(F.when(F.size("_band") >= LEAST_TERMS, section) if terms == "band" else section)
    return staged.withColumn(to, F.concat_ws(";", *sections)).drop(*made)


def _drawn(terms: str, draw: int, larger: int) -> Column:
    """(lexicon, term) for the terms that fall into the first of the 2**level lexicons of a draw."""
    lexicons = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(f"{terms}_level") + larger)
    placed = F.transform(terms, lambda t: F.struct(F.pmod(F.xxhash64(t, F.lit(draw)), lexicons).alias("lexicon"), t.alias("term")))
    return F.transform(F.filter(placed, lambda x: x["lexicon"] < LEXICONS),
                       lambda x: F.struct((x["lexicon"] + draw * LEXICONS).alias("lexicon"), x["term"].alias("term")))


def _hashes(drawn: str, draws: int) -> Column:
    """A short hash of the terms of each lexicon, comma-separated; nothing for a lexicon without any."""

    # the terms are handed to the inner function as its argument, which keeps Spark from computing them anew for each lexicon
    members = F.transform(F.array_repeat(drawn, draws * LEXICONS), lambda terms, number: F.filter(terms, lambda x: x["lexicon"] == number))
    code = lambda terms: F.when(F.size(terms) == 0, "").otherwise(F.lower(F.hex(F.shiftrightunsigned(F.xxhash64(terms), 48))))
    return F.array_join(F.transform(members, code), ",")


def likeness(left: Column, right: Column) -> Column:
    """The share of equal hashes among the lexicons of common kind and size that hold a term of either text; 1 for equal fingerprints.

    Lexicons over the band count if both fingerprints have them, those over all terms otherwise.
    """
    kind = F.when(left.startswith("band") & right.startswith("band"), "band").otherwise("all")
    both = F.flatten(F.transform(F.filter(F.split(left, ";"), lambda x: x.startswith(kind)), lambda x: F.flatten(F.transform(
        F.filter(F.split(right, ";"), lambda y: F.substring_index(y, ",", 1) == F.substring_index(x, ",", 1)),
        lambda y: F.slice(F.zip_with(F.split(x, ","), F.split(y, ","), lambda p, q: F.when((p == "") & (q == ""), None).otherwise((p == q).cast("int"))),
                          2, DRAWS * LEXICONS)))))
    counted = F.aggregate(F.filter(both, lambda x: x.isNotNull()), F.struct(F.lit(0).alias("same"), F.lit(0).alias("all")),
                          lambda total, x: F.struct((total["same"] + x).alias("same"), (total["all"] + 1).alias("all")),
                          lambda total: total["same"] / F.greatest(total["all"], F.lit(1)))
    return F.when(left == right, 1.0).otherwise(F.coalesce(counted, F.lit(0.0)))


def with_next(documents: DataFrame, key: str, columns: list[str], documents_per_block: int = 500, max_blocks: int = 10_000) -> DataFrame:
    """Adds the struct ``next``: ``columns`` of the document that follows by ``key``; after the last comes the first.

    Ids are cut into blocks at existing ids. A block is ordered by itself, with a copy
    of the next block's first document behind it, so no task orders all documents. Ids
    are whole numbers below 2**53; null ids come first and repeated ids in any order.
    """
    n_blocks = min(max(documents.count() // documents_per_block, 1), max_blocks)
    shares = [i / n_blocks for i in range(n_blocks)]
    found = documents.agg(F.min(key).alias("least"), F.percentile_approx(key, shares, 10 * n_blocks).alias("ids")).first()
    starts = sorted({x for x in (found["least"], *(found["ids"] or [])) if x is not None}) or [0]
    place = F.coalesce(F.col(key).cast("double"), F.lit(-math.inf))
    blocks = Bucketizer(splits=[-math.inf, *map(float, starts), math.inf], inputCol="_place", outputCol="_block")
    rows = blocks.transform(documents.withColumn("_place", place)).withColumn("_copy", F.lit(False))
    before = F.when(F.col("_block") == 1, F.array(F.lit(0.0), F.lit(float(len(starts))))).otherwise(F.array(F.col("_block") - 1))
    firsts = rows.filter(F.col(key).isin(starts)).withColumn("_block", F.explode(before)).withColumn("_copy", F.lit(True))
    order = Window.partitionBy("_block").orderBy("_copy", "_place")
    return (rows.unionByName(firsts).withColumn("next", F.lead(F.struct(*columns)).over(order))
            .filter(~F.col("_copy")).drop("_place", "_block", "_copy"))


def compare_with_edits(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of every text and of an edited text, whose second half comes from the start of the next document.

    Returns ``key``, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next. A null text is empty. Equal texts have equal fingerprints.
    Repeated rows each stay; an empty table gives no rows.
    """
    band = band_terms(documents, text)
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(rows, "text", band, "fingerprint"), "id", ["text", "fingerprint"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next.text", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.char_length("text")).withColumn("edited", edited)
    rows = rows.select("id", F.col("n_chars").cast("long"), "edited", "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"))
    rows = with_fingerprint(rows, "edited", band, "edited_fingerprint")
    return rows.select(
        F.col("id").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
