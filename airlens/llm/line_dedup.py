"""Removing passages that repeat across documents, by windows of lines and of sentences.

Every run of three consecutive lines is hashed, and every run of at least three
sentences and twenty words, wherever its lines break. A window seen before, in an
earlier document or further up, is a repeat, and what it covers goes. Overlapping
windows merge, so a long repeated passage disappears as a whole while lines that are
merely common stay.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from airlens.llm.repeated_bytes import Hashes
from airlens.llm.tables import IS_WORD_BYTE, mix64, powers, saved, text_chunks

WINDOW = 3
#: The least number of words in a window of sentences that aren't whole lines.
WORDS = 20
#: Bytes of text whose windows are formed at once, which bounds the memory of a worker.
CHUNK_BYTES = 1 << 18
SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
BLANKS = b" \t\x0b\x0c\r"
REST_OF_LINE = re.compile(rb"[ \t\x0b\x0c\r]*(\n?)")


def windows_of(data: np.ndarray, offsets: np.ndarray, window: int, words: int) -> tuple[np.ndarray, ...]:
    """All windows of the texts: text number, first byte and end in the text, hash of the sentences."""
    inside = IS_WORD_BYTE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    ends[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(begins):
        return (np.zeros(0, np.int64),) * 4
    text, line = np.searchsorted(offsets, begins, side="right") - 1, np.cumsum(data == 10)[begins]
    new_line = np.append(True, (np.diff(text) != 0) | (np.diff(line) != 0))
    first = np.flatnonzero(new_line | np.append(True, np.isin(data[ends[:-1] - 1], SENTENCE_ENDS)))
    n, text = len(first), text[first]
    before = np.append(first, len(begins))
    begin, end = begins[first], ends[before[1:] - 1]
    # the shortest windows from every sentence on and up to every sentence, so that both ends of a passage are covered
    at = np.arange(n)
    lines = np.append(np.flatnonzero(new_line[first]), n)
    start = np.concatenate([at, np.minimum(np.searchsorted(before, before[1:] - words, side="right") - 1, at + 1 - window), lines[:-window]])
    stop = np.concatenate([np.maximum(np.searchsorted(before, before[:-1] + words), at + window), at + 1, lines[window:]])
    possible = (start >= 0) & (stop <= n)
    start, stop = np.divmod(np.unique(start[possible] * (n + 1) + stop[possible]), n + 1)
    whole = text[start] == text[stop - 1]
    start, stop = start[whole], stop[whole]
    hashes = Hashes(data)
    sums = np.append(np.uint64(0), np.cumsum(hashes.of(begin, end) * powers(n)))
    own = offsets[text[start]]
    return text[start], begin[start] - own, end[stop - 1] - own, mix64((sums[stop] - sums[start]) * hashes.inverse[start])


def passages(text: Column, window: int, words: int) -> Column:
    """An array of a text's windows: first byte ``at``, end ``through`` and hash ``window``."""

    @F.arrow_udf("array<struct<at:int,through:int,window:long>>")
    def found(texts: pa.Array) -> pa.Array:
        parts = []
        for data, offsets in text_chunks(texts, CHUNK_BYTES):
            number, at, through, hashes = windows_of(data, offsets, window, words)
            fields = [pa.array(at.astype(np.int32)), pa.array(through.astype(np.int32)), pa.array(hashes.astype(np.uint64).view(np.int64))]
            ends = np.searchsorted(number, np.arange(len(offsets))).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["at", "through", "window"])))
        kind = pa.list_(pa.struct({"at": pa.int32(), "through": pa.int32(), "window": pa.int64()}))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return found(text)


def without(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left without the byte ranges and the line breaks of lines that go whole, and the number of lines that lost text."""
    merged: list[list[int]] = []
    for at, through in sorted(ranges):
        if merged and (at <= merged[-1][1] or data[merged[-1][1] : at].isspace()):
            merged[-1][1] = max(merged[-1][1], through)
        else:
            merged.append([at, through])
    parts, seen, lines = [], 0, set()
    for at, through in merged:
        first = data.count(b"\n", 0, at)
        lines.update(range(first, first + data.count(b"\n", at, through) + 1))
        head = data[seen:at].rstrip(BLANKS)
        seen = through
        if not head or head.endswith(b"\n"):
            rest = REST_OF_LINE.match(data, through)
            seen = rest.end()
            if seen == len(data) and not rest[1]:
                head = head[:-1]
        parts.append(head)
    return b"".join(parts) + data[seen:], len(lines)


@F.arrow_udf(StructType().add("text", StringType()).add("n_removed", IntegerType()))
def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """``without`` for every text that has ranges."""
    found = [(None, 0) if r is None else without(t.encode(), [(x["at"], x["through"]) for x in r])
             for t, r in zip(texts.to_pylist(), ranges.to_pylist(), strict=True)]
    left = pa.array([x[0] for x in found], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([left, pa.array([x[1] for x in found], pa.int32())], ["text", "n_removed"])


def repeated_passages(documents: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW, words: int = WORDS) -> DataFrame:
    """(doc, copy, ranges): the byte ranges of all windows that occur earlier, by id, then text hash, then place.

    A document is known by its id and a hash of its text.
    """
    windows = saved(documents.select(F.col(key).alias("doc"), F.xxhash64(text).alias("copy"), F.explode(passages(F.col(text), window, words)).alias("w"))
                    .select("doc", "copy", "w.at", "w.through", "w.window"), "all_windows")
    # most windows occur once: they are ruled out by their hashes alone, before any places are compared
    several = saved(windows.groupBy(F.col("window").alias("seen")).count().filter("count > 1").select("seen"), "windows")
    again = saved(windows.join(several, F.col("window") == F.col("seen")).select("doc", "copy", "at", "through", "window"), "windows")
    place = F.struct(F.col("doc"), F.col("copy"), F.col("at"))
    firsts = saved(again.groupBy(F.col("window").alias("seen")).agg(F.min(place).alias("first")), "windows")
    later = again.join(firsts, F.col("window") == F.col("seen")).filter(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc", "copy").agg(F.collect_set(F.struct("at", "through")).alias("ranges"))


def remove_repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW, words: int = WORDS) -> DataFrame:
    """All columns with the repeats cut from ``text``: struct ``row``, and ``n_lines`` and ``n_removed``, the lines that lost text.

    A window is a run of ``window`` lines, or of at least ``window`` sentences and ``words``
    words. Sentences end with a line or with a word that ends in a full stop, exclamation or
    question mark. They are compared without surrounding spaces; blank lines count in no
    window and go only inside a removed passage. Empty and null texts stay as they are.
    Rows with equal id and text are one document and lose the same passages; a document
    never loses the first place where a window occurs.
    """
    ranges = repeated_passages(documents, text, key, window, words)
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("k"), F.xxhash64(text).alias("c"))
    joined = rows.join(ranges, F.col("k").eqNullSafe(F.col("doc")) & (F.col("c") == F.col("copy")), "left")
    old = F.col("row")[text]
    # marked so that a filter on the result doesn't cut every text a second time
    left = joined.withColumn("left", cut.asNondeterministic()(F.when(F.col("ranges").isNotNull(), old), F.col("ranges")))
    return left.select(
        F.col("row").withField(f"`{text}`", F.when(F.col("ranges").isNull(), old).otherwise(F.col("left.text"))).alias("row"),
        F.size(F.split(F.coalesce(old, F.lit("")), "\n")).alias("n_lines"), F.col("left.n_removed").alias("n_removed"))
