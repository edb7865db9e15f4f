"""Exact removal of repeated 100-byte strings, from suffixes sorted at sampled places.

Sorting every suffix of a corpus is out of reach, so only some are sorted. In each
string of 100 bytes the piece with the smallest hash is its anchor; equal strings have
equal anchors. Spark sorts the anchors, on disk where memory ends, and what is found
for an anchor is induced for the whole run of strings around it. Only where
runs share an anchor but differ are their strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.tables import BASE, BYTE_VALUES, mix64, powers, saved, text_chunks

LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 36
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LOW = np.uint64(0xFFFFFFFF)
#: ``shape``: 128 times the further starts of a run, plus the way from its first start to the anchor; below 0 if it is known to be repeated.
RUNS = "anchor long, run long, doc long, copy int, first int, shape int"
JUDGED = "doc long, copy int, first int, last int, anchor long, place int, repeated boolean"
#: Strings of one run whose distances from the anchor differ by less than this are compared in one place.
STRIDE = 16


class Hashes:
    """Hashes of any stretches of a byte array, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(len(data))))
        self.inverse = np.full(len(data) + 1, INVERSE)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text number, first start in the text, shape, anchor hash, hash of the whole run."""
    inside = np.zeros(len(data) + 1, np.int64)
    long_enough = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long_enough], 1)
    np.add.at(inside, offsets[1:][long_enough] - LENGTH + 1, -1)
    places = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(places):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = Hashes(data)
    pieces = np.arange(len(data) - ANCHOR + 1)
    least = (hashes.of(pieces, pieces + ANCHOR) & ~LOW) | pieces.astype(np.uint64)
    wanted = LENGTH - ANCHOR + 1
    span = 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchors = (least[places] & LOW).astype(np.int64)
    begins = np.append(0, np.flatnonzero(np.diff(anchors)) + 1)
    first, last, anchor = places[begins], places[np.append(begins[1:], len(places)) - 1], anchors[begins]
    text = np.searchsorted(offsets, first, side="right") - 1
    shape = (last - first) * 128 + anchor - first
    return text, first - offsets[text], shape, hashes.of(anchor, anchor + ANCHOR), mix64(hashes.of(first, last + LENGTH) + shape.astype(np.uint64))


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of a batch of documents. Of equal runs only the first goes on; the others are marked as repeated at once."""
    for batch in batches:
        docs, copies, seen, parts = batch.column("doc").to_numpy(), batch.column("copy").to_numpy(), 0, []
        for data, offsets in text_chunks(batch.column("text")):
            text, *rest = anchored_runs(data, offsets)
            parts.append((text + seen, *rest))
            seen += len(offsets) - 1
        if not parts:
            continue
        text, first, shape, anchor, run = (np.concatenate(x) for x in zip(*parts, strict=True))
        doc, copy, run = docs[text], copies[text], run.view(np.int64)
        order = np.lexsort((first, copy, doc, run, anchor))
        repeated = np.zeros(len(order), bool)
        repeated[order[1:]] = (run[order[1:]] == run[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
        # a repeated run needs no comparison: it is spread evenly instead of following its anchor
        anchor[repeated] = mix64(anchor[repeated] + doc[repeated].astype(np.uint64) * BASE)
        shape[repeated] = -1 - shape[repeated]
        columns = (anchor.view(np.int64), run, doc, copy, first.astype(np.int32), shape.astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "run", "doc", "copy", "first", "shape"])


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor, run and place: the repeated ones, and those whose anchor also stands in another run (``repeated`` false)."""
    names = ["anchor", "run", "doc", "copy", "first", "shape"]
    kept = None

    def judged(x: dict[str, np.ndarray]) -> pa.RecordBatch:
        again = x["shape"] < 0
        shape = np.where(again, -1 - x["shape"], x["shape"])
        new_anchor, new_run = np.ones(len(again), bool), np.ones(len(again), bool)
        new_anchor[1:] = x["anchor"][1:] != x["anchor"][:-1]
        new_run[1:] = new_anchor[1:] | (x["run"][1:] != x["run"][:-1])
        several = np.bincount(np.cumsum(new_anchor) - 1, new_run)[np.cumsum(new_anchor) - 1] > 1
        repeated = again | ~new_run
        out = repeated | several
        columns = (x["doc"], x["copy"], x["first"], x["first"] + shape // 128, x["anchor"], x["first"] + shape % 128, repeated)
        return pa.RecordBatch.from_arrays([pa.array(v[out]) for v in columns], names=["doc", "copy", "first", "last", "anchor", "place", "repeated"])

    for batch in batches:
        x = {n: batch.column(n).to_numpy() for n in names}
        if kept is not None:
            x = {n: np.concatenate([kept[n], x[n]]) for n in names}
        if not len(x["anchor"]):
            continue
        # the last anchor may go on in the next batch
        cut = int(np.searchsorted(x["anchor"], x["anchor"][-1]))
        kept = {n: v[cut:] for n, v in x.items()}
        if cut:
            yield judged({n: v[:cut] for n, v in x.items()})
    if kept is not None and len(kept["anchor"]):
        yield judged(kept)


def string_hashes(n_groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of all strings of the given runs. Equal strings lie equally far from equal anchors and so meet in one group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, copies, runs, seen = batch.column("doc").to_pylist(), batch.column("copy").to_pylist(), batch.column("runs").to_pylist(), 0
            rows = []
            for data, offsets in text_chunks(batch.column("text")):
                hashes = Hashes(data)
                for i, offset in enumerate(offsets[:-1], seen):
                    for r in runs[i]:
                        starts = np.arange(r["first"], r["last"] + 1)
                        found = hashes.of(starts + offset, starts + offset + LENGTH)
                        strides = (r["place"] - starts) // STRIDE
                        for stride in range(strides[-1], strides[0] + 1):
                            own = np.flatnonzero(strides == stride)
                            group = (r["anchor"] // 8 + stride * 0x9E3779B1) % n_groups
                            rows.append((group, docs[i], copies[i], int(starts[own[0]]), found[own].tobytes()))
                seen += len(offsets) - 1
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["group", "doc", "copy", "first", "hashes"])

    return run


def repeated_strings(group: pa.Table) -> pa.Table:
    """The starts of all strings of a group that occurred before, as runs."""
    hashes = [np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()]
    lengths = np.array([len(x) for x in hashes])
    doc, copy, first = (np.repeat(group.column(n).to_numpy(), lengths) for n in ("doc", "copy", "first"))
    start = first + np.arange(len(first)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.concatenate(hashes)
    order = np.lexsort((start, copy, doc, found))
    again = np.zeros(len(order), bool)
    again[order[1:]] = found[order[1:]] == found[order[:-1]]
    doc, copy, start = doc[again], copy[again], start[again]
    breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(doc) != 0) | (np.diff(copy) != 0))
    begins, ends = (np.append(0, breaks + 1), np.append(breaks, len(start) - 1)) if len(start) else (np.zeros(0, int),) * 2
    return pa.table({"doc": doc[begins], "copy": copy[begins], "first": start[begins].astype(np.int32), "last": start[ends].astype(np.int32)})


def cut_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Each text as bytes without its spans, given as {first, last} starts of repeated strings."""
    rows = []
    for text, runs in zip(texts, spans, strict=True):
        data = (text or "").encode()
        if runs is None or not len(runs):
            rows.append((len(data), 0, 0, data))
            continue
        change = np.zeros(len(data) + 2, np.int64)
        np.add.at(change, [r["first"] for r in runs], 1)
        np.add.at(change, [r["last"] + LENGTH for r in runs], -1)
        gone = np.cumsum(change)[: len(data)] > 0
        n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        rows.append((len(data), int(gone.sum()), n_spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``id``, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    A byte goes if a string of 100 bytes over it also starts earlier: in a document with
    a smaller whole-number id, or further up in the same one. Strings never cross
    documents and are judged on the input. A null text is empty; shorter texts stay
    whole. Null ids come first. Rows of equal id and text are one document and lose the same bytes.
    """
    nowhere = F.lit(-(2**63))
    texts = documents.select(F.coalesce(F.col(key).cast("long"), nowhere).alias("doc"), F.hash(text).alias("copy"), F.col(text).alias("text"))
    runs = texts.filter(F.octet_length("text") >= LENGTH).mapInArrow(find_runs, RUNS)
    runs = runs.repartition("anchor").sortWithinPartitions("anchor", "run", "doc", "copy", "first")
    judged = saved(runs.mapInArrow(compare_runs, JUDGED), "runs")

    asked = judged.filter("NOT repeated")
    n_groups = asked.count() // 2000 + 1
    asked = asked.groupBy(F.col("doc").alias("d"), F.col("copy").alias("c")).agg(F.collect_list(F.struct("first", "last", "anchor", "place")).alias("runs"))
    same = (F.col("doc") == F.col("d")) & (F.col("copy") == F.col("c"))
    # Both joins deal out the same columns of the texts by the same key, so Spark shuffles the texts once.
    strings = texts.join(asked, same).select("doc", "copy", "text", "runs").mapInArrow(
        string_hashes(n_groups), "group long, doc long, copy int, first int, hashes binary")
    later = strings.groupBy("group").applyInArrow(repeated_strings, "doc long, copy int, first int, last int")
    spans = judged.filter("repeated").select("doc", "copy", "first", "last").union(later)
    spans = spans.groupBy(F.col("doc").alias("d"), F.col("copy").alias("c")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = F.pandas_udf(cut_spans, "n_bytes long, n_removed long, n_spans long, kept binary")
    found = texts.join(spans, same, "left").select("doc", cut("text", "spans").alias("cut"))
    return found.select(F.nullif("doc", nowhere).alias("id"), "cut.*")
