"""Packing tokenised documents into fixed-length training sequences.

Pieces of equal length are interchangeable, so the packing is solved once on the
histogram of lengths, which has at most ``capacity`` entries however many documents
there are. Dominance reduction first fixes every small set of lengths that no
other filling of a sequence can beat; best fit by decreasing length places the rest.
Every piece then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlens.llm.tables import saved

#: Words, and parts of words, that a worker remembers before it begins to forget those not met again.
REMEMBERED = 170_000
#: Texts whose unknown words are encoded together.
TOGETHER = 64
#: Parts of words in one call of the tokenizer.
PARTS = 500
#: Latin, Greek and Cyrillic letters and common punctuation, which all versions of Unicode put into the same classes.
SAME_CLASS = r"\x00-\u0377\u0384-\u0527\u1e00-\u1eff\u2010-\u2027"
#: Stands between words; those that contain it are encoded by themselves.
BETWEEN = "\0"
#: Stands between the ids of words: no id has these bytes.
NO_ID = b"\xff\xff\xff\xff"


class Memory:
    """Ids by text. Once ``recent`` is full, what isn't asked for again until it is full anew is forgotten."""

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def unknown(self, texts: set[str]) -> set[str]:
        """The texts to be learnt; ``recent`` then holds all others."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        missing = texts.difference(self.recent)
        again = {text: self.older[text] for text in missing if text in self.older}
        self.recent |= again
        return missing.difference(again)


class WordEncoder:
    """Token ids of whole texts, for tokenizers that never join characters across white space.

    Each distinct word is encoded once and remembered as bytes (little-endian, 32 bits an id). So are
    its parts (the runs that the tokenizer's own pattern finds in the normalised word), since
    new words often consist of known parts: the same letters with a comma, or in capitals.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known, self.parts = Memory(), Memory()
        settings = json.loads(self.tokenizer.to_str())
        ending = settings["model"].get("end_of_word_suffix")
        splits = [x["pattern"]["Regex"] for x in (settings["pre_tokenizer"] or {}).get("pretokenizers", []) if x["type"] == "Split"]
        self.pattern = regex.compile(splits[0]) if splits else None
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if ending and token.endswith(ending)]] = True
        special = [regex.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        # Without marked word ends, or with other rules for splitting, every word is encoded as it is.
        self.unusual = regex.compile("|".join([f"[^{SAME_CLASS}]", BETWEEN, *special]) if ending and len(splits) == 1 else "")
        self.normalizer = self.tokenizer.normalizer

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        texts = iter(texts)
        while group := [text.replace("\n", " ").split(" ") for text in islice(texts, TOGETHER)]:
            new = self.known.unknown({*chain.from_iterable(group)})
            unusual = self.unusual.search(" ".join(new))
            whole = [word for word in new if self.unusual.search(word)] if unusual else []
            self._encode_whole(whole)
            self._encode_parts(list(new.difference(whole)))
            for words in group:
                yield b"".join(map(self.known.recent.__getitem__, words))

    def _encode_whole(self, words: list[str]) -> None:
        """Learns each word as the tokenizer encodes it."""
        for word, code in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.known.recent[word] = np.array(code.ids, "<u4").tobytes()

    def _encode_parts(self, words: list[str]) -> None:
        """Learns words by the ids of their parts."""
        if not words:
            return
        found = self.pattern.findall(self.normalizer.normalize_str(f" {BETWEEN} ".join(words)))
        new = list(self.parts.unknown({*found} - {BETWEEN}))
        self.parts.recent[BETWEEN] = NO_ID
        if new:
            lines = [" ".join(new[i : i + PARTS]) for i in range(0, len(new), PARTS)]
            self.tokenizer.normalizer = None  # the parts are normalised
            codes = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            self.tokenizer.normalizer = self.normalizer
            ids = np.concatenate([np.array(x.ids, "<u4") for x in codes])
            bounds = np.append(0, 4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            code = ids.tobytes()
            self.parts.recent |= {part: code[a:b] for part, (a, b) in zip(new, pairwise(bounds), strict=True)}
        self.known.recent |= zip(words, b"".join(map(self.parts.recent.__getitem__, found)).split(NO_ID), strict=True)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece of at most ``capacity`` tokens; each document ends with token id 0.

    ``part`` and ``place`` number the pieces of each length within a task, so that
    a rank over all tasks needs no sort.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            texts = (x or "" for x in batch.column("text").to_pylist())
            for doc, ids in zip(batch.column("key").to_pylist(), encoder(tokenizer_path).encode(texts), strict=True):
                ids += b"\0\0\0\0"
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own), part, int(seen[len(own) // 4])))
                    seen[len(own) // 4] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema, strict=True)], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([
        ("doc_id", to_arrow_type(documents.schema[key].dataType)), ("piece", pa.int32()), ("start", pa.int64()),
        ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])
    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, place long")


@dataclass(frozen=True)
class Filling:
    """``copies`` sequences that each hold ``lengths``."""

    lengths: tuple[int, ...]
    copies: int


def dominant_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fixes fillings that dominate all others holding their longest piece, and takes them out of ``counts``.

    A piece that fits with no other stays alone. A partner that fills the sequence
    exactly can't be beaten. Where no two further pieces fit beside the longest, its
    largest fitting partner can't be beaten either. (Dominance criterion of Martello and Toth.)
    """
    fixed, sizes = [], sorted(n for n, c in counts.items() if c)

    def take(lengths: tuple[int, ...], copies: int) -> None:
        fixed.append(Filling(lengths, copies))
        for n in lengths:
            counts[n] -= copies
            if not counts[n]:
                del counts[n]
                sizes.pop(bisect_left(sizes, n))

    changed = True
    while changed:
        changed = False
        for longest in sizes[::-1]:
            while counts.get(longest):
                room = capacity - longest
                counts[longest] -= 1  # a piece is no partner of itself
                available = [n for n in sizes[: bisect_left(sizes, room + 1)] if counts[n]]
                counts[longest] += 1
                if not available:
                    take((longest,), counts[longest])
                    changed = True
                    continue
                partner = available[-1]
                smallest = available[0]
                second = smallest if counts[smallest] - (smallest == longest) > 1 else available[1] if len(available) > 1 else capacity
                if partner != room and smallest + second <= room:
                    break
                # Taking pieces out only makes the two smallest larger, so the argument holds for all copies.
                pairs = counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner])
                take((longest, partner), pairs)
                changed = True
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best fit by decreasing length, for all pieces of a length at once."""
    by_room: dict[int, list[list]] = {}
    rooms: list[int] = []

    def put(room: int, lengths: tuple[int, ...], copies: int) -> None:
        if room not in by_room:
            by_room[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        by_room[room].append([lengths, copies])

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                full, rest = divmod(left, each)
                if full:
                    put(capacity - each * length, (length,) * each, full)
                if rest:
                    put(capacity - rest * length, (length,) * rest, 1)
                break
            room = rooms[at]
            lengths, copies = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
                rooms.pop(at)
            used = min(copies, left)
            each = min(room // length, left // used)
            put(room - each * length, lengths + (length,) * each, used)
            left -= used * each
            if copies > used:
                put(room, lengths, copies - used)
    return [Filling(lengths, copies) for group in by_room.values() for lengths, copies in group]


def solve(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings that together hold exactly the counted lengths."""
    counts = {n: c for n, c in counts.items() if c}
    return dominant_fillings(counts, capacity) + best_fit(counts, capacity)


def places(fillings: list[Filling]) -> tuple[np.ndarray, ...]:
    """For runs of equal pieces: length, first rank, first sequence, pieces per sequence, offset; by length and rank."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for filling in fillings:
        offset = 0
        for length in dict.fromkeys(filling.lengths):
            each = filling.lengths.count(length)
            rows.append((length, ranks.get(length, 0), sequence, each, offset))
            ranks[length] = ranks.get(length, 0) + each * filling.copies
            offset += each * length
        sequence += filling.copies
    return tuple(np.array(x, np.int64) for x in zip(*sorted(rows), strict=True)) if rows else (np.zeros(0, np.int64),) * 5


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece with the sequence that holds it and its offset there, gapless from 0.

    A null text is an empty document: one token, the closing id 0. Only documents
    longer than ``capacity`` are cut. Repeated rows are packed each for itself; an
    empty table gives no rows.
    """
    pieces = saved(tokenized_pieces(documents, tokenizer_path, capacity, text, key), "pieces")
    held = saved(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece_lengths")
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lengths, first_ranks, sequences, each, offsets = places(solve(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = np.zeros(len(length), np.int64)
        for n in np.unique(length):
            low, high = np.searchsorted(lengths, [n, n + 1])
            own = length == n
            run[own] = low + np.searchsorted(first_ranks[low:high], rank[own], side="right") - 1
        nth = rank - first_ranks[run]
        return pd.DataFrame({"sequence_id": sequences[run] + nth // each[run], "offset": offsets[run] + nth % each[run] * length})

    before = held.select("part", "length", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (pieces.join(before.hint("merge"), ["part", "length"]).withColumn("at", place("length", F.col("before") + F.col("place")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
