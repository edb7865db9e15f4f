"""Language-model scores from an n-gram trie that is spread over the cluster.

A corpus has too many distinct word sequences for one machine, so the trie is cut into
shards. Documents are packed into blocks. Order by order, each block asks the shards for
all its distinct sequences at once, and hands them what they need to smooth: how often the
sequence was seen in the block, and how often its context was seen anywhere, which the order
before has told.

A shard's trie keeps its levels in memory-mapped files: for each slot of contexts a
monotone pointer to its first successor, Elias-Fano coded, then the successors, then a
quantised smoothed log probability for each. A sequence is searched among the successors
of its context only.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from airlens.llm.tables import mix64, saved, text_chunks, word_hashes

BLOCK_BYTES = 8 << 20
#: Words in the longest sequences of the model.
ORDER = 3
END = np.uint64(0x5851F42D4C957F2D)
#: Bits of a context's slot and of a successor inside a shard; 16 shards share the successors of one context.
HALF = 20
LOW = np.uint64((1 << HALF) - 1)
#: Quantised probabilities fall by this share from step to step; 16 bits hold any that a corpus can give.
STEP = 0.06
#: A context seen this often gives its own successors half of the probability; the rest comes from the shorter context.
HALF_TRUST = 10.0


def _mapped(data: np.ndarray) -> np.ndarray:
    """The same values in a file that only this process sees and that ends with it."""
    if not len(data):
        return data
    with tempfile.TemporaryFile() as file:
        data.tofile(file)
        file.flush()
        return np.asarray(np.memmap(file, data.dtype, "r", shape=data.shape))


class Monotone:
    """Elias-Fano code of a rising sequence: low bits as they are, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray, top: int) -> None:
        self.n = len(values)
        self.low_bits = 8 * (max(top // max(self.n, 1), 1).bit_length() // 8)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.n)
        bits = np.zeros(int(high[-1]) + 1 if self.n else 0, bool)
        bits[high] = True
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bits // 8]
        self.levels = _mapped(np.packbits(bits)), _mapped(np.ascontiguousarray(low).ravel())

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.levels[0])) - np.arange(self.n)
        low = np.zeros((self.n, 8), np.uint8)
        low[:, : self.low_bits // 8] = self.levels[1].reshape(self.n, -1)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | low.view("<u8").ravel()


class Trie:
    """The successors of each context with their smoothed probabilities."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, context_counts: np.ndarray) -> None:
        """``keys``: rising, a context's slot in the high half and the successor in the low one."""
        firsts = np.searchsorted(keys, np.arange((1 << HALF) + 1, dtype=np.uint64) << np.uint64(HALF))
        self.pointers = Monotone(firsts.astype(np.uint64), max(len(keys), 1))
        self.successors = _mapped((keys & LOW).astype(np.uint32))
        self.levels = _mapped(quantised(counts / (context_counts + HALF_TRUST)))

    def find(self, keys: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Quantised probability of each sequence, 0 for unknown ones; ``firsts`` are the pointers, decoded."""
        slot, successor = (keys >> np.uint64(HALF)).astype(np.int64), keys & LOW
        low, end = firsts[slot].astype(np.int64), firsts[slot + 1].astype(np.int64)
        found, high = np.zeros(len(keys), np.uint16), end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):  # halves the range of every sequence that is still searched
            middle = (low[open_] + high[open_]) >> 1
            less = self.successors[middle] < successor[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        inside = np.flatnonzero(low < end)
        inside = inside[self.successors[low[inside]] == successor[inside]]
        found[inside] = self.levels[low[inside]]
        return found


def quantised(probabilities: np.ndarray) -> np.ndarray:
    """Logarithms in steps of STEP, from 1 for certainty."""
    return (1 + np.round(-np.log(np.minimum(probabilities, 1)) / STEP)).astype(np.uint16)


def unquantised(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 0, np.exp(STEP * (1 - levels.astype(float))), 0.0)


def packed(values: np.ndarray, width: int | None = None) -> bytes:
    """Compressed values, of which the lowest ``width`` bytes count: first the lowest byte of each, then the next, as bytes of one place are alike."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpacked(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width or size, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view(kind).ravel()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place of each, and the number of every key among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
    of = np.empty(len(keys), np.int64)
    of[order] = np.cumsum(new) - 1
    return ordered[new], order[new], of


class Words:
    """The distinct words of a block by shard, and the place of every token's word among them."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, n_shards: int) -> None:
        self.words, self.tokens, self.lengths, self.n_shards = words, tokens, lengths, n_shards
        shard = (words % np.uint64(n_shards)).astype(np.int64)
        self.order = np.argsort(shard, kind="stable")
        self.bounds = np.searchsorted(shard[self.order], np.arange(n_shards + 1))

    def part(self, shard: int) -> np.ndarray:
        return self.order[self.bounds[shard] : self.bounds[shard + 1]]


class Sequences:
    """The distinct sequences of ``order`` words in a block, by shard.

    ``at`` are the tokens that end one; texts begin after an end, and no sequence reaches back beyond it.
    """

    def __init__(self, block: Words, order: int) -> None:
        starts = np.cumsum(block.lengths) - block.lengths
        place = np.arange(len(block.tokens)) - np.repeat(starts, block.lengths)
        self.at = np.flatnonzero(place >= order - 2)
        hashes = np.append(block.words[block.tokens], END)  # the last one stands before the first text
        context = np.zeros(len(self.at), np.uint64)
        for back in range(order - 1, 0, -1):
            context = mix64(context * END ^ hashes[self.at - back])
        successor = mix64(context ^ hashes[self.at] * END)
        shard = ((context >> np.uint64(HALF)) + (successor >> np.uint64(60))) % np.uint64(block.n_shards)
        self.keys, self.first, self.of = distinct(shard << np.uint64(2 * HALF) | (context & LOW) << np.uint64(HALF) | successor & LOW)
        self.bounds = np.searchsorted(self.keys, np.arange(block.n_shards + 1, dtype=np.uint64) << np.uint64(2 * HALF))


class Model:
    """What a block knows from the answers so far: counts of its words, and for every token its probability after longer and longer contexts."""

    def __init__(self, block: Words, answers: list[dict], totals: dict) -> None:
        self.block, self.counts = block, np.zeros(len(block.words), np.int64)
        for x in answers:
            if x["order"] == 1:
                self.counts[block.part(x["shard"])] = unpacked(x["found"], np.int64)
        tokens, known, once = (totals[x] for x in ("tokens", "known", "once"))
        self.base = np.log10((self.counts + 1) / (tokens + known + 1))
        # unknown words together get the share that words seen once have among all tokens
        unseen = (once + 1) / (tokens + 2)
        self.probability = np.where(self.counts > 0, (1 - unseen) * self.counts / max(tokens, 1), unseen)[block.tokens]
        end = int(np.searchsorted(block.words, END))
        #: How often the sequence that ends at each token was seen; the last entry stands before the first text.
        self.seen = self.counts[np.append(block.tokens, end)].astype(float)
        for order in range(2, 1 + max((x["order"] for x in answers), default=1)):
            self._lengthen(order, [x for x in answers if x["order"] == order])

    def _lengthen(self, order: int, answers: list[dict]) -> None:
        """Mixes in what the trie says of sequences one word longer."""
        sequences = Sequences(self.block, order)
        levels = np.zeros(len(sequences.keys), np.uint16)
        for x in answers:
            levels[sequences.bounds[x["shard"]] : sequences.bounds[x["shard"] + 1]] = unpacked(x["found"], np.uint16)
        at, own = sequences.at, unquantised(levels)[sequences.of]
        context = self.seen[at - 1] + HALF_TRUST
        self.probability[at] = np.minimum(own + HALF_TRUST / context * self.probability[at], 1)
        seen = np.zeros(len(self.seen))
        seen[at] = np.round(own * context)
        self.seen = seen


def count_words(shard: pa.Table) -> pa.Table:
    """Adds up what all blocks say of a shard's words, and answers each block in the order it asked."""
    asked = [unpacked(x, np.uint64) for x in shard.column("keys").to_pylist()]
    words, of = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(of, np.concatenate([unpacked(x, np.uint32) for x in shard.column("counts").to_pylist()]), len(words)).astype(np.int64)
    found = np.split(counts[of], np.cumsum([len(x) for x in asked])[:-1])
    return pa.table({
        "block": shard.column("block"), "shard": shard.column("shard"), "found": [packed(x) for x in found],
        "tokens": [int(counts.sum())] * len(shard), "known": [int((counts > 0).sum())] * len(shard), "once": [int((counts == 1).sum())] * len(shard)})


def search_trie(shard: pa.Table) -> pa.Table:
    """Builds a shard's trie from what all blocks have seen, and looks up what each of them asks."""
    asked = [unpacked(x, np.uint64, 5) for x in shard.column("keys").to_pylist()]
    keys, first, of = distinct(np.concatenate(asked))
    joined = lambda name, kind: np.concatenate([unpacked(x, kind) for x in shard.column(name).to_pylist()])
    counts, contexts = np.bincount(of, joined("counts", np.uint32), len(keys)), joined("contexts", np.float32)[first]
    trie = Trie(keys[counts > 0], counts[counts > 0], contexts[counts > 0])
    firsts = trie.pointers.values()
    return pa.table({"block": shard.column("block"), "shard": shard.column("shard"), "found": [packed(trie.find(x, firsts)) for x in asked]})


def score_documents(documents: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", order: int = ORDER) -> DataFrame:
    """One row per document: ``id``, n_tokens, n_known, train_tokens, base_score and score, log10 probabilities of the whole text.

    The model learns from the documents for which ``learn`` holds (null: it doesn't). Tokens are the words
    between white space, A-Z in lower case, and an end. ``base_score`` counts single
    words with add-one smoothing, ``score`` sequences of up to ``order`` words. A null text is empty,
    repeated rows count each. Without documents to learn from, every token is unknown.
    """
    id_type = to_arrow_type(documents.schema[key].dataType)
    id_name = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch.column("text").fill_null("")
            first = 0
            for _, offsets in text_chunks(column, BLOCK_BYTES):
                part = slice(first, first + len(offsets) - 1)
                hashes, lengths = [], []
                for data, bounds in text_chunks(column[part]):
                    words, bounds = word_hashes(data, bounds)
                    hashes.append(np.insert(words, bounds[1:], END))
                    lengths.append(np.diff(bounds) + 1)
                words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
                ends = pa.array([0, part.stop - part.start], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, x[part]) for x in (batch.column("id"), batch.column("learn"))]
                binaries = [pa.array([packed(x)]) for x in (np.concatenate(lengths).astype(np.int64), words, tokens.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists, *binaries], names=["block", "ids", "learn", "lengths", "words", "tokens"])
                first, number = part.stop, number + 1

    blocks = saved(rows.mapInArrow(pack, f"block long, ids array<{id_name}>, learn array<boolean>, lengths binary, words binary, tokens binary"), "text_blocks")
    n_shards = max(1, blocks.count() // 2)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, Words]]:
        """Each row without its lists, for every token whether to learn from it, and the block's words."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name not in ("ids", "learn")}
                row |= {name: batch.column(name)[i].values for name in ("ids", "learn") if name in batch.schema.names}
                lengths = unpacked(row["lengths"], np.int64)
                block = Words(unpacked(row["words"], np.uint64), unpacked(row["tokens"], np.uint32), lengths, n_shards)
                yield row, np.repeat(row["learn"].to_numpy(zero_copy_only=False).astype(float), lengths), block

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, learned, block in opened(batches):
            counts = np.bincount(block.tokens, learned, len(block.words)).astype(np.uint32)
            for shard in range(n_shards):
                if len(own := block.part(shard)):
                    yield pa.RecordBatch.from_pydict({"shard": [shard], "block": [row["block"]], "keys": [packed(block.words[own])], "counts": [packed(counts[own])]})

    asked = blocks.select("block", "learn", "lengths", "words", "tokens").mapInArrow(ask_words, "shard long, block long, keys binary, counts binary")
    found = saved(asked.groupBy("shard").applyInArrow(count_words, "block long, shard long, found binary, tokens long, known long, once long"), "word_counts")
    names = ("tokens", "known", "once")
    totals = found.groupBy("shard").agg(*[F.first(x).alias(x) for x in names]).agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in names]).first().asDict()
    answers = found.select("block", "shard", "found", F.lit(1).alias("order"))

    def with_answers() -> DataFrame:
        replies = answers.groupBy(F.col("block").alias("of")).agg(F.collect_list(F.struct("order", "shard", "found")).alias("answers"))
        return blocks.join(replies, F.col("block") == F.col("of")).drop("of")

    def ask_sequences(longer: int):
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, learned, block in opened(batches):
                sequences = Sequences(block, longer)
                counts = np.bincount(sequences.of, learned[sequences.at], len(sequences.keys)).astype(np.uint32)
                contexts = Model(block, row["answers"], totals).seen[sequences.at[sequences.first] - 1].astype(np.float32)
                for shard in range(n_shards):
                    own = slice(*sequences.bounds[shard : shard + 2])
                    if own.start < own.stop:
                        yield pa.RecordBatch.from_pydict({
                            "shard": [shard], "block": [row["block"]], "keys": [packed(sequences.keys[own], 5)],
                            "counts": [packed(counts[own])], "contexts": [packed(contexts[own])]})
        return ask

    for longer in range(2, order + 1):
        asked = with_answers().drop("ids").mapInArrow(ask_sequences(longer), "shard long, block long, keys binary, counts binary, contexts binary")
        found = saved(asked.groupBy("shard").applyInArrow(search_trie, "block long, shard long, found binary"), "sequence_levels")
        answers = answers.unionByName(found.withColumn("order", F.lit(longer)))

    schema = pa.schema([("id", id_type), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, block in opened(batches):
            model = Model(block, row["answers"], totals)
            starts = np.cumsum(block.lengths) - block.lengths
            known = (model.counts > 0).astype(np.int64)
            sums = [np.add.reduceat(x, starts) for x in (known[block.tokens], model.base[block.tokens], np.log10(model.probability))]
            n = np.full(len(starts), totals["tokens"], np.int64)
            yield pa.RecordBatch.from_arrays([row["ids"], row["learn"], *map(pa.array, (block.lengths, sums[0], n, *sums[1:]))], schema=schema)

    return with_answers().mapInArrow(
        score, f"id {id_name}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
