"""Exact nearest vectors by inner product, pruned by vector length.

Vectors are sorted by length and packed into buckets. A first look at the longest
ones gives every query a score to beat. From it follows, for each bucket, the cosine
a vector there must reach: above 1 the bucket is skipped, near 1 a few strong
coordinates rule most vectors out, and otherwise length alone does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.tables import saved

#: Vectors in one bucket or block of queries.
BLOCK = 4096
#: From this local cosine threshold on, coordinates prune better than length.
COORDINATES_FROM = 0.6
#: Strongest coordinates looked at first.
FOCUS = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: list[np.ndarray], dims: int = 0) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    matrix = np.zeros((len(vectors), max([dims, *map(len, vectors)])))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return matrix


def _rows(table: pa.Table | pa.RecordBatch) -> tuple[list[int], list[np.ndarray]]:
    """Ids and vectors of a table (id, vector)."""
    return table.column("id").to_pylist(), [np.array(x, float) for x in table.column("vector").to_pylist()]


class Bucket:
    """Vectors by falling length."""

    def __init__(self, ids: list[int], vectors: list[np.ndarray]) -> None:
        matrix = _matrix(vectors)
        lengths = np.sqrt((matrix**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = np.array(ids, np.int64)[order], matrix[order], lengths[order]

    def packed(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"ids": [self.ids.tobytes()], "vectors": [self.vectors.tobytes()], "lengths": [self.lengths.tobytes()]})

    @classmethod
    def unpacked(cls, row: dict) -> Bucket:
        bucket = cls.__new__(cls)
        bucket.ids, bucket.lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"])
        bucket.vectors = np.frombuffer(row["vectors"]).reshape(len(bucket.ids), -1)
        return bucket


def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector), sorted by length, to one row for every BLOCK of them."""
    ids, vectors = [], []
    for batch in batches:
        more_ids, more = _rows(batch)
        ids, vectors = ids + more_ids, vectors + more
        while len(ids) >= BLOCK:
            yield Bucket(ids[:BLOCK], vectors[:BLOCK]).packed()
            ids, vectors = ids[BLOCK:], vectors[BLOCK:]
    if ids:
        yield Bucket(ids, vectors).packed()


def _products(query: np.ndarray, vectors: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers, held to the range of a long."""
    if largest < 2**52:
        return (vectors @ query).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in vectors], object) @ np.array([int(x) for x in query], object)
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in exact], np.int64)


def best_in_bucket(query: np.ndarray, own: int, beat: float, bucket: Bucket, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of a bucket that reach ``beat``, without rows of the query's own id."""
    dims = min(len(query), bucket.vectors.shape[1])
    query, vectors, lengths = query[:dims], bucket.vectors[:, :dims], bucket.lengths
    length, longest = float(np.sqrt(query @ query)), float(lengths[0])
    slack = 1e-9 * length * longest + 1e-6
    near = np.arange(len(bucket.ids))
    if beat > 0:
        if beat > length * longest + slack:
            return []
        near = near[: np.searchsorted(-lengths, -(beat - slack) / length, side="right")]
        if beat / (length * longest) >= COORDINATES_FROM and dims > FOCUS:
            strong = np.argsort(-np.abs(query))[:FOCUS]
            seen = vectors[near][:, strong]
            rest = np.sqrt(np.maximum(lengths[near] ** 2 - (seen**2).sum(axis=1), 0) * max(length**2 - (query[strong] ** 2).sum(), 0))
            near = near[seen @ query[strong] + rest + slack >= beat]
    near = near[bucket.ids[near] != own]
    scores = _products(query, vectors[near], length * longest)
    return [(int(scores[i]), int(bucket.ids[near[i]])) for i in np.lexsort((bucket.ids[near], -scores))[:k]]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best vectors of every query, both given as (id long, vector array<double> of whole numbers).

    Returns query_id, rank, vec_id, score. Ties go to the smaller id. A query never
    finds rows of its own id; a repeated query id is asked once, with the greatest of
    its vectors, while repeated vectors are all found. Missing trailing components
    count as 0. Without vectors or queries the result is empty.
    """
    ranked = vectors.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n_buckets, n_blocks = (max(1, -(-df.count() // BLOCK)) for df in (vectors, queries))
    # Ties in length are spread by a hash, so that equal vectors don't meet in one task.
    buckets = ranked.repartitionByRange(n_buckets, F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length"))
    buckets = buckets.select("id", "vector").mapInArrow(pack_buckets, "ids binary, vectors binary, lengths binary")
    longest = ranked.orderBy(F.desc("length"), "id").limit(BLOCK).select("id", "vector").toArrow()
    first = Bucket(*_rows(longest)) if len(longest) else None

    def with_thresholds(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """A block of queries, each with its k-th score among the longest vectors as the score to beat."""
        ids, asked = _rows(table)
        best = [best_in_bucket(query, i, 0.0, first, k) if first else [] for i, query in zip(ids, asked, strict=True)]
        beat = np.array([scores[-1][0] if len(scores) == k else 0 for scores in best], float)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "q_ids": [np.array(ids, np.int64).tobytes()],
                         "q_vectors": [_matrix(asked).tobytes()], "beat": [beat.tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            bucket, q_ids, beat = Bucket.unpacked(row), np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["beat"])
            asked = np.frombuffer(row["q_vectors"]).reshape(len(q_ids), -1)
            found = [(q, vec, score) for q, query, least in zip(q_ids.tolist(), asked, beat.tolist(), strict=True)
                     for score, vec in best_in_bucket(query, q, least, bucket, k)]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    asked = queries.groupBy("id").agg(F.max("vector").alias("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    asked = asked.groupBy("block").applyInArrow(with_thresholds, "block long, q_ids binary, q_vectors binary, beat binary")
    # Every packed bucket meets every block of queries; rows never pair up outside a task.
    met = buckets.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))).join(saved(asked, "query_blocks"), "block")
    found = met.drop("block").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
