"""Nearest neighbours by cosine, found through one-bit codes of randomly rotated vectors.

Each vector is scaled to length one, turned by a random rotation and reduced to the signs
of its components, one bit each.  Beside the bits stands how well they point along the
vector.  From both follow an estimate of its cosine with any query and a bound on the
estimate's error.  Only vectors whose estimate plus bound reaches the ``k``-th best cosine
so far are compared exactly.

Every vector meets every query, whatever its neighbourhood, so nothing depends on clusters.
Queries go to the tasks in blocks of bounded size, vectors stay where they are stored, and
a task returns only its ``k`` best for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .shared import in_blocks

#: Components of all queries that are searched in one pass over the vectors.
QUERY_NUMBERS = 4_000_000
#: Queries whose estimates a task holds at a time, and components of vectors that it compares exactly.
SLICE, EXACT_NUMBERS = 256, 4_000_000
#: Standard deviations of the estimate that the error bound spans.
DEVIATIONS = 2.5
SEED = 7

INDEX = "row: long, vec_id: long, is_query: boolean, dim: int, vector: array<double>, code: binary, along: double"


def _rotation(dim: int) -> np.ndarray:
    """A random rotation, the same for every call."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((dim, dim)))[0]


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _by_dim(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.RecordBatch | pa.Table, np.ndarray]]:
    """The rows of a batch apart by the length of their vectors, with these as a matrix."""
    dims = batch["dim"].to_numpy()
    for dim in np.unique(dims):
        part = batch.filter(pa.array(dims == dim))
        column = part["vector"]
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        yield int(dim), part, column.flatten().to_numpy().reshape(-1, dim)


def index_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """All usable ``vectors`` (vec_id, embedding) with their codes, stored.

    Null and zero vectors and those with null, infinite or undefined components are left out.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    found = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size(value).alias("dim"), value.alias("vector")
    ).where(F.coalesce(usable, F.lit(False)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {}
        for batch in batches:
            for dim, part, matrix in _by_dim(batch):
                if dim not in rotations:
                    rotations[dim] = _rotation(dim)
                turned = _units(matrix) @ rotations[dim]
                codes = np.packbits(turned > 0, axis=1)
                along = np.abs(turned).sum(axis=1) / np.sqrt(dim)
                columns = [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(along)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "code", "along"])

    return saved(found.mapInArrow(encode, INDEX), "vector-index")


class _Best:
    """The best rows of each query so far, kept in order: query, then cosine, then id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k, self.bar = k, np.full(n_queries, -np.inf)
        self.query, self.score, self.id, self.known = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, bool)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, known: np.ndarray) -> None:
        old = (self.query, self.score, self.id, self.known)
        query, score, ids, known = (np.concatenate(pair) for pair in zip(old, (query, score, ids, known)))
        order = np.lexsort((ids, ~known, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.bar[query[place == self.k - 1]] = score[order][place == self.k - 1]
        self.query, self.score, self.id, self.known = query[place < self.k], score[kept], ids[kept], known[kept]


def _candidates(code: np.ndarray, along: np.ndarray, turned: np.ndarray, bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of vector and query whose cosine may reach the query's ``k``-th best."""
    dim = turned.shape[1]
    signs = np.unpackbits(code, axis=1, count=dim).astype(np.float32) * 2 - 1
    estimate = (signs @ turned.T) / (np.sqrt(dim) * along[:, None])
    error = (DEVIATIONS * np.sqrt(np.maximum(1 - along**2, 0) / max(dim - 1, 1)) / along + 1e-5)[:, None]
    if len(code) > k:
        # At least k vectors have a cosine above their lower bound.
        bar = np.maximum(bar, np.partition(estimate - error, -k, axis=0)[-k])
    return np.nonzero(estimate + error >= bar)


def _search(index: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The ``k`` best vectors of each task for each of ``queries``, a block of rows of the index."""
    blocks = {}
    for dim, part, matrix in _by_dim(queries):
        units = _units(matrix)
        blocks[dim] = part["row"].to_numpy(), part["vec_id"].to_numpy(), units, (units @ _rotation(dim)).astype(np.float32)
    shared = index.sparkSession.sparkContext.broadcast(blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {dim: _Best(len(rows), k) for dim, (rows, *_) in shared.value.items()}
        for batch in batches:
            for dim, part, matrix in _by_dim(batch):
                if dim not in best:
                    continue
                rows, _, units, turned = shared.value[dim]
                own, vectors, along = part["row"].to_numpy(), _units(matrix), part["along"].to_numpy()
                known = part["vec_id"].is_valid().to_numpy(zero_copy_only=False)
                ids = part["vec_id"].fill_null(0).to_numpy()
                code = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint8).reshape(len(own), -1)
                for first in range(0, len(rows), SLICE):
                    some = slice(first, first + SLICE)
                    # One more than asked for, since a query's own vector is among them.
                    at, query = _candidates(code, along, turned[some], best[dim].bar[some], k + 1)
                    query = query + first
                    other = own[at] != rows[query]
                    at, query = at[other], query[other]
                    step = max(1, EXACT_NUMBERS // dim)
                    for i in range(0, len(at), step):
                        a, q = at[i : i + step], query[i : i + step]
                        best[dim].add(q, (vectors[a] * units[q]).sum(axis=1), ids[a], known[a])
        for dim, found in best.items():
            rows, names, *_ = shared.value[dim]
            columns = [rows[found.query], names[found.query], pa.array(found.id, mask=~found.known), found.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "query_id", "vec_id", "score"])

    columns = ["row", "vec_id", "dim", "vector", "code", "along"]
    return index.select(*columns).mapInArrow(search, "row long, query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest cosine to each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine; ties rank by
    ``vec_id``, null last.  A query meets all rows but itself, also those that repeat its id.
    Vectors that are null, zero or hold null or non-finite components take no part, and vectors
    of different lengths don't meet.  A query without an id isn't one.
    """
    index = index_vectors(vectors, is_query & F.col("vec_id").isNotNull())
    queries = index.where("is_query")
    numbers = queries.agg(F.coalesce(F.sum("dim"), F.lit(0))).first()[0]
    found = None
    for block in in_blocks(queries, 1 + 2 * numbers // QUERY_NUMBERS):
        part = _search(index, block, k)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
