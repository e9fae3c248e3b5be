"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Fingerprints are computed per document over word shingles, reduced to the distinct ones
and dealt by blocks: the 64 bits are cut into ``distance + 3`` blocks, and two
fingerprints that differ in at most ``distance`` bits agree in at least three whole
blocks.  Each choice of three blocks is one key (32 bits for a distance of 3), under
which candidates meet; their Hamming distance is then counted exactly.

A key never produces all its pairs as rows.  Each task joins what it finds linked and
passes on one edge per fingerprint; `connected_components` joins those across tasks.
Keys with very many fingerprints are cut into chunks, and every two chunks meet once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.operators.graph import connected_components, union_sets
from snapsift.plans.session import saved

from .shared import with_row

BITS = 64
SEED = 42
#: Blocks that a key is made of.
SHARED_BLOCKS = 3
#: Fingerprints under one key that one task compares with each other.
CHUNK = 20_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) word shingles of a text, 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())), np.uint64, len(starts)
        )
    return int(np.packbits(2 * _ones(hashes) > len(hashes), bitorder="little").view(np.int64)[0])


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set; long lists are taken in slices."""
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return ones


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _block_keys(distance: int) -> list[int]:
    """Signed bit masks, one for each choice of blocks that a close pair may share."""
    count = distance + SHARED_BLOCKS
    edges = [round(i * BITS / count) for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _edges(key: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the linked fingerprints of each key; equal keys stand together."""
    nodes, at = np.unique(prints, return_inverse=True)
    root = np.arange(len(nodes))
    first, step = np.arange(len(prints)), 1
    while first.size:
        first = first[first + step < len(prints)]
        first = first[key[first] == key[first + step]]
        near = first[np.bitwise_count((prints[first] ^ prints[first + step]).view(np.uint64)) <= distance]
        union_sets(root, at[near], at[near + step])
        step += 1
    joined = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[joined], nodes[root[joined]]


def similar_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (``src``, ``dst``) that connect all of ``prints.fingerprint`` within ``distance`` bits."""
    masks = _block_keys(distance)
    keys = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"),
    )
    crowded = keys.groupBy("key").count().where(F.col("count") > CHUNK)
    chunks = F.ceil(F.col("count") / (CHUNK // 2)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks)
    # A fingerprint of chunk i goes to the meetings (0, i), (1, i) ... of a crowded key; others have one meeting.
    other = F.explode(F.when(chunks.isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(F.sequence(F.lit(0).cast("bigint"), chunks.cast("bigint") - 1)))
    dealt = (
        keys.join(crowded, "key", "left")
        .select("key", "fingerprint", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "fingerprint")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_key, kept = np.empty(0, np.int64), np.empty(0, np.int64)

        def result(key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            src, dst = _edges(key, values, distance)
            return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

        for batch in batches:
            kept_key = np.concatenate((kept_key, batch.column(0).to_numpy()))
            kept = np.concatenate((kept, batch.column(1).to_numpy()))
            if len(kept) >= 500_000:  # all but the last key, which may go on
                whole = int(np.searchsorted(kept_key, kept_key[-1]))
                yield result(kept_key[:whole], kept[:whole])
                kept_key, kept = kept_key[whole:], kept[whole:]
        yield result(kept_key, kept)

    return dealt.mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` that can be reached over links.  Null,
    empty and blank texts have fingerprint 0 and are linked like any other.  Repeated rows
    and ids stay as they are; a null id never names a component unless it has no other.
    """
    rows = saved(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    return rows.join(_components(rows, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _components(rows: DataFrame, distance: int) -> DataFrame:
    """``fingerprint``, ``first`` (its smallest ``doc_id``), ``component`` and ``component_id`` of all fingerprints in ``rows``.

    ``component`` tells groups apart; ``component_id`` can't where ids are null or repeated.
    """
    firsts = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    # Stored, so that no task runs a second Python worker to join the edges; both would stay on for later jobs.
    edges = saved(similar_fingerprints(firsts, distance), "similar-fingerprints")
    groups = connected_components(firsts.select(F.col("fingerprint").alias("id")), edges)
    named = firsts.join(groups, F.col("fingerprint") == F.col("id")).select("fingerprint", "first", "component")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return named.join(smallest, "component").select("fingerprint", "first", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one that names the group.

    Rows that repeat its id and text are dropped too.
    """
    # Ids may be null or repeated, so rows are told apart by hashes of id and text.
    keys = {"row_key": F.xxhash64("doc_id", "text"), "text_key": F.xxhash64("text", "doc_id")}
    rows = docs.select("doc_id", *(k.alias(c) for c, k in keys.items()), fingerprint_column(F.col("text"), shingle).alias("fingerprint"))
    rows = saved(rows, "fingerprints")
    named = _components(rows, distance).where(F.col("first").eqNullSafe(F.col("component_id"))).select("fingerprint", "component", "component_id")
    same = (F.col("r.fingerprint") == F.col("n.fingerprint")) & F.col("r.doc_id").eqNullSafe(F.col("n.component_id"))
    chosen = rows.alias("r").join(named.alias("n"), same).groupBy("component").agg(F.min(F.struct(*keys)).alias("key")).select("key.*")
    first_rows = with_row(docs, *(k.alias(c) for c, k in keys.items())).dropDuplicates([*keys])
    return first_rows.join(chosen, [*keys], "left_semi").select("row.*")


def hex_digits(fingerprint: Column) -> Column:
    """The 16 lower-case hex digits of a 64-bit fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
