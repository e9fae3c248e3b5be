"""Importance resampling: draw the documents whose words are distributed as in a target text collection.

Runs of words fall into a fixed number of buckets.  How much more frequent a bucket is in
the target than in the documents gives its gain, one number of an array, and a document
weighs the mean gain of its features.  Gumbel noise fixed by the document's id makes taking
the highest scores a draw without replacement.

Scores are ranked by a distributed radix sort from the least significant digit on.  Each
pass counts the digits of every block of rows, turns the counts into the places where each
block's rows with that digit begin, and moves the rows there in their old order.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .shared import terms

BUCKETS = 10_000
#: Bits of a digit of the radix sort, and the fewest and most rows of a block.
DIGIT = 12
BLOCK = (1 << 12, 1 << 20)


def _feature_buckets(words: list[bytes], longest: int) -> np.ndarray:
    """The buckets of all runs of one to ``longest`` words."""
    runs = words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % BUCKETS


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                held += np.bincount(_feature_buckets(terms(text.as_py()), longest), minlength=BUCKETS)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in ``target`` over that in ``source``, rounded down."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and the noisy ``score`` of every document."""

    def noise(doc_id: int | None) -> int:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = terms(text.as_py())
                features = _feature_buckets(words, longest)
                weight = int(gains[features].sum()) // len(features) if len(features) else 0
                rows.append((doc_id, len(words), len(features), weight, weight + noise(doc_id)))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def _moved(rows: DataFrame, digit: Column, block: int) -> DataFrame:
    """One pass: ``rows`` with the ``place`` that a stable sort by ``digit`` gives them."""
    dealt = rows.withColumns({"digit": digit, "block": F.shiftright("place", block.bit_length() - 1)})
    counts = dealt.groupBy("digit", "block").count()
    before = lambda window: F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    smaller = counts.groupBy("digit").agg(F.sum("count").alias("count"))  # at most one row for each value of a digit
    smaller = smaller.select("digit", before(Window.orderBy("digit")).alias("smaller"))
    begins = counts.withColumn("earlier", before(Window.partitionBy("digit").orderBy("block"))).join(smaller, "digit")
    begins = begins.select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("begin"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    moved = dealt.withColumn("within", within).join(begins, ["digit", "block"])
    return moved.withColumn("place", F.col("begin") + F.col("within")).select(*rows.columns)


def radix_sorted(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``place``, their place from 0 in ascending order of ``keys``, the most significant first.

    The keys are numbers from 0.  Digits that are 0 in all rows need no pass.  Rows that are
    equal in all keys take any order.
    """
    table = saved(rows.withColumn("place", F.monotonically_increasing_id()), "to-sort")
    n, *largest = table.agg(F.count("*"), *(F.coalesce(F.max(k), F.lit(0)) for k in keys)).first()
    block = 1 << max(BLOCK[0], min(BLOCK[1], n // 256)).bit_length() - 1
    digits = [(key, shift) for key, top in zip(reversed(keys), reversed(largest)) for shift in range(0, top.bit_length(), DIGIT)]
    for key, shift in digits or [(keys[0], 0)]:
        table = saved(_moved(table, F.shiftright(key, shift).bitwiseAND((1 << DIGIT) - 1), block), "sorted")
    return table


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) with at least ``least_words`` words, towards ``target`` (text).

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document: 1 for the
    first drawn, null for those not drawn.  Equal scores go to the smaller id, null last.
    Null and empty texts have no features and weigh 0.  Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = saved(weighed(docs, gains, longest, seed), "scores")
    able = F.col("n_words") >= least_words
    high = F.shiftright("doc_id", 32)
    n, highest, lowest_id = scored.where(able).agg(F.count("*"), F.coalesce(F.max("score"), F.lit(0)), F.coalesce(F.min(high), F.lit(0))).first()
    # The halves of an id are sorted apart, so that no key is negative and no difference too large.
    keyed = scored.where(able).withColumns({
        "below_highest": highest - F.col("score"),
        "no_id": F.col("doc_id").isNull().cast("long"),
        "high_id": F.coalesce(high - lowest_id, F.lit(0)),
        "low_id": F.coalesce(F.col("doc_id").bitwiseAND((1 << 32) - 1), F.lit(0)),
    })
    placed = radix_sorted(keyed, "below_highest", "no_id", "high_id", "low_id")
    rank = F.when(F.col("place") < percent * n // 100, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))
    return placed.select(*columns, rank.alias("rank")).unionByName(rest)
