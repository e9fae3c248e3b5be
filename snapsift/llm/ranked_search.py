"""Ranked lexical search: the documents that score highest for each of many short texts.

Documents are read once to count the terms that the searched items use; what is kept of a
document is its length and those counts.  Scoring goes term by term over shards of
documents, rarest term first.  A document gets an accumulator when one of its terms comes
up.  Once the terms that remain can't lift a new document to the ``k``-th best partial
score, no accumulators are added, and the remaining terms only complete the scores of the
documents that have one.  Each shard passes on its ``k`` best, and the least of them is
what later shards of the task have to beat.

A term found in ``df`` of ``N`` documents weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``, and
``tf`` occurrences in a document of ``n`` terms add ``1000000000 tf div (1000 tf + 12 m)`` times
that, where ``m`` is 100 for a document of mean length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .shared import in_blocks, terms

#: Items and characters of their texts that are searched in one pass over the documents.
ITEMS, ITEM_CHARS = 20_000, 50_000_000
#: Counted terms of the documents that a task scores at a time.
SHARD = 2_000_000
LAST_ID = np.iinfo(np.int64).max


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and the numbers and counts of the terms that ``numbers`` has, per document with terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                tally = Counter(words)
                known = [w for w in tally if w in numbers]
                lengths.append(len(words))
                found.append([numbers[w] for w in known])
                times.append([tally[w] for w in known])
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


def _document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "df"])

    found = counted.select("terms").mapInArrow(tally, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    frequencies = np.zeros(n_terms, np.int64)
    frequencies[found["term"].to_numpy()] = found["df"].to_numpy()
    return frequencies


class _Shard:
    """Documents with their terms turned round: for each term, its documents and what it adds to their scores."""

    def __init__(self, batches: list[pa.RecordBatch], n_docs: int, n_terms_all: int, weights: np.ndarray) -> None:
        table = pa.Table.from_batches(batches).combine_chunks()
        self.ids = table["doc_id"].combine_chunks()
        self.order = pc.fill_null(self.ids, LAST_ID).to_numpy()
        m = 75 + (25 * table["n"].to_numpy() * n_docs) // n_terms_all
        term, tf = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
        doc = np.repeat(np.arange(len(m)), pc.list_value_length(table["terms"]).to_numpy())
        by_term = np.argsort(term, kind="stable")
        self.doc = doc[by_term]
        self.adds = (weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc])))[by_term]
        self.begins = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, term[by_term], self.adds)

    def best(self, wanted: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for the terms ``wanted``, rarest first, and their scores, if at least ``least``."""
        scores = np.zeros(len(self.order), np.int64)
        reach = np.cumsum((times * self.most[wanted])[::-1])[::-1]  # what this term and those after it can add
        survivors, bar = None, least
        for i, (term, repeats) in enumerate(zip(wanted, times)):
            docs, adds = (a[self.begins[term] : self.begins[term + 1]] for a in (self.doc, self.adds))
            if survivors is None:
                # No partial score exceeds what the terms so far can add, so only then is the k-th worth finding.
                if reach[0] - reach[i] > reach[i] and len(scores) > k:
                    bar = max(least, np.partition(scores, -k)[-k])
                if reach[i] < bar:
                    survivors = np.flatnonzero(scores)
            if survivors is None:
                scores[docs] += repeats * adds
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
                held = docs[at] == survivors
                scores[survivors[held]] += repeats * adds[at[held]]
        found = np.flatnonzero(scores >= max(least, 1))
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[np.lexsort((self.order[found], -scores[found]))[:k]]
        return found, scores[found]


def _search(counted: DataFrame, items: list[tuple], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents for each of ``items`` (row, item_id, terms, times) in every task."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bars = {}  # the k best scores of each item so far

        def shard(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents = _Shard(held, n_docs, n_terms, weights)
            for row, item_id, wanted, times in items:
                kept = bars.get(row, np.zeros(0, np.int64))
                found, scores = documents.best(wanted, times, k, kept[-1] if len(kept) == k else 0)
                if len(found):
                    bars[row] = np.sort(np.concatenate([kept, scores]))[::-1][:k]
                    same = [pa.array([v] * len(found), pa.int64()) for v in (row, item_id)]
                    yield pa.RecordBatch.from_arrays([*same, documents.ids.take(pa.array(found)), pa.array(scores)], ["row", "item_id", "doc_id", "score"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten())
            if size >= SHARD:
                yield from shard(held)
                held, size = [], 0
        if held:
            yield from shard(held)

    return counted.mapInArrow(score, "row long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by ``doc_id``,
    null last.  Only scores above 0 count, so an item may have fewer rows, and one without terms has
    none.  Null and empty texts hold no terms.  Items that repeat another's id and text are that
    item; repeated documents are ranked one by one.
    """
    items = saved(items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct().withColumn("row", F.monotonically_increasing_id()), "items")
    n_items, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    ranked = None
    for block in in_blocks(items, 1 + max(2 * n_items // ITEMS, 2 * chars // ITEM_CHARS)):
        tallies = [Counter(terms(text)) for text in block["text"].to_pylist()]
        numbers = {term: i for i, term in enumerate(dict.fromkeys(term for tally in tallies for term in tally))}
        counted = saved(_count_terms(docs, numbers), "counted-terms")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held_by = _document_frequencies(counted, len(numbers))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held_by], np.int64)
        searched = []
        for row, item_id, tally in zip(block["row"].to_pylist(), block["item_id"].to_pylist(), tallies):
            wanted = sorted((numbers[term] for term in tally), key=lambda t: (held_by[t], t))
            times = {numbers[term]: n for term, n in tally.items()}
            searched.append((row, item_id, np.array(wanted, np.int64), np.array([times[t] for t in wanted], np.int64)))
        found = _search(counted, [s for s in searched if len(s[2])], weights, n_docs, n_terms, k)
        ranked = found if ranked is None else ranked.unionByName(found)
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
