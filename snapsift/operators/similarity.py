"""Near-duplicate titles: pairs that share most of their words, found exactly.

Each title becomes its set of normalized words.  Two sets that are similar enough share a
certain number of words, so they have a group of their shared words in common that is among
the rarest words of both.  Sets only meet under such groups.  The larger the groups, the fewer
sets meet that are not similar: for most titles a group is nearly all that similar ones must
share, so the candidates grow with the pairs to be found and not with the square of the
titles.  Every candidate is then checked by its exact Jaccard similarity.

Works with the same word set are collapsed first, so a title shared by a large share of the
works (a recurring "table of contents") adds no candidate pairs.  Its works still pair with
each other at similarity 1, and pairs of sets are expanded to the works that carry them; both
expansions are equi-joins on the set, which adaptive execution splits when one set is hot.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import combinations
from math import ceil, comb, floor, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import title_word_list
from ..plans.session import saved
from .works import current_works

#: Keeps products of a threshold and a size from being rounded above a whole number.
_SLACK = 1e-9


#: Groups that a set forms for partners of about one size, or four for each of its words if that is more.
GROUPS = 128


def jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _shared(threshold: float, m: int, n: int) -> int:
    """Words that similar sets of ``m`` and ``n`` words share at least."""
    return ceil(threshold / (1 + threshold) * (m + n) - _SLACK)


def _size_class(n: int) -> int:
    """Sizes up to 16 are classes of their own from 8 on; larger ones share one with those within a tenth."""
    return floor(8 * log2(n))


@lru_cache(None)
def _group_size(threshold: float, size_class: int) -> int:
    """Words of a group under which sets of a class meet partners that are as large or larger."""
    sizes = [m for m in range(floor(2 ** (size_class / 8)), ceil(2 ** ((size_class + 1) / 8)) + 1) if _size_class(m) == size_class]
    spare = max((n := floor(m / threshold + _SLACK)) - _shared(threshold, m, n) for m in sizes)
    most, size = max(GROUPS, 4 * sizes[0]), 1
    while size < _shared(threshold, sizes[0], sizes[0]) and comb(spare + size + 1, size + 1) <= most:
        size += 1
    return size


@lru_cache(None)
def _groups(threshold: float, n: int, larger: bool) -> list[tuple[int, np.ndarray]]:
    """Groups of a set of ``n`` words, given by their ranks in rarity, for each size class of the smaller partner.

    The set itself is the smaller one unless ``larger``.  Of two sets that share ``s`` words,
    the ``k`` rarest of these are among the first ``n - s + k`` words of each.
    """
    smaller = range(max(1, ceil(threshold * n - _SLACK)), n + 1) if larger else [n]
    least = {_size_class(m): m for m in reversed(smaller)}
    sizes = {c: _group_size(threshold, c) for c in least}
    return [(c, np.array(list(combinations(range(n - _shared(threshold, m, n) + sizes[c]), sizes[c])))) for c, m in least.items()]


def _group_keys(threshold: float, larger: bool) -> Callable[[Column], Column]:
    """Hashes of a set's groups, from the hashes of its words with the rarest first."""

    @F.pandas_udf("array<long>")
    def keys(sets: pd.Series) -> pd.Series:
        found = np.empty(len(sets), object)
        for n, at in sets.groupby(sets.map(len).to_numpy()).indices.items():
            words = np.stack(sets.to_numpy()[at])
            of_all = np.concatenate([sum(words[:, ranks] for ranks in groups.T) + c for c, groups in _groups(threshold, int(n), larger)], axis=1)
            for row, own in zip(at, of_all):
                found[row] = own
        return pd.Series(found)

    return keys


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``set_a`` < ``set_b`` of ``sets`` (set, words) with a group of rare words in common; no similar pair is missing."""
    words = sets.select("set", F.explode("words").alias("word"))
    ranked = words.join(words.groupBy("word").count(), "word").groupBy("set").agg(
        F.array_sort(F.collect_list(F.struct("count", "word"))).alias("by_rarity")
    )
    ranked = saved(ranked.select("set", F.transform("by_rarity", lambda w: F.xxhash64(w["word"])).alias("hashes")), "rare-words")
    of = lambda larger: ranked.select("set", F.size("hashes").alias("n"), F.explode(_group_keys(threshold, larger)("hashes")).alias("key"))
    # Sets have far more groups than the size of their table tells, so neither side is one to broadcast.
    a, b = of(False).alias("a"), of(True).hint("merge").alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.struct("a.n", "a.set") < F.struct("b.n", "b.set")))
    return pairs.select(F.least("a.set", "b.set").alias("set_a"), F.greatest("a.set", "b.set").alias("set_b")).distinct()


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``set_a`` < ``set_b`` of ``sets`` (set, words) with a Jaccard ``similarity`` of the threshold or more."""
    pairs = candidate_pairs(sets, threshold)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(f"set_{side}"), F.col("words").alias(f"words_{side}")), f"set_{side}")
    return pairs.select("set_a", "set_b", jaccard(F.col("words_a"), F.col("words_b")).alias("similarity")).where(F.col("similarity") >= threshold)


def near_duplicate_titles(work_lines: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    cur = current_works(work_lines, ["title"], with_year=False).where(F.col("title").isNotNull())
    # Exploding a one-element array keeps the word-count filter from being
    # pushed below the Python tokenizer, which would run it twice.
    tokens = cur.select("id", F.explode(F.array(title_word_list(F.col("title")))).alias("tokens"))
    titles = tokens.where(F.size("tokens") >= min_words).select("id", F.array_sort(F.array_distinct("tokens")).alias("words"))
    titles = saved(titles, "title-words")
    sets = saved(titles.select("words").distinct().select(F.monotonically_increasing_id().alias("set"), "words"), "word-sets")
    works = saved(titles.join(sets, "words").select("id", "set"), "titles")
    x, y = works.alias("x"), works.alias("y")
    ids = F.least("x.id", "y.id").alias("id_a"), F.greatest("x.id", "y.id").alias("id_b")
    across = similar_sets(sets, threshold).join(x, F.col("set_a") == F.col("x.set")).join(y, F.col("set_b") == F.col("y.set"))
    same = x.join(y, (F.col("x.set") == F.col("y.set")) & (F.col("x.id") < F.col("y.id")))
    return across.select(*ids, "similarity").unionByName(same.select(*ids, F.lit(1.0).alias("similarity")))
