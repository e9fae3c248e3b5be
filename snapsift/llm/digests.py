"""Similarity digests: improbable features of a text in a chain of Bloom filters.

Every window of 32 bytes is ranked by how improbable its collision entropy is for text.
A window that ranks first among its neighbours often enough is a feature.  Features are
hashed into Bloom filters, each holding a fixed number before the next begins.  Texts that
share passages share features, so their filters have more bits in common than chance gives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 32
#: Pairs of equal bytes in a window of ordinary text: mean and spread of the logarithm.
TYPICAL, SPREAD = 3.65, 0.3
#: Windows with more equal pairs are runs of few characters, which many texts share.
REPETITIVE = 200
#: A feature ranks first in so many of the neighbourhoods that it lies in, one for each byte of a window.
POPULAR = 8
FILTER_BYTES = 256
BITS = 5  # set for each feature
FEATURES = 128  # held by each filter
#: Bytes of short texts that are ranked together.
TOGETHER = 1 << 18

NONE = 1 << 20


def _ranks() -> np.ndarray:
    """The rank of a window by its number of equal pairs: the less probable, the lower."""
    pairs = np.arange(WINDOW * (WINDOW - 1) // 2 + 1)
    odd = np.abs(np.log(np.maximum(pairs, 1)) - TYPICAL) / SPREAD
    return np.where(pairs > REPETITIVE, NONE, 10_000 - np.minimum(1000 * odd, 10_000)).astype(np.int64)


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """How many pairs of equal bytes each window has; they fix its collision entropy."""
    ahead, behind = np.zeros((2, len(data)), np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        ahead[:-gap] += same
        behind[gap:] += same
    # `ahead` and `behind` count a byte's equals among its neighbours on either side, fewer
    # than a window away.  As the window moves on, it loses the pairs of its first byte and
    # gains those of the byte that follows it.
    first = sum(int(np.count_nonzero(data[gap:WINDOW] == data[: WINDOW - gap])) for gap in range(1, WINDOW))
    steps = behind[WINDOW:].astype(np.int32) - ahead[: len(data) - WINDOW]
    return first + np.concatenate(([0], np.cumsum(steps)))


def feature_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which text each feature is in and where it begins, in order; no text affects another."""
    lengths = np.array([len(t) for t in texts])
    pad = bytes(WINDOW)
    data = np.frombuffer(b"".join((pad, *texts, pad)), np.uint8)
    begins = WINDOW + np.cumsum(lengths) - lengths
    rank = _ranks()[equal_pairs(data)]
    # Windows that reach out of a text rank last; they keep neighbourhoods inside one text.
    inside = np.zeros(len(rank) + 1, np.int64)
    whole = lengths >= WINDOW
    inside[begins[whole]] += 1
    inside[(begins + lengths - WINDOW + 1)[whole]] -= 1
    rank[np.cumsum(inside)[:-1] == 0] = NONE
    key, width = (rank << 32) + np.arange(len(rank)), 1
    while width < WINDOW:
        key = np.minimum(key[:-width], key[width:])
        width *= 2
    turns = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    key = key[turns[:-1]][(np.diff(turns) >= POPULAR)]
    places = key[key < NONE << 32] & 0xFFFFFFFF
    text = np.searchsorted(begins, places, "right") - 1
    return text, places - begins[text]


def digests(texts: list[str | None]) -> list[bytes]:
    """For each text its chain of filters, empty for a text without characters.

    A text without a feature, such as one shorter than a window, is a feature as a whole.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    out: list[bytes] = []
    group: list[bytes] = []
    for i, text in enumerate(data):
        group.append(text)
        if i + 1 == len(data) or sum(map(len, group)) + len(data[i + 1]) > TOGETHER:
            out += _digest_group(group)
            group = []
    return out


def _digest_group(texts: list[bytes]) -> list[bytes]:
    text, place = feature_places(texts)
    hashes = [xxhash.xxh64_intdigest(texts[t][p : p + WINDOW]) for t, p in zip(text.tolist(), place.tolist())]
    bare = np.setdiff1d([i for i, t in enumerate(texts) if t], text).astype(int)
    hashes = np.array(hashes + [xxhash.xxh64_intdigest(texts[i]) for i in bare], np.uint64)
    text = np.concatenate((text, bare))
    order = np.argsort(text, kind="stable")
    text, hashes = text[order], hashes[order]
    count = np.bincount(text, minlength=len(texts))
    filters = -(-count // FEATURES)
    first_filter, first_feature = np.cumsum(filters) - filters, np.cumsum(count) - count
    filter_of = first_filter[text] + (np.arange(len(text)) - first_feature[text]) // FEATURES
    chain = np.zeros((int(filters.sum()), FILTER_BYTES * 8), np.uint8)
    for k in range(BITS):
        chain[filter_of, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BYTES * 8)] = 1
    packed = np.packbits(chain, axis=1)
    return [packed[a : a + n].tobytes() for a, n in zip(first_filter.tolist(), filters.tolist())]


def likeness(a: bytes, b: bytes) -> float:
    """How alike two digests are, from 0 (no more common bits than chance) to 1.

    Each filter of the shorter chain is held against its best match in the other; filters
    count by the bits that they have set.  Two empty texts are alike, an empty one is like
    no other.
    """
    if a == b:
        return 1.0
    short, long = sorted((_filters(a), _filters(b)), key=len)
    if not len(short):
        return 0.0
    size = FILTER_BYTES * 8
    n_short, n_long = np.bitwise_count(short).sum(1, dtype=int), np.bitwise_count(long).sum(1, dtype=int)
    best = []
    for bits, n in zip(short, n_short):
        common = np.bitwise_count(long & bits).sum(1, dtype=int)
        chance = n * n_long / size
        most = np.minimum(n, n_long)
        best.append(float(np.max(np.where(most > chance, (common - chance) / np.maximum(most - chance, 1e-9), 0))))
    return float(np.clip(np.average(best, weights=n_short), 0, 1))


def _filters(digest: bytes) -> np.ndarray:
    return np.frombuffer(digest, np.uint8).reshape(-1, FILTER_BYTES)


def fingerprint(text: Column) -> Column:
    """The digest of each text; null and empty texts have an empty one, equal texts equal ones."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(digests(texts.tolist()), dtype=object)

    return of(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right)], dtype=float)

    return of(a, b)
