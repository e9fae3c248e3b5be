"""Ranked search, resampling and nearest neighbours against brute force in plain Python.

All texts and vectors of odd rows are made up for these tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsift.llm import jobs, nearest, ranked_search, resampling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked_by_hand(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held_by = Counter(t for _, c in counted for t in c)
    for item_id, text in items:
        found = []
        for doc_id, tally in counted:
            m = 100 - 25 + (25 * tally.total() * n_docs) // n_terms
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[term] + 1)))
                score += weight * ((1_000_000_000 * tally[term]) // (1000 * tally[term] + 12 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(found)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("shard", [2_000_000, 3_000])
def test_ranked_documents_match_a_full_scoring(spark, data_dir, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text")
    got = sorted(map(tuple, ranked_search.rank_documents(docs, items, k=5).collect()))
    assert got == sorted(ranked_by_hand(docs.collect(), items.collect(), 5))


def test_ranking_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 3)  # several passes
    docs = [(1, "Ärger MIT Öl"), (2, "ärger mit öl"), (2, "ärger mit öl"), (3, None), (4, ""), (5, "..."), (None, "mit öl öl"), (6, "mit " * 50_000), (7, "x1 y-z")]
    items = [(1, "ÄRGER öl"), (2, None), (3, "mit, mit öl!"), (3, "mit, mit öl!"), (4, "absent"), (5, "Z"), (None, "y")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit("?"))
    got = ranked_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=3)
    key = lambda row: [(v is None, v) for v in row]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(ranked_by_hand(docs, dict.fromkeys(items), 3), key=key)


def resampled_by_hand(docs, target):
    buckets = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in terms(text)]
    source, wanted = (Counter(b for text in texts for b in buckets(text)) for texts in ([t for _, t in docs], target))
    s_all, t_all = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
    rows = []
    for doc_id, text in docs:
        features = buckets(text)
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i for i, r in enumerate(able[: 10 * len(able) // 100], 1)}
    return [(*r, ranks.get(id(r))) for r in rows]


def test_resampling_matches_a_sort_on_one_machine(spark, data_dir, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", (64, 64))  # many blocks
    monkeypatch.setattr(resampling, "DIGIT", 5)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    text = "Some words of a text that is long enough to be drawn, which takes at least twenty words of one kind or another."
    docs += [(-5, text), (-(1 << 63), text), ((1 << 63) - 1, text), (None, text), (-5, None), (-6, "")]
    target = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect()]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(*frames)
    key = lambda row: [(v is None, v) for v in row]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(resampled_by_hand(docs, target), key=key)


def test_radix_sort_is_a_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", (16, 16))
    rng = np.random.default_rng(3)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(0, 3, 2000), rng.integers(0, 1 << 40, 2000))]
    placed = resampling.radix_sorted(spark.createDataFrame(rows, "a long, b long").repartition(7), "a", "b").collect()
    assert sorted(r.place for r in placed) == list(range(2000))
    assert [(r.a, r.b) for r in sorted(placed, key=lambda r: r.place)] == sorted(rows)


def nearest_by_hand(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(np.array(v) != 0)]
    ids, matrix = [i for i, _ in usable], np.array([v / np.linalg.norm(v) for _, v in usable])
    found = {}
    for q, i in enumerate(ids):
        if i % 50 == 0:
            scores = matrix @ matrix[q]
            found[i] = sorted((-round(s, 9), j) for p, (s, j) in enumerate(zip(scores, ids)) if p != q)[:k]
    return found


def test_recall_of_nearest_vectors(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    got = jobs.nearest_embeddings(spark, f"{data_dir}/sf0.1").collect()
    best = nearest_by_hand([(r.vec_id, r.embedding) for r in vectors.collect()], 5)
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, i) for q in sorted(best) for i in range(1, 6)]
    exact = {(q, j): -s for q, near in best.items() for s, j in near}
    hits = [r for r in got if (r.query_id, r.vec_id) in exact]
    assert len(hits) >= 0.98 * len(exact)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-8 for r in hits)


def test_nearest_of_odd_vectors(spark):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((30, 8)).tolist()
    rows = [(i, x) for i, x in enumerate(v)] + [(50, v[0]), (51, [2 * x for x in v[0]]), (52, None), (53, []), (54, [0.0] * 8), (55, [1.0, None] * 4), (56, [float("nan")] * 8), (57, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + [(None, v[3]), (100, [1.0, 2.0]), (101, [1.0])], "vec_id long, embedding array<double>").withColumn("row", F.lit("?"))
    got = nearest.nearest_vectors(frame, F.col("vec_id") % 50 == 0, k=40).collect()
    assert {r.query_id for r in got} == {0, 50}  # no other vector is as short as that of 100
    ranked = [(r.vec_id, round(r.score, 9)) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0]
    assert ranked[:2] == [(50, 1.0), (51, 1.0)]
    assert len(ranked) == 32 and sum(i is None for i, _ in ranked) == 1
    assert [i for i, _ in ranked if i is not None and i < 50 and i != 3] == [j for _, j in nearest_by_hand(rows, 40)[0] if j < 50 and j != 3]
    assert nearest.nearest_vectors(frame.limit(0), F.col("vec_id") % 50 == 0).collect() == []
