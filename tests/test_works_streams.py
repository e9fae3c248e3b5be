"""Tables that follow arriving parts, against one merge over all lines.

The lines, parts and listings are made up for these tests.
"""

import json
import random

import pytest
from pyspark.sql import functions as F

from snapsift.streaming import reloads

ROUNDS = 7


@pytest.fixture(scope="module")
def lines():
    """(line_id, part, round, folder date, line) with hot and rare works, old versions that land late and corrupt lines."""
    rng = random.Random(4)
    rows = []
    for part in range(20):
        landed, day = rng.randrange(1, ROUNDS + 1), f"2020-01-{rng.randrange(1, 29):02}"
        for _ in range(rng.randrange(8)):
            work = {"id": rng.choice(["W1", "W1", "W2", f"W{rng.randrange(3, 30)}", None]), "type": rng.choice(["article", "book", 7, None]),
                    "publication_year": rng.choice([2020, "2021", None]), "cited_by_count": rng.choice([0, 3, "5", None]), "updated_date": rng.choice([None, "2020-05-01", "2020-06-01"])}
            rows.append((len(rows), part, landed, day, rng.choice([json.dumps(work)] * 9 + ["{broken"])))
    return rows


def merged_by_hand(lines, until):
    """The current version (order, line_id, work) of each work over the lines landed up to a round."""
    best = {}
    for line_id, _, landed, day, line in lines:
        work = json.loads(line) if line.startswith("{\"") else {}
        if landed <= until and work.get("id"):
            version = ((day, work["updated_date"] or "", line_id), line_id, work)
            best[work["id"]] = max(version, best.get(work["id"], version), key=lambda v: v[0])
    return best


def announce(spark, lines, folder, number):
    parts = sorted({(f"works/{part}", "works", number) for _, part, landed, *_ in lines if landed == number})
    repeats = [(f"works/{part}", "works", number) for _, part, landed, *_ in lines[:30] if landed < number]  # these land nothing
    rows = spark.createDataFrame(parts + repeats + [("authors/x", "authors", number)], "part_path string, entity string, sync_round int")
    rows.withColumn("arrived_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(folder)


def follow(spark, lines, tmp, start, table):
    """Run ``start`` after some of the rounds, so that it goes on from its checkpoint with one or more rounds at once."""
    frame = spark.createDataFrame([(i, f"updated_date={day}", f"works/{part}", line) for i, part, _, day, line in lines], "line_id long, folder string, part_path string, line string")
    for number in range(1, ROUNDS + 1):
        announce(spark, lines, f"{tmp}/arrivals", number)
        if number in (1, 4, 5, ROUNDS):
            start(spark, f"{tmp}/arrivals", lambda parts: frame.join(parts, "part_path"), table, f"{tmp}/checkpoint").awaitTermination()


def summary_by_hand(lines, until):
    rows = {}
    for _, _, work in merged_by_hand(lines, until).values():
        key = work["publication_year"] and int(work["publication_year"]), work["type"] if isinstance(work["type"], str) else None
        n, cited = rows.get(key, (0, 0))
        rows[key] = n + 1, cited + int(work["cited_by_count"] or 0)
    return rows


def test_parts_are_replaced_when_rewritten(spark, tmp):
    manifest = spark.createDataFrame([("s3://b/works/a", 10), ("s3://b/works/b", 10), ("s3://b/works/d", 5)], "url string, content_length long")
    sizes = {"works/a": [4, 10, 10, 10, 10], "works/b": [10, 10, 3, 10, 10], "works/c": [None, 1, 2, 3, 3], "works/d": [1, 1, 1, 1, 1], "works/e": [None, None, None, None, 9]}
    sums = {"works/a": "AAbBB", "works/b": "xxyxx", "works/c": "-1123", "works/d": "11111", "works/e": "----e"}
    lines = spark.createDataFrame([("works/a", "{1"), ("works/a", "{1"), ("works/b", ""), ("works/c", "x")], "part_path string, line string")
    for i in range(5):
        rows = [(path, "works", i + 1, size[i], sums[path][i]) for path, size in sizes.items() if size[i]]
        spark.createDataFrame(rows, reloads.LISTINGS).coalesce(1).write.mode("append").parquet(f"{tmp}/listings")
        if i != 2:
            args = manifest, "s3://b/", lambda parts: lines.join(parts, "part_path"), f"{tmp}/table", f"{tmp}/checkpoint"
            reloads.start_part_reloads(spark, f"{tmp}/listings", *args).awaitTermination()
    got = sorted(map(tuple, reloads.loaded_parts(spark, f"{tmp}/table").collect()))
    assert got == [("works/a", 2, 3, 2, "b", 2), ("works/b", 1, 1, 1, "x", 1), ("works/c", 2, 5, 3, "3", 1), ("works/e", 5, 5, 1, "e", 0)]
    held = reloads.landed_lines(spark, f"{tmp}/table").collect()
    assert sorted((r.part_path, r.checksum, r.line) for r in held) == [("works/a", "b", "{1"), ("works/a", "b", "{1"), ("works/b", "x", ""), ("works/c", "3", "x")]
