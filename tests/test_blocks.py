"""Parts in blocks against the files they were made of.  The lines are made up for this test."""

import gzip
import os
import random

from pyspark.sql import functions as F

from snapsift.plans import blocks


def test_blocks_hold_the_file_byte_for_byte(spark, tmp, monkeypatch):
    monkeypatch.setattr(blocks, "CHUNK", 50)
    rng = random.Random(1)
    line = lambda: rng.choice(["", " ", "{broken", "é" * rng.randrange(90), "x" * 300, '{"id": 1}\r'])
    parts = {f"updated_date=2020-01-0{i % 3 + 1}/part_{i}.gz": "".join(line() + "\n" for _ in range(n)).encode() for i, n in enumerate([0, 1, 6, 7, 8, 14, 500])}
    parts["updated_date=2020-01-01/part 9+1.gz"] = b"one\ntwo\nno end"
    for name, content in parts.items():
        os.makedirs(os.path.dirname(f"{tmp}/in/{name}"), exist_ok=True)
        with gzip.open(f"{tmp}/in/{name}", "wb") as file:
            file.write(content)
    for _ in range(2):  # a second run changes nothing
        blocks.index_blocks(spark, f"{tmp}/in", f"{tmp}/out", block_lines=7)
    assert {name: gzip.open(f"{tmp}/out/{name}").read() for name in parts} == parts
    found = blocks.read_blocks(spark, f"{tmp}/out", stretch=1000).withColumn("task", F.spark_partition_id()).collect()
    for name, content in parts.items():
        own = sorted((r for r in found if r.part == name), key=lambda r: r.block)
        assert b"".join(r.content for r in own) == content and [r.block for r in own] == list(range(len(own)))
        assert all(r.n_lines == r.content.count(b"\n") + (not r.content.endswith(b"\n")) for r in own)
        assert [r.n_lines for r in own[:-1]] == [7] * (len(own) - 1)
    assert len({r.task for r in found if r.part.endswith("part_6.gz")}) > 1
    lines = blocks.read_lines(spark, f"{tmp}/out").groupBy("part").count().collect()
    assert {r.part: r["count"] for r in lines} == {name: content.count(b"\n") + (not content.endswith(b"\n")) for name, content in parts.items() if content}
