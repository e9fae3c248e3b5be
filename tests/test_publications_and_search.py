"""Publications, title search, indexed versions and shard routing against plain Python.

Small tables and ids are made up for these tests.
"""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from snapsift.operators.snapshot import indexed_version_history


def _lines(spark, works):
    """Lines of (folder day, work)."""
    rows = [(i, f"updated_date=2020-01-{day:02}", json.dumps(work)) for i, (day, work) in enumerate(works)]
    return spark.createDataFrame(rows, "line_id long, folder string, line string").withColumns({"part_name": F.lit("p"), "line_no": F.col("line_id")})


def test_documents_meet_the_version_in_force(spark):
    rng = random.Random(6)
    works = [(rng.randrange(1, 28), {"id": f"W{rng.choice([1, 1, 1, 2, 3, 4])}", "title": rng.choice("ab"), "updated_date": rng.choice([None, "2020-01-01", "2020-01-02"])}) for _ in range(80)]
    docs = [(f"raw_{i % 2}", f"d{i}", json.dumps({"id": f"W{rng.randrange(1, 6)}"}), f"2020-01-{rng.randrange(1, 30):02} {rng.choice(['00:00:00', '23:59:59.9'])}") for i in range(60)]
    docs += [("articles", "d0", '{"id": "W1"}', "2020-01-05"), ("raw_0", "none", "{}", "2020-01-05")]
    indexed = spark.createDataFrame(docs, "index_name string, doc_id string, body string, at string").withColumn("indexed_at", F.to_timestamp("at"))
    got = {(r.index_name, r.doc_id): (r.work_id, r.line_id, r.n_newer) for r in indexed_version_history(indexed, _lines(spark, works)).collect()}
    want = {}
    for index, doc_id, body, at in docs:
        work = json.loads(body).get("id")
        log = sorted((day, w["updated_date"] or "", i, w) for i, (day, w) in enumerate(works) if w["id"] == work)
        versions = [v for before, v in zip([None, *log], log) if before is None or before[3] != v[3]]
        if index.startswith("raw_") and versions:
            met = [n for n, v in enumerate(versions) if v[0] <= int(at[8:10])]
            want[index, doc_id] = (work, versions[met[-1]][2], len(versions) - met[-1] - 1) if met else (work, None, len(versions))
    assert got == want
