import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from snapsift.operators.snapshot import profile_lines
from snapsift.plans.inventory import part_line_counts
from snapsift.plans.rechunk import rechunk_jsonl
from snapsift.sources.files import scan_raw_lines


def write_gz(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def listing(path):
    return sorted(f for f in os.listdir(path) if not f.startswith("."))


def snapshot(root):
    """A made-up works snapshot with odd lines."""
    a = [
        json.dumps({"id": "W1", "publication_year": 2020, "abstract_inverted_index": {"The": [0], "the": [1]}}),
        json.dumps({"id": "W2", "publication_year": "2021", "display_name": "Ünïcode"}),
        "{'id': 'W3', 'publication_year': 2020}",
        '{"id": "W4", "publication_date": "2020-99-99"}',
        '{"id": "W5", "publication_year": 2020',
        "",
    ]
    b = [json.dumps({"id": "W6", "publication_year": 2019.0}), json.dumps({"id": "W1", "publication_year": 2020})]
    write_gz(root, "updated_date=2020-01-01/part_0000.gz", a)
    write_gz(root, "updated_date=2021-01-01/part_0000.gz", b)
    return a + b


def test_split_plan_has_no_shuffle(spark, tmp):
    from snapsift.functions.years import resolve_year

    src = os.path.join(tmp, "src")
    snapshot(src)
    df = scan_raw_lines(spark, src).where(resolve_year(F.col("line")).isin(2020))
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_rechunk_keeps_every_line(spark, tmp):
    src, out = os.path.join(tmp, "src"), os.path.join(tmp, "out")
    lines = snapshot(src)
    rechunk_jsonl(spark, src, out, max_lines=2)
    back = spark.read.text(f"{out}/*/*.gz").select("value", F.col("_metadata.file_path").alias("f"))
    assert sorted(r.value for r in back.collect()) == sorted(lines)
    assert max(r["count"] for r in back.groupBy("f").count().collect()) <= 2
    assert listing(out) == ["updated_date=2020-01-01", "updated_date=2021-01-01"]


def test_part_counts(spark, tmp):
    root = os.path.join(tmp, "snap")
    write_gz(root, "works/updated_date=2020-01-01/part_0000.gz", ["{}", "bad", ""])
    write_gz(root, "authors/updated_date=2020-01-01/part_0001.gz", [])
    got = {r.part_path: (r.n_lines, r.n_bytes) for r in part_line_counts(spark, root).collect()}
    assert got == {"works/updated_date=2020-01-01/part_0000.gz": (3, 8), "authors/updated_date=2020-01-01/part_0001.gz": (0, 0)}


def test_manifest_reconcile_statuses(spark, tmp):
    from snapsift.plans.inventory import reconcile_files
    from snapsift.sources.files import read_manifest

    root = os.path.join(tmp, "snap")
    write_gz(root, "works/updated_date=2020-01-01/part_0000.gz", ["{}", "{}"])
    write_gz(root, "works/updated_date=2020-01-01/part_0001.gz", ["{}"])
    write_gz(root, "works/updated_date=2020-01-02/part_0000.gz", ["{}"])
    write_gz(root, "works/updated_date=2020-01-03/part_0000.gz", ["{}"])
    def size(rel):
        return os.path.getsize(os.path.join(root, rel))

    p = "s3://bucket/data/"
    entries = [
        {"url": p + "works/updated_date=2020-01-01/part_0000.gz", "meta": {"content_length": size("works/updated_date=2020-01-01/part_0000.gz"), "record_count": 2}},
        {"url": p + "works/updated_date=2020-01-01/part_0001.gz", "meta": {"content_length": size("works/updated_date=2020-01-01/part_0001.gz"), "record_count": 5}},
        {"url": p + "works/updated_date=2020-01-02/part_0000.gz", "meta": {"content_length": 1, "record_count": 1}},
        {"url": p + "works/updated_date=2020-01-09/part_0000.gz", "meta": {"content_length": 10, "record_count": 3}},
    ]
    mpath = os.path.join(tmp, "manifest")
    with open(mpath, "w") as fh:
        json.dump({"entries": entries, "meta": {"content_length": 0, "record_count": 0}}, fh, indent=2)
    manifest = read_manifest(spark, mpath)
    assert {r.entity for r in manifest.collect()} == {"works"}
    got = {r.part_path.split("/", 1)[1]: r.status for r in reconcile_files(spark, manifest, root, p).collect()}
    assert got == {
        "updated_date=2020-01-01/part_0000.gz": "ok",
        "updated_date=2020-01-01/part_0001.gz": "count_mismatch",
        "updated_date=2020-01-02/part_0000.gz": "size_mismatch",
        "updated_date=2020-01-03/part_0000.gz": "unlisted",
        "updated_date=2020-01-09/part_0000.gz": "missing",
    }
