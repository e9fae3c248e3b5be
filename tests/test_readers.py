"""Readers of JSON Lines files.  The lines are made up for these tests."""

import gzip
import os

from snapsift.plans.inventory import infer_fields
from snapsift.sources.files import scan_jsonl, scan_jsonl_gz, scan_jsonl_pruned


def _write(path, lines, opener=open):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wt") as file:
        file.write("\n".join(lines) + "\n")


def test_folders_do_not_replace_fields(spark, tmp):
    _write(f"{tmp}/authors/updated_date=2020-01-01/part_0.json", ['{"id": "A1", "updated_date": "2019-05-05", "n": {"m": [1]}}'])
    _write(f"{tmp}/authors/updated_date=2020-01-02/part_0.json", ['{"id": "A2"}'])
    got = sorted(scan_jsonl(spark, f"{tmp}/authors").select("id", "updated_date", "n.m").collect())
    assert [tuple(r) for r in got] == [("A1", "2019-05-05", [1]), ("A2", None, None)]


def test_fields_that_differ_by_case_stay_apart(spark, tmp):
    _write(f"{tmp}/part_0.gz", ['{"Name": "a", "name": 1}', '{"name": 2}', "{broken"], gzip.open)
    assert {"Name", "name"} <= set(scan_jsonl_gz(spark, tmp).columns)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    got = infer_fields(spark, tmp, "*.gz").collect()
    assert sorted(map(tuple, got)) == [("Name", 1, "string"), ("name", 2, "bigint")]


def test_fields_without_values_are_left_out(spark, tmp):
    _write(f"{tmp}/a.json", ['{"id": 1, "never": null, "list": [], "inner": {"x": null}}', '{"id": 2, "inner": {"y": 1}}'])
    found = scan_jsonl_pruned(spark, tmp)
    assert found.columns == ["id", "inner"] and found.schema["inner"].dataType.names == ["y"]
