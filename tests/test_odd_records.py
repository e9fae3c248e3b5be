"""Odd single records must neither stop a job nor change its counts.  All records here are made up."""

import json
import os

from pyspark.sql import functions as F
from snapsift.functions.records import members
from snapsift.operators import analytics, articles, snapshot
from snapsift.operators.graph import connected_components
from snapsift.plans.rechunk import rechunk_jsonl
from snapsift.sources.files import relative_path, scan_raw_lines


def _lines(spark, objects, entity=None):
    rows = [(i, "updated_date=2020-01-01", "part_0000.gz", i, o if isinstance(o, str) else json.dumps(o)) for i, o in enumerate(objects)]
    lines = spark.createDataFrame(rows, "line_id long, folder string, part_name string, line_no long, line string")
    return lines.withColumn("entity", F.lit(entity)) if entity else lines


def test_a_long_path_is_one_component(spark):
    ends = [(i, i + 1) for i in range(400)]
    found = connected_components(spark.range(401), spark.createDataFrame(ends, "src long, dst long"))
    assert {r.component for r in found.collect()} == {0}


def test_emptiness_of_long_and_nested_values(spark):
    values = {"long": "x" * 1_000_000, "list": ["", ":"], "none": None, "blank": "", "hollow": {"a": [], "b": [{"c": ""}]}, "no": False}
    fill = articles.field_fill(_lines(spark, [{k: [v] if k == "long" else v for k, v in values.items()}]))
    assert {r.field for r in fill.collect() if r.n_lines} == {"long", "list", "no"}


def test_the_last_of_a_repeated_key_counts_once(spark):
    lines = _lines(spark, ['{"a": 1, "a": 2.5, "b": 1}', {"b": 2021.0}])
    found = lines.where("line_id = 0").select(F.to_json(members("line")).alias("m")).first().m
    assert json.loads(found, object_pairs_hook=list) == [["a", 2.5], ["b", 1]] or json.loads(found, object_pairs_hook=list) == [("a", 2.5), ("b", 1)]
    fields = {r.field: (r.n_lines, r.spark_type) for r in snapshot.infer_top_level_fields(lines).collect()}
    assert fields == {"a": (1, "double"), "b": (2, "double")}


def test_missing_lists_do_not_hide_the_others(spark):
    authors = [{"author": {"id": "A"}}, {"author": {"id": "B"}, "institutions": [{"id": "I"}]}]
    lines = _lines(spark, [{"id": "W", "authorships": authors}])
    assert [tuple(r) for r in analytics.institution_work_counts(lines).collect()] == [("I", 1, 1)]
    text = spark.createDataFrame([('{"a": [0], "b": null, "c": [1]}',)], "t string")
    assert text.select(snapshot.rebuild_abstract(F.col("t"))["abstract"]).first()[0] == "a c"


def test_a_year_listed_twice_is_one_record(spark):
    counts = [{"year": 2020, "works_count": 1}, {"year": 2020, "works_count": 2}]
    lines = _lines(spark, [{"id": "A", "counts_by_year": counts}], entity="authors")
    assert [tuple(r) for r in analytics.entity_counts_by_year(lines).collect()] == [("authors", 2020, 1, 3)]


def test_a_gap_of_exactly_half_an_hour_ends_a_burst(spark):
    rows = [("works", p, f"2024-01-01 {t}") for p, t in (("a", "10:00:00"), ("b", "10:30:00"), ("c", "10:59:59"))]
    arrivals = spark.createDataFrame(rows, "entity string, part_path string, at string").withColumn("arrived_at", F.to_timestamp("at"))
    assert sorted(r.n_events for r in snapshot.arrival_bursts(arrivals).collect()) == [1, 2]


def test_lines_and_folders_survive_whole(spark, tmp):
    source = f"{tmp}/with space+plus/updated_date=2020-01-01"
    os.makedirs(source)
    text = b'{"id": 1}\r\n{"a": "x\ry"}\n'
    with open(f"{source}/part_0000.txt", "wb") as file:
        file.write(text)
    rechunk_jsonl(spark, os.path.dirname(source), f"{tmp}/out", pattern="*/*.txt")
    lines = scan_raw_lines(spark, f"{tmp}/out", "*/*.gz")
    assert sorted(r.line for r in lines.collect()) == ['{"a": "x\ry"}', '{"id": 1}\r']
    found = scan_raw_lines(spark, os.path.dirname(source), "*/*.txt").select(relative_path(F.col("file_path"), os.path.dirname(source))).first()[0]
    assert found == "updated_date=2020-01-01/part_0000.txt"
