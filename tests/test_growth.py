"""The growth profile against exact counts over all lines."""

import json
import math

from pyspark.sql import functions as F

from snapsift.operators.works import valid_lines
from snapsift.plans.growth import growth_profile, profile_folders
from snapsift.sources.tables import work_lines


def _check(rows, lines):
    """``lines`` has (folder date, bytes, id, author ids) of every valid line."""
    for row in rows:
        held = [x for x in lines if x[0] <= row.folder_date]
        assert row.n_lines == len(held)
        for got, want in ((row.n_works, {x[2] for x in held} - {None}), (row.n_authors, {a for x in held for a in x[3] or []} - {None})):
            assert abs(got - len(want)) <= max(2, 0.05 * len(want))
        sizes = sorted(x[1] for x in held)
        for got, q in ((row.p50_bytes, 0.5), (row.p99_bytes, 0.99)):
            ranks = [i for i, size in enumerate(sizes, 1) if size == got]
            assert (got is None) == (not held)
            if held:
                assert min(abs(r - math.ceil(q * len(held))) for r in ranks) <= max(1, 0.01 * len(held))


def test_profiles_match_exact_counts(spark, data_dir, tmp):
    lines = work_lines(spark, f"{data_dir}/sf0.1").select("folder", "line")
    folders = sorted(r.folder for r in lines.select("folder").distinct().collect())
    first = folders[::2]  # the others arrive later, with dates before and after these
    assert profile_folders(lines.where(F.col("folder").isin(first)), f"{tmp}/p") == first
    assert profile_folders(lines, f"{tmp}/p") == folders[1::2]
    assert profile_folders(lines, f"{tmp}/p") == []
    valid = valid_lines(lines, ["id", "authorships"], keep=["line"]).collect()
    people = lambda text: [(a.get("author") or {}).get("id") for a in json.loads(text or "null") or []]
    exact = [(r.folder_date, len(r.line.encode("utf-8", "surrogatepass")), r.id, people(r.authorships)) for r in valid]
    got = growth_profile(spark, f"{tmp}/p").collect()
    assert len(got) == len(folders)
    _check([r for i, r in enumerate(sorted(got)) if i % 17 == 0 or i > len(got) - 3], exact)


def test_folders_without_valid_lines(spark, tmp):
    rows = [("updated_date=2020-01-01", "{broken"), ("updated_date=2020-01-02", '{"id": "W1"}'), ("updated_date=2020-01-03", "")]
    profile_folders(spark.createDataFrame(rows, "folder string, line string"), f"{tmp}/p")
    got = [tuple(r)[1:] for r in sorted(growth_profile(spark, f"{tmp}/p").collect())]
    assert got == [(0, 0, 0, None, None), (1, 1, 0, 12, 12), (1, 1, 0, 12, 12)]


def test_many_days_are_not_put_together_by_one_task(spark, tmp):
    """Made-up lines, three for each of 400 days."""
    line = F.format_string('{"id": "W%d", "authorships": [{"author": {"id": "A%d"}}]}', "id", F.col("id") % 7)
    folder = F.concat(F.lit("updated_date="), F.date_add(F.lit("2020-01-01"), (F.col("id") % 400).cast("int")))
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark joins small partitions
    spark.conf.set(joined, "false")
    try:
        profile_folders(spark.range(1200).select(folder.alias("folder"), line.alias("line")), f"{tmp}/p")
    finally:
        spark.conf.unset(joined)
    assert len(spark.read.parquet(f"{tmp}/p").inputFiles()) > 1
    got = sorted(growth_profile(spark, f"{tmp}/p").collect())
    assert [r.n_lines for r in got] == list(range(3, 1201, 3)) and got[-1].n_authors == 7
    assert abs(got[-1].n_works - 1200) <= 60
