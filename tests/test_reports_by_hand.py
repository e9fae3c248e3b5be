"""Reports over a few made-up works, against values worked out by hand."""

import datetime as dt
import json

import pytest
from snapsift.operators import analytics as A
from snapsift.operators import  snapshot, works

AUTHOR = {n: {"id": n, "display_name": f"Name {n}"} for n in ("A1", "A2")}
I1, I2 = {"id": "I1"}, {"id": "I2"}
WORKS = [
    ("2020-01-01", {"id": "W1", "type": "article", "publication_year": 2019, "cited_by_count": 50, "title": "Old"}),
    ("2020-02-01", {
        "id": "W1", "type": "book", "publication_year": 2020, "cited_by_count": "7", "doi": " ", "title": "New",
        "authorships": [{"author": AUTHOR["A1"], "institutions": [I1]}, {"author": AUTHOR["A1"], "institutions": [I2, {"id": None}]}],
        "abstract_inverted_index": {"a": [0], "b": [1, 2]}, "concepts": [{"display_name": "X", "score": 0.5}],
    }),
    ("2020-01-01", {
        "id": "W2", "type": "book", "publication_year": 2020.0, "cited_by_count": 3, "doi": "10.1/b", "title": 12,
        "authorships": [{"author": AUTHOR["A1"]}, {"author": AUTHOR["A2"], "institutions": [I1]}],
        "concepts": [{"display_name": " x", "score": 1}, {"display_name": "y"}],
    }),
    ("2020-01-01", {"id": "W3", "publication_year": 2020}),
    ("2020-01-01", {"id": "W4", "type": "article", "publication_year": "n.d.", "publication_date": "2018-05-01", "cited_by_count": 1, "authorships": [{"author": AUTHOR["A2"]}]}),
    ("2020-01-01", "{bad"),
]
ENTITIES = [
    ("institutions", {"id": "I1", "country_code": "BR", "works_count": 4}),
    ("institutions", {"id": "I2", "country_code": None, "works_count": "5"}),
    ("sources", {"id": "S1", "display_name": "Journal", "issn_l": "1"}),
    ("sources", {"id": "S2", "display_name": 5, "issn_l": "1"}),
]


def _lines(spark, rows):
    lines = [(i, f"updated_date={day}", "part_0000.gz", i, r if isinstance(r, str) else json.dumps(r)) for i, (day, r) in enumerate(rows)]
    return spark.createDataFrame(lines, "line_id long, folder string, part_name string, line_no long, line string")


@pytest.fixture(scope="module")
def work_lines(spark):
    return _lines(spark, WORKS).cache()


@pytest.fixture(scope="module")
def entity_lines(spark):
    rows = [(i, e, "updated_date=2020-01-01", "part_0000.gz", i, json.dumps(r)) for i, (e, r) in enumerate(ENTITIES)]
    return spark.createDataFrame(rows, "line_id long, entity string, folder string, part_name string, line_no long, line string")


@pytest.fixture(scope="module")
def locations(spark):
    rows = [
        (1, "W1", "S1", True, "https://x.example/article/ABC-1/?lang=en"), (2, "W1", "S1", True, "https://x.example/abc-1#top"),
        (3, "W1", "S2", True, None), (4, "W2", "S9", True, "https://x.example"), (5, "W3", "S1", False, "https://x.example/q/abc-2"),
        (6, "W4", None, True, "https://x.example/Abc-2 "), (7, "W9", "S1", True, "https://x.example/?/abc-3"),
    ]
    return spark.createDataFrame(rows, "location_id long, work_id string, source_id string, is_primary boolean, landing_page_url string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_of_current_works(work_lines):
    expected = {
        A.works_per_year_and_type: [(2018, "article", 1), (2020, None, 1), (2020, "book", 2)],
        A.distinct_authors_per_year: [(2018, 1, 1), (2020, 3, 2)],
        A.doi_coverage_by_type: [(None, 1, 0, 0.0), ("article", 1, 0, 0.0), ("book", 2, 1, 0.5)],
        A.abstract_length_by_year: [(2018, 1, 0, None, None), (2020, 3, 1, 3.0, 3)],
        A.citation_quantiles_per_year: [(2018, 1, 1, 1, 1), (2020, 2, 3, 7, 7)],
        A.top_cited_works_per_year: [(2018, 1, "W4", 1), (2020, 1, "W1", 7), (2020, 2, "W2", 3)],
        A.top_concepts_per_year: [(2020, 1, "x", 2), (2020, 2, "y", 1)],
        A.author_h_index: [("A1", 2, 10, 2), ("A2", 2, 4, 1)],
        A.author_name_variants: [],
    }
    for report, rows in expected.items():
        assert _rows(report(work_lines)) == sorted(rows, key=repr), report.__name__


def test_entities_and_their_works(work_lines, entity_lines):
    assert _rows(A.works_by_institution_country(work_lines, entity_lines)) == sorted([("BR", 2, 1), (None, 1, 1)], key=repr)
    latest = {r.id: (r.n_versions, r.folder_date, r.works_count) for r in works.latest_entity_versions(entity_lines).collect()}
    assert latest["I1"] == (1, dt.date(2020, 1, 1), 4) and latest["I2"][2] == 5 and latest["S1"][2] is None


def test_which_parts_to_reload(spark):
    rows = [("p", r, size, check) for r, size, check in [(1, 5, "aa"), (2, 9, "bb"), (3, 5, "cc"), (4, 9, "BB"), (6, 9, "dd")]]
    rows += [("q", 1, 3, "a"), ("q", 2, 4, "A"), ("q", 2, 4, "A"), ("q", 3, 4, "b")]
    listings = spark.createDataFrame(rows, "part_path string, sync_round int, size_bytes long, checksum string")
    manifest = spark.createDataFrame([("s3://b/p", 9), ("s3://other/q", 1)], "url string, content_length long")
    assert _rows(snapshot.plan_part_reloads(listings, manifest, "s3://b/")) == [
        ("p", 1, "incomplete", 9), ("p", 2, "load", 9), ("p", 3, "incomplete", 9), ("p", 6, "reload", 9), ("q", 1, "load", None), ("q", 3, "reload", None),
    ]
