import json

from pyspark.sql import functions as F

from snapsift.operators import analytics as A
from snapsift.operators.snapshot import rebuild_abstract, work_change_log
from snapsift.operators.works import current_works, latest_work_versions


def _lines(spark, rows):
    """rows: (line_id, folder, line) with made-up works for the test."""
    return spark.createDataFrame(
        [(i, f, "part_0000.gz", 0, line) for i, f, line in rows],
        "line_id long, folder string, part_name string, line_no long, line string",
    )


def w(**kv):
    return json.dumps(kv)


def test_latest_version_order(spark):
    rows = [
        (1, "updated_date=2020-01-01", w(id="A", title="old", updated_date="2020-01-01T00:00:00")),
        (2, "updated_date=2021-01-01", w(id="A", title="new", updated_date=None)),
        (3, "updated_date=2021-01-01", w(id="B", title="b1", updated_date="2021-01-01T10:00:00")),
        (4, "updated_date=2021-01-01", w(id="B", title="b2", updated_date="2021-01-01T09:00:00")),
        (5, "updated_date=2022-01-01", '{"id": "B", "title": "broken"'),
        (6, "updated_date=2022-01-01", w(title="no id")),
        (7, "updated_date=2019-01-01", "{'id': 'C', 'title': 'quoted'}"),
    ]
    got = {r.id: (r.n_versions, r.title) for r in latest_work_versions(_lines(spark, rows)).collect()}
    assert got == {"A": (2, "new"), "B": (2, "b1"), "C": (1, "quoted")}


def test_reports_on_made_up_works(spark):
    rows = [
        (1, "updated_date=2020-01-01", w(id="W1", publication_year=2020, cited_by_count="7", type="article",
                                          doi="https://doi.org/10.1/X", language=" EN ", is_retracted=True,
                                          authorships=[{"author": {"id": "A1", "display_name": "Ana  Lima"}, "institutions": [{"id": "I1"}, {"id": "I1"}]},
                                                       {"author": {"id": "A2", "display_name": "Bo"}, "institutions": []}],
                                          concepts=[{"display_name": " Physics", "score": 0.5}, {"display_name": "physics", "score": 0.9}])),
        (2, "updated_date=2020-01-01", w(id="W2", publication_year=2020, cited_by_count=7, type=None, doi="10.1/x",
                                          is_retracted="true",
                                          authorships=[{"author": {"id": "A1", "display_name": "ANA LIMA"}, "institutions": [{"id": "I1"}]}],
                                          concepts=[{"display_name": "Physics", "score": None}])),
        (3, "updated_date=2020-01-01", w(id="W3", publication_date="2021-05-01", cited_by_count="x")),
    ]
    wl = _lines(spark, rows)
    top = [(r.pub_year, r.rank, r.id, r.cited) for r in A.top_cited_works_per_year(wl).orderBy("pub_year", "rank").collect()]
    assert top == [(2020, 1, "W1", 7), (2020, 2, "W2", 7)]
    dois = A.duplicate_dois(wl).collect()
    assert [(r.doi, r.n_works, r.ids) for r in dois] == [("10.1/x", 2, ["W1", "W2"])]
    retr = {r.pub_year: (r.n_works, r.n_retracted) for r in A.retraction_rate_by_year(wl).collect()}
    assert retr == {2020: (2, 1), 2021: (1, 0)}
    conc = {r.concept: (r.n_works, r.mean_score) for r in A.concept_frequency(wl).collect()}
    assert conc == {"physics": (2, 0.9)}
    inst = {r.institution_id: (r.n_works, r.n_authors) for r in A.institution_work_counts(wl).collect()}
    assert inst == {"I1": (2, 1)}
    sizes = {r.n_authors: r.n_works for r in A.authorship_size_distribution(wl).collect()}
    assert sizes == {2: 1, 1: 1, 0: 1}
    names = [(r.author_id, r.n_variants, r.n_works) for r in A.author_name_variants(wl).collect()]
    assert names == []  # "Ana  Lima" and "ANA LIMA" fold to one key
    lang = {r.language: r.n_works for r in A.works_per_language(wl).collect()}
    assert lang == {"en": 1, None: 2}




def test_abstract_rebuild_rules(spark):
    df = spark.createDataFrame([('{"b": [1], "a": [1, 0], "The": [2], "the": [3]}',), ("{}",)], "t string")
    got = [tuple(r.r) for r in df.select(rebuild_abstract(F.col("t")).alias("r")).collect()]
    assert got == [("a a The the", 4), ("", 0)]


def test_change_log(spark):
    rows = [
        (1, "updated_date=2020-01-01", '{"id": "A", "x": 1, "abstract_inverted_index": {"a": [0]}}'),
        (2, "updated_date=2021-01-01", '{"x": 1, "id": "A"}'),
        (3, "updated_date=2022-01-01", '{"id": "A", "x": 2}'),
    ]
    got = {r.line_id: r.change for r in work_change_log(_lines(spark, rows)).collect()}
    assert got == {1: "insert", 2: "unchanged", 3: "update"}


def test_current_works_matches_brute_force(spark, data_dir):
    wl = spark.read.parquet(f"{data_dir}/sf0.01/work_lines.parquet")
    from snapsift.functions.dates import lenient_timestamp
    from snapsift.operators.works import valid_lines

    v = valid_lines(wl, ["id", "updated_date"]).where(F.col("id").isNotNull())
    rows = v.select("id", "line_id", "folder_date", lenient_timestamp(F.col("updated_date")).alias("u")).collect()
    best = {}
    for r in rows:
        # Folder date, then parsed updated_date with nulls first, then line id.
        order = (r.folder_date, (0, 0) if r.u is None else (1, r.u), r.line_id)
        if r.id not in best or order > best[r.id][0]:
            best[r.id] = (order, r.line_id)
    got = {r.id: r.line_id for r in current_works(wl).select("id", "line_id").collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_change_log_with_a_hot_id_matches_brute_force(spark):
    # Made-up works: one id carries most of the versions, so its versions
    # span several sort tasks; others have a few versions, bad lines and no id.
    rows, n = [], 0
    for i in range(400):
        doc = {"id": "H", "title": f"t{i // 3}", "updated_date": None if i % 7 == 0 else f"2020-01-01T00:00:{i % 50:02d}"}
        if i % 5 == 0:
            doc = {"abstract_inverted_index": {"w": [i]}, **dict(reversed(list(doc.items())))}
        rows.append((n, f"updated_date=2020-{1 + i % 12:02d}-01", json.dumps(doc)))
        n += 1
    for k in range(30):
        for v in range(k % 3 + 1):
            rows.append((n, f"updated_date=2021-0{1 + v}-01", w(id=f"W{k:02d}", title="same" if v < 2 else "changed")))
            n += 1
    rows += [(n, "updated_date=2021-01-01", '{"id": "W00", "title"'), (n + 1, "updated_date=2021-01-01", w(title="no id"))]
    want, by_id = {}, {}
    for line_id, folder, line in rows:
        try:
            doc = json.loads(line)
        except ValueError:
            continue
        if doc.get("id") is None:
            continue
        u = doc.get("updated_date")
        by_id.setdefault(doc["id"], []).append(((folder, (0, "") if u is None else (1, u), line_id), line_id, doc))
    for versions in by_id.values():
        prev = None
        for _, line_id, doc in sorted(versions, key=lambda v: v[0]):
            body = {k: v for k, v in doc.items() if k != "abstract_inverted_index"}
            want[line_id] = "insert" if prev is None else "unchanged" if body == prev else "update"
            prev = body
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.line_id: r.change for r in work_change_log(_lines(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want
    assert {"insert", "update", "unchanged"} == set(want.values())
