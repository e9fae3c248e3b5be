from pyspark.sql import functions as F

from snapsift.functions.years import chosen_years, resolve_year
from snapsift.operators.snapshot import select_split_years


def test_year_list_rules():
    assert chosen_years("") == chosen_years() == list(range(2020, 2026))
    assert chosen_years(" 2021, ,2019,2021,x ,20 20") == [2019, 2021]
    assert chosen_years("x, 2.5") == chosen_years([]) == []


LINES = [
    ('{"publication_year": 2021, "publication_date": "2019-01-01"}', 2021),
    ('{"publication_year": "2021"}', 2021),
    ('{"publication_year": " 2021 "}', 2021),
    ('{"publication_year": 2021.0}', 2021),
    ('{"publication_year": "n.d.", "publication_date": "2019-99-99"}', 2019),
    ('{"publication_year": null, "publication_date": "05/01/2019"}', None),
    ('{"publication_date": "2018"}', 2018),
    ("{'publication_year': 2017}", 2017),
    ('{"publication_year": 2015, "publication_year": 2016}', 2015),
    ('[{"publication_year": 2020}]', None),
    ('{"publication_year": 2020', None),
    ("", None),
]


def test_resolve_year(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "i int, line string")
    got = {r.i: r.y for r in df.select("i", resolve_year(F.col("line")).alias("y")).collect()}
    assert got == {i: y for i, (_, y) in enumerate(LINES)}


def test_select_split_years_empty_when_nothing_matches(spark):
    df = spark.createDataFrame([(1, '{"publication_year": 1999}')], "line_id long, line string")
    assert select_split_years(df, [2020]).count() == 0
    assert [r.pub_year for r in select_split_years(df, [1999, 2000]).collect()] == [1999]
