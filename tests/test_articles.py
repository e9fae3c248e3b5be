from pyspark.sql import functions as F

from snapsift.operators import articles as R


def _articles(spark, lines):
    """Made-up export lines for the test."""
    return spark.createDataFrame(
        [(i, "articles_000001.json", i, line) for i, line in enumerate(lines)],
        "line_id long, file_name string, line_no long, line string",
    )


def test_article_ids(spark):
    lines = [
        '{"_id": {"$oid": "abc"}}',
        '{"_id": "{\\"$oid\\": \\"def\\"}"}',
        '{"_id": 42}',
        '{"_id": "plain"}',
        '{"_id": null}',
        '{"x": 1}',
        '{"id": "given", "_id": {"$oid": "ignored"}}',
    ]
    got = [r.id for r in R.with_article_id(R.article_records(_articles(spark, lines))).orderBy("line_id").collect()]
    assert got == ["abc", "def", "42", "plain", None, None, "given"]


def test_article_payload_text(spark):
    lines = ['{"article": {"v1": [1, 2.5], "v2": null}}', '{"article": "as is"}', '{"article": null}', '{"x": 1}']
    got = [r.a for r in R.article_records(_articles(spark, lines)).orderBy("line_id").select(
        R.article_text(F.col("article")).alias("a")).collect()]
    assert got[1:] == ["as is", None, None]
    import json

    assert json.loads(got[0]) == {"v1": [1, 2.5], "v2": None} or json.loads(got[0]) == {"v1": [1, 2.5]}


def test_pruned_fields(spark):
    lines = ['{"a": 1, "unused": null, "empty_list": [], "e": {"x": [], "y": ""}, "s": "x"}', '{"a": null, "s": ""}']
    got = {r.field: r.n_lines for r in R.infer_article_fields_pruned(_articles(spark, lines)).collect()}
    assert got == {"a": 1, "s": 1}


def test_date_shapes(spark):
    lines = ['{"updated": {"$date": "2020-01-01"}}', '{"updated": {"date": "x"}}', '{"updated": {"q": 1}}',
             '{"updated": "2020-01-01"}', '{"updated": 5}', '{"updated": null}', '{}']
    got = {(r.shape, r.n_values, r.n_parsed) for r in R.article_date_quality(_articles(spark, lines)).where("field = 'updated'").collect()}
    assert got == {("object_dollar_date", 1, 1), ("object_date", 1, 0), ("object_other", 1, 0), ("text", 1, 1),
                   ("other", 1, 0), ("null", 1, 0), ("absent", 1, 0)}


def test_reexports_ignore_key_order(spark):
    lines = ['{"_id": {"$oid": "a"}, "x": 1, "y": 2}', '{"y": 2, "x": 1, "_id": {"$oid": "a"}}', '{"_id": {"$oid": "a"}, "x": 3}']
    (row,) = R.article_reexports(_articles(spark, lines)).collect()
    assert (row.id, row.n_lines, row.n_contents) == ("a", 3, 2)
