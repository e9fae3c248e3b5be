"""Every operator and pipeline stage on empty tables and on odd rows.

All texts are made up for these tests.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapsift.llm import jobs

TEXT = "The river carried small boats past the old mill while children watched from the bridge and waved at the people on board."
DOCS = [
    (1, TEXT, "en", "a"), (2, TEXT, "en", "a"), (2, TEXT, "en", "a"), (3, None, "en", None), (4, "", None, "b"),
    (5, " \n\t ", "fr", "b"), (None, TEXT + " Then it rained.", None, None), (6, "x" * 300_000, "de", "a"),
    (7, "word " * 60_000, "de", "b"), (8, "Ünïcode 🙂 " + TEXT, "fr", "c"), (9, "ok", "fr", "c"),
]
PAGES = [
    (1, "http://a.example/1", f"<html><body><nav>Menu</nav><article><p>{TEXT}</p></article></body></html>"),
    (2, None, f"<p>{TEXT}"), (3, "not a url", None), (4, "http://a.example/4", ""), (None, "http://a.example/5", "<p>no id</p>"),
    (5, "http://a.example/1", f"<html><body><nav>Menu</nav><article><p>{TEXT}</p></article></body></html>"),
]
# Names that operators use for columns of their own.
CLASHES = ["row", "size", "votes", "secrets", "key", "copies", "kept", "fingerprint", "held_out", "toxic", "page", "hash", "n_words", "l"]
JOBS = [
    jobs.page_texts, jobs.packed_sequences, jobs.document_languages, jobs.near_duplicate_documents, jobs.document_toxicity,
    jobs.document_quality, jobs.archived_pages, jobs.document_secrets, jobs.mixed_sources, jobs.document_fingerprints,
    jobs.resampled_documents,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def write(folder, docs, pages, labels):
        clashing = lambda df: df.withColumns({c: F.lit("?") for c in CLASHES if c not in df.columns})
        frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
        clashing(frame.withColumn("n_chars", F.length("text").cast("long"))).write.parquet(f"{folder}/documents.parquet")
        clashing(spark.createDataFrame(pages, "page_id long, url string, html string")).write.parquet(f"{folder}/pages.parquet")
        spark.createDataFrame([(1, TEXT), (2, None)] if docs else [], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return str(folder)

    return {
        "odd": write(tmp_path_factory.mktemp("odd"), DOCS, PAGES, [(1, 1, 0), (1, 1, 1), (3, None, None), (None, 0, 1)]),
        "empty": write(tmp_path_factory.mktemp("empty"), [], [], []),
    }


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_return_a_row_for_every_row(spark, tables, job):
    assert job(spark, tables["empty"]).collect() == []
    rows = job(spark, tables["odd"]).collect()
    of_pages = job in (jobs.page_texts, jobs.archived_pages)
    ids = sorted((r[0] is None, r[0]) for r in rows if job is not jobs.packed_sequences or r.piece == 0)
    assert ids == sorted((r[0] is None, r[0]) for r in (PAGES if of_pages else DOCS))


@pytest.mark.parametrize("kind", ["empty", "odd"])
def test_stages_keep_the_columns_of_documents(spark, tables, tmp_path, kind):
    docs = spark.read.parquet(f"{tables[kind]}/documents.parquet")
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables[kind]).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert docs.where("votes <> '?' or secrets <> '?' or row <> '?'").isEmpty()
        if i == 1 and kind == "odd":
            # Copies 1, 2 and 2 leave one row; the longer text and the one with an emoji may be near to it.
            assert docs.where(F.col("text") == TEXT).count() == 1
    assert docs.isEmpty() == (kind == "empty")
