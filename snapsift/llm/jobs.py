"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job is a function of ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.plans.session import saved, shared_dir

from . import digest_report, html_text, language, mixing, nearest, packing, quality, ranked_search, resampling, secret_scan, simhash, toxicity, warc
from .shared import prepared


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepared(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Documents that a model must not learn from: one of ``parts`` equal shares, fixed by the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without the template of its site."""
    texts = html_text.extract_text(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from models that a quarter of them is held out of."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out(4, 2).alias("held_out"))
    trees = language.train_languages(docs.where(~F.col("held_out")))
    return docs.withColumn("l", language.language(F.col("text"), trees)).select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, from a model that a third of the labels is held out of."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _held_out(3, 1).alias("held_out"))
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train_toxicity(docs.where(~F.col("held_out")).select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.7).cast("int").alias("predicted"), F.col("t.sentences").alias("offending"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is good enough to train on."""
    votes = quality.voted(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    judged = quality.judge_votes(saved(votes, "votes"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "good", "kept")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, then list every record as the archives hold it."""
    path = shared_dir(spark, "archives")
    warc.archive_pages(_table(spark, tables_dir, "pages"), path)
    number = lambda urn: F.nullif(F.regexp_extract(urn, r"page:(-?\d*)", 1), F.lit("")).cast("long")
    records = warc.read_archives(spark, path)
    return records.select(
        number(F.col("record_id")).alias("page_id"),
        F.coalesce(F.length("payload"), F.col("payload_length").cast("long")).cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number(F.col("refers_to")).alias("refers_to"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a checksum of the secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes to meet their target weights."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity digest of every document, held against an edited copy and the next document."""
    report = digest_report.digest_report(_table(spark, tables_dir, "documents"))
    return report.withColumns({
        "edited_sha256": F.lower(F.hex("edited_sha256")),
        "fingerprint": F.base64("fingerprint"),
        "edited_fingerprint": F.base64("edited_fingerprint"),
    })


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for the words of each benchmark item."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=20)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's words, and the tenth of the documents drawn by it."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=10, least_words=20)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
