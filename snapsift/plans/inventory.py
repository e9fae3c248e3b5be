"""Inventories of delivered snapshot files: lines per part, inferred top-level fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import relative_path, scan_jsonl_gz, scan_raw_lines
from .session import use_snapshot_settings


def part_line_counts(spark: SparkSession, root: str, pattern: str = "*/*/*") -> DataFrame:
    """Lines and bytes (lines plus one newline each) of every part file under ``root``, unparsed.

    A listing of the files joins the counts so that an empty part is
    reported with zero lines; the listing reads no file content.
    """
    use_snapshot_settings(spark)
    glob = f"{root.rstrip('/')}/{pattern}"
    counts = scan_raw_lines(spark, root, pattern).groupBy(relative_path(F.col("file_path"), root).alias("part_path")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("line") + 1).cast("bigint").alias("n_bytes")
    )
    listing = spark.read.format("binaryFile").load(glob).select(relative_path(F.col("path"), root).alias("part_path"))
    out = listing.join(counts, "part_path", "left")
    return out.select(
        "part_path", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes")
    )


def infer_fields(spark: SparkSession, path: str, pattern: str = "*/*.gz") -> DataFrame:
    """Spark's inferred type of each top-level field, case-sensitive, with how many lines fill it.

    Inference is one pass; counting non-null values of every field is a
    second pass, a single global aggregate.
    """
    use_snapshot_settings(spark)
    df = scan_jsonl_gz(spark, path, pattern)
    fields = [f for f in df.schema.fields if f.name != "_corrupt_record"]
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        valid = df.where(F.col("_corrupt_record").isNull()) if "_corrupt_record" in df.columns else df
        counts = valid.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]).first()
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    rows = [(f.name, int(counts[f"c{i}"]), f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "field string, n_lines bigint, spark_type string")


def reconcile_files(spark: SparkSession, manifest: DataFrame, root: str, prefix: str, pattern: str = "*/*/*") -> DataFrame:
    """Delivered part files under ``root`` against manifest rows (``url``, ``record_count``, ``content_length``).

    Status per path: ``missing``, ``unlisted``, ``size_mismatch`` (stated
    compressed bytes differ from the file's), ``count_mismatch`` or ``ok``.
    """
    glob = f"{root.rstrip('/')}/{pattern}"
    sizes = spark.read.format("binaryFile").load(glob).select(
        relative_path(F.col("path"), root).alias("part_path"), F.col("length").alias("actual_bytes")
    )
    counts = part_line_counts(spark, root, pattern).select("part_path", F.col("n_lines").alias("actual_count"))
    delivered = sizes.join(counts, "part_path", "left")
    listed = manifest.select(
        F.when(F.col("url").startswith(prefix), F.expr(f"substring(url, {len(prefix) + 1})")).otherwise(F.col("url")).alias("part_path"),
        F.col("record_count").alias("listed_count"),
        F.col("content_length").alias("listed_bytes"),
    )
    both = listed.join(delivered, "part_path", "full_outer")
    status = (
        F.when(F.col("actual_bytes").isNull(), F.lit("missing"))
        .when(F.col("listed_count").isNull(), F.lit("unlisted"))
        .when(F.col("listed_bytes") != F.col("actual_bytes"), F.lit("size_mismatch"))
        .when(F.col("listed_count") != F.col("actual_count"), F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select("part_path", status.alias("status"), "listed_count", "actual_count", "listed_bytes", "actual_bytes")
