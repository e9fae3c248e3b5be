"""File sources: JSON Lines (plain or gzip) read as parsed rows or as raw lines.

Gzip files cannot be split, so each file is one input task; the re-chunk
job (:mod:`snapsift.plans.rechunk`) exists to make later reads wider.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or address, and the path in it; for tasks that write files themselves."""
    return fs.FileSystem.from_uri(path if path.startswith("file:") or "://" in path else f"file://{path}")


def _glob(path: str, pattern: str | None) -> str:
    return f"{path.rstrip('/')}/{pattern}" if pattern else path


def scan_raw_lines(spark: SparkSession, path: str, pattern: str | None = "*/*.gz") -> DataFrame:
    """Unparsed lines with the file they came from: ``file_path``, ``line``.

    Only ``\\n`` ends a line, so carriage returns stay in it.  No schema is inferred and nothing is parsed, so this is one cheap pass.
    """
    df = spark.read.text(_glob(path, pattern), lineSep="\n")
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def relative_path(file_path, root: str):
    """The part of a file URI below ``root`` (a plain path or URI)."""
    root = root.rstrip("/")
    for prefix in ("file://", "file:"):
        root = root.removeprefix(prefix)
    # Spark gives addresses, in which a space is %20; a plus is itself there.
    file_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(file_path, r"\Q" + root + r"\E/(.*)$", 1)


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines of any entity below ``path``, inferring a nested schema.

    Files are found recursively rather than by partition discovery, so an
    ``updated_date=...`` folder never replaces the documents' own field.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_jsonl_gz(
    spark: SparkSession, path: str, pattern: str = "*.gz", schema: T.StructType | None = None
) -> DataFrame:
    """Gzip JSON Lines by glob, keeping apart keys that differ only by case."""
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.json(_glob(path, pattern))
        df.schema  # resolve while the setting holds
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    return df


def scan_jsonl_pruned(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """JSON Lines by glob, omitting fields that never hold a value."""
    return spark.read.option("dropFieldIfAllNull", "true").json(_glob(path, pattern))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot manifest file (one multi-line JSON object with ``entries``) as flat rows.

    Columns: ``url``, ``entity`` (the folder after ``data/``), ``content_length``, ``record_count``.
    """
    raw = spark.read.option("multiLine", "true").json(path)
    entries = raw.select(F.inline("entries"))
    return entries.select(
        "url",
        F.regexp_extract("url", r"/data/([^/]+)/", 1).alias("entity"),
        F.col("meta.content_length").cast("bigint").alias("content_length"),
        F.col("meta.record_count").cast("bigint").alias("record_count"),
    )
