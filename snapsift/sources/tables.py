"""Read the raw line tables that hold snapshot and export lines as rows.

Each table keeps a line's place in its file (folder, part name, line number),
so a job can work on the lines directly or first lay them out as files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def work_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "work_lines")


def entity_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "entity_lines")


def article_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "article_lines")


def snapshot_lines(spark: SparkSession, base: str) -> DataFrame:
    """Works and other entities as one frame: entity, folder, part_name, line_no, line_id, line.

    Works carry the entity name ``works``.  ``part_path`` is
    ``<entity>/<folder>/<part_name>``.
    """
    works = work_lines(spark, base).select(
        F.lit("works").alias("entity"), "folder", "part_name", "line_no", "line_id", "line"
    )
    others = entity_lines(spark, base).select("entity", "folder", "part_name", "line_no", "line_id", "line")
    both = works.unionByName(others)
    return both.withColumn("part_path", F.concat_ws("/", "entity", "folder", "part_name"))
