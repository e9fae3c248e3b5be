"""Landing of part files that may be incomplete at first and rewritten later.

The listings of the landing area are a stream, one file for each sync round.  A part is
loaded once its size is the stated one, and loaded again when it is complete with another
checksum.  Lines land in a folder for each batch and are never touched again: the log of
loads says which folder holds a part's lines now, so replacing a part is one row in the log,
and no reader ever sees lines of two loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.snapshot import plan_part_reloads
from .current import LinesOf
from .ingest import ANY_AGE, use_streaming_settings
from .runs import GrowingTable

LISTINGS = "part_path string, entity string, sync_round int, size_bytes long, checksum string"


def _by_part(loads: DataFrame) -> DataFrame:
    return loads.groupBy("part_path").agg(
        F.min("first_round").alias("first_round"), F.sum("n_loads").alias("n_loads"), F.max("last").alias("last")
    )


def start_part_reloads(
    spark: SparkSession, listings: str, manifest: DataFrame, prefix: str, lines_of: LinesOf, table: str, checkpoint: str
) -> StreamingQuery:
    """Load, reload or hold back the parts listed in the folder ``listings``, then stop.

    ``manifest`` states sizes under ``prefix`` and the part's path.  ``lines_of`` gets the parts
    to load (``part_path``, ``checksum``) and returns their lines with both.
    """
    use_streaming_settings(spark)
    loads = GrowingTable(f"{table}/loads", _by_part)

    def apply(batch: DataFrame, number: int) -> None:
        listed = batch.dropDuplicates(["part_path", "sync_round"]).persist()
        seen, before = listed, loads.first(batch.sparkSession, number)
        if before is not None:
            # A part's last load stands before the new listings as one more, complete one.
            loaded = before.join(listed.select("part_path"), "part_path", "left_semi")
            seen = listed.unionByName(loaded.select("part_path", "last.sync_round", "last.size_bytes", "last.checksum"), allowMissingColumns=True)
        due = plan_part_reloads(seen, manifest, prefix).where("action <> 'incomplete'").select("part_path", "sync_round")
        due = due.join(listed, ["part_path", "sync_round"])
        last = F.struct("sync_round", F.lower("checksum").alias("checksum"), "size_bytes", F.lit(number).alias("batch"))
        due = _by_part(due.select("part_path", F.col("sync_round").alias("first_round"), F.lit(1).cast("long").alias("n_loads"), last.alias("last"))).persist()
        lines_of(due.select("part_path", "last.checksum")).write.mode("overwrite").parquet(f"{table}/lines/batch={number}")
        loads.add(due, number)
        due.unpersist()
        listed.unpersist()

    rows = spark.readStream.schema(LISTINGS).option("maxFilesPerTrigger", "1").option("maxFileAge", ANY_AGE).parquet(listings)
    return rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def landed_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines that each part holds now, with its ``part_path`` and ``checksum``."""
    loads = GrowingTable(f"{table}/loads", _by_part).all(spark).select("part_path", F.col("last.batch").alias("batch"))
    return spark.read.parquet(f"{table}/lines").join(loads, ["part_path", "batch"]).drop("batch")


def loaded_parts(spark: SparkSession, table: str) -> DataFrame:
    """Every part loaded at least once: its rounds, loads, checksum and the number of lines it holds."""
    loads = GrowingTable(f"{table}/loads", _by_part).all(spark)
    held = landed_lines(spark, table).groupBy("part_path").agg(F.count("*").alias("n_lines"))
    return loads.join(held, "part_path", "left").select(
        "part_path", "first_round", F.col("last.sync_round").alias("last_round"), "n_loads", "last.checksum", F.coalesce("n_lines", F.lit(0)).alias("n_lines")
    )
