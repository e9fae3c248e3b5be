"""How a works snapshot grows, folder by folder, from stored profiles.

The profile of a folder holds its number of lines, sketches of its work and author ids, and
a summary of its line lengths.  All of these can be merged, so the state of the snapshot
after any folder comes from the profiles alone, and a later run reads only the lines of
folders without one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.records import folder_date
from ..operators.works import authorships, valid_lines
from .session import saved
from .split import _fs

#: Base-2 logarithm of a sketch's registers; at 15, counts are off by 0.6 % at one standard deviation.
REGISTERS = 15
#: Parts of equal size that the lengths of a folder's lines are summed up in.
CELLS = 1000


def _lengths(lines: DataFrame) -> DataFrame:
    """``folder_date``, ``n_lines`` and ``lengths``: some of the lines' lengths with the number of lines each stands for.

    A length stands for itself and shorter ones, together less than a ``CELLS``-th of the lines.
    """
    counts = lines.groupBy("folder_date", "n_bytes").count()
    shorter = Window.partitionBy("folder_date").orderBy("n_bytes").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("count").over(Window.partitionBy("folder_date"))
    cell = F.floor(F.coalesce(F.sum("count").over(shorter), F.lit(0)) / F.greatest(F.lit(1), F.floor(total / CELLS)))
    cells = counts.withColumn("cell", cell).groupBy("folder_date", "cell").agg(F.max("n_bytes").alias("n_bytes"), F.sum("count").alias("n"))
    return cells.groupBy("folder_date").agg(F.sum("n").alias("n_lines"), F.collect_list(F.struct("n_bytes", "n")).alias("lengths"))


def profile_folders(lines: DataFrame, profiles: str) -> list[str]:
    """Add the profile of every folder of ``lines`` (folder, line) that has none in ``profiles`` yet; returns those folders.

    Only valid lines count.  Folders are taken to be complete when they first appear.
    """
    spark = lines.sparkSession
    system, path = _fs(spark, profiles)
    folders = lines.select("folder").distinct()
    if system.exists(path):
        folders = folders.join(spark.read.parquet(profiles).select(F.explode("folders").alias("folder")), "folder", "left_anti")
    new = sorted(row[0] for row in folders.collect())  # one for each day of updates at most
    if not new:
        return new
    valid = valid_lines(lines.where(F.col("folder").isin(new)), ["id", "authorships"], keep=["line"])
    authors = F.transform(authorships(F.col("authorships")), lambda a: a["author"]["id"])
    found = saved(valid.select("folder_date", "id", authors.alias("authors"), F.octet_length("line").alias("n_bytes")), "profiled-lines")
    days = spark.createDataFrame([(f,) for f in new], "folder string").groupBy(folder_date("folder").alias("folder_date")).agg(F.collect_list("folder").alias("folders"))
    people = found.select("folder_date", F.explode("authors").alias("author"))

    def sketches(ids: DataFrame, name: str) -> DataFrame:
        # In order of days, a task meets few of them; else every task would make a sketch for each day.
        ids = ids.where(F.col(name).isNotNull()).repartitionByRange("folder_date", name)
        # A row without an id for each day gives days without any an empty sketch.
        return ids.unionByName(days.select("folder_date"), allowMissingColumns=True).groupBy("folder_date").agg(F.hll_sketch_agg(name, REGISTERS).alias(f"{name}s"))

    # What is known of a day comes in several rows, which are put together when they are read.
    parts = _lengths(found), sketches(found.select("folder_date", "id"), "id"), sketches(people, "author")
    profile = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, days.where("folder_date is not null"))
    profile.write.mode("append").parquet(profiles)
    return new


def _percentiles(profiles: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The median and 99th percentile of the lengths up to each folder; the folders come by date."""
    lengths, lines = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in profiles:
        rows = []
        for day, own_lengths, own_lines in zip(batch["folder_date"], batch["n_bytes"], batch["n"]):
            if len(own_lengths):
                lengths, at = np.unique(np.concatenate([lengths, own_lengths]).astype(np.int64), return_inverse=True)
                lines = np.bincount(at, np.concatenate([lines, own_lines])).astype(np.int64)
            ranks = np.cumsum(lines)
            value = lambda percent: int(lengths[np.searchsorted(ranks, -(-percent * int(ranks[-1]) // 100))]) if len(ranks) else None
            rows.append((day, value(50), value(99)))
        yield pd.DataFrame(rows, columns=["folder_date", "p50_bytes", "p99_bytes"]).astype({"p50_bytes": "Int64", "p99_bytes": "Int64"})


def growth_profile(spark: SparkSession, profiles: str) -> DataFrame:
    """For each folder date, what the snapshot held up to then.

    Returns ``folder_date``, ``n_lines``, estimates ``n_works`` and ``n_authors`` of the distinct
    ids, and ``p50_bytes`` and ``p99_bytes`` of the lines' lengths.  All that is gathered here is
    one profile of bounded size for each day.
    """
    # Each day is one row, also if its folders arrived apart.
    known = spark.read.parquet(profiles).groupBy("folder_date").agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"), F.flatten(F.collect_list("lengths")).alias("lengths"),
        F.hll_union_agg("ids").alias("ids"), F.hll_union_agg("authors").alias("authors"),
    )
    until = Window.orderBy("folder_date")
    distinct = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name).over(until))
    counts = known.select("folder_date", F.sum("n_lines").over(until).alias("n_lines"), distinct("ids").alias("n_works"), distinct("authors").alias("n_authors"))
    lengths = known.select("folder_date", "lengths.n_bytes", "lengths.n").repartition(1).sortWithinPartitions("folder_date")
    return counts.join(lengths.mapInPandas(_percentiles, "folder_date date, p50_bytes long, p99_bytes long"), "folder_date")
