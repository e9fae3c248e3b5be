"""Re-chunk gzip JSON Lines parts into smaller gzip parts of bounded line count.

Gzip files are read one task per file; each task writes its lines back under
the same folder name, starting a new file every ``max_lines`` lines, at best
compression.  Lines are copied byte for byte (corrupt ones included); no
shuffle is needed because a folder's lines may be split across any number
of output files.
"""

from __future__ import annotations

import urllib.parse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..sources.files import relative_path, scan_raw_lines
from .split import NO_SUCCESS_MARKER, _fs

FOLDER_COL = "_folder"


def rechunk_jsonl(
    spark: SparkSession, path: str, out: str, max_lines: int = 2_000_000, pattern: str = "*/*.gz"
) -> list[str]:
    """Rewrite the parts under ``path`` into ``out/<folder>/part-*.gz``; returns the folders written."""
    lines = scan_raw_lines(spark, path, pattern)
    rel = relative_path(F.col("file_path"), path)
    folder = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
    lines = lines.select(folder.alias(FOLDER_COL), F.col("line").alias("value"))
    (
        lines.write.mode("overwrite")
        .partitionBy(FOLDER_COL)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_COMPRESSION")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", str(max_lines))
        .option(NO_SUCCESS_MARKER, "false")
        .text(out)
    )
    fs, root = _fs(spark, out)
    folders = []
    # The partition folders this write made take the input folder names.
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(FOLDER_COL + "="):
            folder_name = urllib.parse.unquote(name.split("=", 1)[1])
            target = spark._jvm.org.apache.hadoop.fs.Path(root, folder_name)
            fs.mkdirs(target.getParent())
            if not fs.rename(status.getPath(), target):
                raise OSError(f"could not rename {status.getPath()}")
            folders.append(folder_name)
    return sorted(folders)
