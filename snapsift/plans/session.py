"""Session settings the snapshot jobs rely on.

Jobs do not create sessions; they adjust the caller's session once:

* UTC session time zone, so calendar years, months and the ``Z`` written
  after whole-second timestamps are UTC whatever the cluster default is;
* last-wins for repeated map keys and repeated object keys inside variants,
  matching Spark's JSON reader, which keeps the last of repeated keys.
"""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Arrow UDFs and the index writer are pickled by module name, so executors
    must be able to import ``snapsift``.  The package is zipped in memory,
    written to the shared checkpoint folder and added from there.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    parent = os.path.dirname(package)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, subfolders, files in os.walk(package):
            subfolders[:] = [d for d in subfolders if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    path = f"{shared_dir(spark, 'package')}/snapsift.zip"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(buf.getvalue())
    finally:
        out.close()
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)


def use_snapshot_settings(spark: SparkSession) -> SparkSession:
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder under the cluster's shared checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the one place that every executor
    and the driver can read and write.  A session on one machine may leave it unset and
    gets a temporary folder; a cluster must name one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="snapsift-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read back.

    Later steps then read files that outlive any executor instead of repeating the work,
    and joins know the table's size.
    """
    path = f"{shared_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
