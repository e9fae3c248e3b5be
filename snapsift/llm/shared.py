"""What the text operators share: session settings, word splitting and fixed random numbers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.plans.session import ship_package

#: Words are runs of characters other than the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts may be very long, so Python workers get them in small batches.
BATCH_ROWS = 1000
BATCH_BYTES = 32 << 20


def prepared(spark: SparkSession) -> SparkSession:
    """Ship this package to the executors and bound the batches sent to Python."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def with_row(docs: DataFrame, *cols: str | Column) -> DataFrame:
    """``cols`` of ``docs`` beside ``row``, all of its columns; ``select("row.*")`` gives them back.

    Columns that an operator adds on the way then never clash with those of its caller.
    """
    return docs.select(*cols, F.struct("*").alias("row"))


def unit_hash(*cols: Column) -> Column:
    """A number in [0, 1) fixed by the values of ``cols``, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


#: UTF-8 bytes to terms with spaces between: ASCII letters in lower case, digits and all that isn't ASCII stay.
_TERMS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII in a UTF-8 text, with only A-Z lower-cased."""
    return (text or b"").translate(_TERMS).split()


def in_blocks(rows: DataFrame, blocks: int) -> Iterator[pa.Table]:
    """All of ``rows`` (a stored table with a unique number ``row``) on the driver, one of ``blocks`` like parts at a time."""
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow()
