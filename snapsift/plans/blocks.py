"""Gzip parts that can be read from the middle.

A plain gzip file has to be unpacked from its start, so one task reads all of it.  Here each
part is rewritten under its folder and name as a gzip file of many members, one for each
block of lines, and a table beside the parts lists where the members begin.  Ordinary tools
unpack such a file whole; :func:`read_blocks` gives every task its own stretch of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import file_system, relative_path
from .session import use_snapshot_settings

BLOCK_LINES = 10_000
#: Folder of the list of blocks; Spark's file readers pass over names with an underscore.
LIST = "_blocks"
#: Packed bytes that a task reads.
STRETCH = 64 << 20
GZIP = 16 + zlib.MAX_WBITS
CHUNK = 4 << 20


def _blocks(file, block_lines: int) -> Iterator[tuple[bytes, int]]:
    """The bytes of a file in blocks of whole lines, with the number of lines; the last line may lack its end."""
    held, count = [], 0
    while chunk := file.read(CHUNK):
        ends = np.flatnonzero(np.frombuffer(chunk, np.uint8) == ord("\n")) + 1
        begin = 0
        for end in ends[block_lines - count - 1 :: block_lines].tolist():
            held.append(chunk[begin:end])
            yield b"".join(held), block_lines
            held, begin = [], end
        held.append(chunk[begin:])
        count = (count + len(ends)) % block_lines
    if rest := b"".join(held):
        yield rest, count + (not rest.endswith(b"\n"))


def index_blocks(spark: SparkSession, path: str, out: str, pattern: str = "*/*.gz", block_lines: int = BLOCK_LINES) -> None:
    """Rewrite the gzip parts under ``path`` below ``out`` in blocks of ``block_lines`` lines.

    Each part is streamed through one task, which is all that a plain gzip file allows.  Lines
    are copied byte for byte.  A repeated task writes the same file again.
    """
    use_snapshot_settings(spark)
    parts = spark.read.format("binaryFile").load(f"{path.rstrip('/')}/{pattern}").select(relative_path(F.col("_metadata.file_path"), path).alias("part"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, source), (system, root) = file_system(path), file_system(out)
        for batch in batches:
            for part in batch["part"].to_pylist():
                rows, offset = [], 0
                target = f"{root.rstrip('/')}/{part}"
                system.create_dir(target.rpartition("/")[0], recursive=True)
                with files.open_input_stream(f"{source.rstrip('/')}/{part}", compression="gzip") as lines, system.open_output_stream(target, compression=None) as packed:
                    for number, (block, n_lines) in enumerate(_blocks(lines, block_lines)):
                        packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        member = packer.compress(block) + packer.flush()
                        packed.write(member)
                        rows.append((part, number, offset, len(member), n_lines))
                        offset += len(member)
                columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.int64()] * 4])], ["part", "block", "offset", "length", "n_lines"])

    listed = parts.mapInArrow(rewrite, "part string, block long, offset long, length long, n_lines long")
    listed.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{LIST}")


def read_blocks(spark: SparkSession, out: str, stretch: int = STRETCH) -> DataFrame:
    """``part``, ``block``, ``n_lines`` and unpacked ``content`` of every block below ``out``.

    Blocks are dealt to tasks in order, about ``stretch`` packed bytes each, so a large part is
    read by several tasks and small ones share a task.
    """
    blocks = spark.read.parquet(f"{out.rstrip('/')}/{LIST}")
    size = blocks.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(out)
        name, file = None, None
        for batch in batches:
            for i, (part, offset, length) in enumerate(zip(*(batch[c].to_pylist() for c in ("part", "offset", "length")))):
                if part != name:
                    if file:
                        file.close()
                    name, file = part, system.open_input_file(f"{root.rstrip('/')}/{part}")
                content = zlib.decompress(file.read_at(length, offset), GZIP)
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(i, 1) for c in ("part", "block", "n_lines")), pa.array([content], pa.binary())], ["part", "block", "n_lines", "content"])
        if file:
            file.close()

    dealt = blocks.repartitionByRange(size // stretch + 1, "part", "block").sortWithinPartitions("part", "block")
    return dealt.mapInArrow(unpack, "part string, block long, n_lines long, content binary")


def read_lines(spark: SparkSession, out: str, stretch: int = STRETCH) -> DataFrame:
    """``part``, ``block`` and ``line`` of every line below ``out``."""
    text = F.regexp_replace(F.col("content").cast("string"), r"\n\z", "")
    return read_blocks(spark, out, stretch).select("part", "block", F.explode(F.split(text, "\n")).alias("line"))
