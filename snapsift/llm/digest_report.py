"""How digests hold up: each text against an edited copy of itself and against its neighbour.

The second half of a text is replaced by the beginning of the next document.  A useful
digest still finds the edited copy alike, and the neighbour, mostly, not.

Documents are sorted by id over all partitions and read in that order, so a text meets the
next one without a second shuffle.  The last text of each partition is completed by a join
with the first text of the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .digests import digests, likeness

RESULT = pa.schema([
    ("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()),
    ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])
RESULT_SQL = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of ``following``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compared(texts: list[str], following: list[str], following_digests: list[bytes] | None = None) -> dict[str, list]:
    """The columns of RESULT for texts and the text that follows each."""
    copies = [edited(t, f) for t, f in zip(texts, following)]
    own, changed = digests(texts), digests(copies)
    ahead = following_digests or [*own[1:], *digests(following[-1:])]
    return {
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(c.encode("utf-8", "surrogatepass")).digest() for c in copies],
        "fingerprint": own,
        "edited_fingerprint": changed,
        "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
        "near_next": [likeness(a, b) for a, b in zip(own, ahead)],
    }


def digest_report(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of RESULT for every row of ``docs`` (doc_id, text).

    The next document is the one with the next smaller ``doc_id``; after the last comes the
    first.  Null texts are empty.  Rows that repeat an id follow each other in a fixed order
    of their texts, null ids come last, and a single document is followed by itself.
    """
    key = docs.schema["doc_id"].dataType
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumns({"by_text": F.xxhash64("text"), "tie": F.rand(0)})
    order = [F.col("doc_id").desc_nulls_last(), "by_text", "tie"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, first = None, None
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            if not texts:
                continue
            if held:
                ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
            else:
                first = texts[0]
            held = ids.slice(len(ids) - 1), texts[-1]
            if len(texts) > 1:
                done = compared(texts[:-1], texts[1:])
                yield _batch(ids.slice(0, len(ids) - 1), part, done)
        if held:
            yield _batch(held[0], part, {}, first, held[1])

    schema = f"doc_id {key.simpleString()}, {RESULT_SQL}, part int, first_text string, last_text string"
    walked = saved(ordered.mapInArrow(walk, schema), "digests")
    ends = walked.where("last_text is not null")
    # One row for each partition: the number of the one that follows it, round to the first.
    parts = ends.select("part")
    turn = Window.orderBy("part")
    following = parts.select("part", F.lead("part").over(turn).alias("after")).select(
        "part", F.coalesce("after", F.min("part").over(Window.partitionBy())).alias("after"))
    firsts = ends.select(F.col("part").alias("after"), "first_text")

    @F.pandas_udf(RESULT_SQL)
    def complete(texts: pd.Series, next_texts: pd.Series) -> pd.DataFrame:
        after = next_texts.tolist()
        return pd.DataFrame(compared(texts.tolist(), after, digests(after)))

    last = ends.select("doc_id", "part", "last_text").join(following, "part").join(firsts, "after")
    last = last.select("doc_id", complete("last_text", "first_text").alias("r")).select("doc_id", "r.*")
    return walked.where("last_text is null").select("doc_id", *RESULT.names).unionByName(last)


def _batch(ids: pa.Array, part: int, done: dict[str, list], first: str | None = None, last: str | None = None) -> pa.RecordBatch:
    n = len(ids)
    columns = [pa.array(done.get(f.name, [None] * n), f.type) for f in RESULT]
    columns = [ids, *columns, pa.array([part] * n, pa.int32()), *(pa.array([t] * n, pa.string()) for t in (first, last))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", *RESULT.names, "part", "first_text", "last_text"])
