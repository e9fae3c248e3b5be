"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies, its source's target
over its source's size.  The whole part is taken for certain; the fractional parts are
rounded in pairs.  A pair moves words from one document to the other, in a direction
drawn so that neither expectation changes, until one of them is taken or left whole; the
other goes on to the next pair.  The words that a source takes therefore stay on target
up to the last document of all, which is rounded to the nearest number of copies.

Pairs are formed inside small groups, and what each group leaves over meets in the groups
of the next level, down to one per source: a reduction tree of DataFrame aggregations in
which no group holds more than a few hundred documents.  Draws are hashes of the
documents, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .shared import WORD, unit_hash, with_row

#: Documents that meet in one group of the reduction tree, on average.
FAN_IN = 64
#: No document is taken more often.
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` of each source in ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn and share the total
    size by them.  No target exceeds ``most`` times its source's size; the excess is
    shared again by weight.  That fixed point is ``min(most * size, level * weight)``, and
    the level is the largest that any number of sources at their limit leaves for the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("limit", most * F.col("source_size"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    target = F.least(F.col("limit").cast("double"), F.max("level").over(whole) * F.col("weight"))
    return weighted.withColumn("level", level).select("source", "source_size", "n_docs", target.alias("target"))


def _pair(left: Column, right: Column) -> Column:
    """The two documents after words moved between them: ``done`` is whole, ``open`` goes on.

    ``part`` is the chance of one more copy.  Moving up makes ``left`` likelier.
    """
    up = F.least((1 - left["part"]) * left["size"], right["part"] * right["size"])
    down = F.least(left["part"] * left["size"], (1 - right["part"]) * right["size"])
    rises = (up + down == 0) | (unit_hash(left["key"], right["key"]) * (up + down) < down)
    moved = F.when(rises, up).otherwise(-down)
    settles = F.when(rises, (1 - left["part"]) * left["size"] <= right["part"] * right["size"]).otherwise(
        left["part"] * left["size"] <= (1 - right["part"]) * right["size"]
    )
    settled_left = left.withField("part", F.when(rises, 1.0).otherwise(0.0))
    settled_right = right.withField("part", F.when(rises, 0.0).otherwise(1.0))
    open_left = left.withField("part", left["part"] + moved / left["size"])
    open_right = right.withField("part", right["part"] - moved / right["size"])
    return F.when(settles, F.struct(settled_left.alias("done"), open_right.alias("open"))).otherwise(
        F.struct(settled_right.alias("done"), open_left.alias("open"))
    )


def _round_group(docs: Column) -> Column:
    """``done`` and ``open`` of a group's documents, largest first, so that a small one stays open."""
    largest_first = F.array_sort(docs, lambda a, b: F.when(a["size"] != b["size"], F.signum(b["size"] - a["size"]).cast("int")).otherwise(
        F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)))
    first = F.struct(F.slice(largest_first, 1, 0).alias("done"), F.element_at(largest_first, 1).alias("open"))

    def step(state: Column, doc: Column) -> Column:
        pair = _pair(state["open"], doc)
        return F.struct(F.array_append(state["done"], pair["done"]).alias("done"), pair["open"].alias("open"))

    return F.aggregate(F.slice(largest_first, 2, F.size(docs)), first, step)


def _rounded(docs: DataFrame, widest: int) -> DataFrame:
    """``docs`` with whole ``copies``, rounded down the reduction tree of each source.

    ``docs`` has source, n_docs, doc_id, size, text_hash, repeat and copies; ``widest`` is
    the largest ``n_docs``.
    """
    whole = F.floor("copies")
    key = F.xxhash64("doc_id", "text_hash", "size", "repeat")
    parts = docs.withColumns({"whole": whole, "part": F.col("copies") - whole, "key": key})
    fields = ["doc_id", "size", "text_hash", "whole", "part", "key"]
    node = F.pmod("key", F.ceil(F.col("n_docs") / FAN_IN))
    level = parts.where("part > 0").select("source", node.alias("node"), F.struct(*fields).alias("doc"))
    decided, nodes = [parts.where("part = 0").select("source", *fields)], -(-widest // FAN_IN)
    while True:
        rounded = saved(level.groupBy("source", "node").agg(_round_group(F.collect_list("doc")).alias("r")), "rounded")
        decided.append(rounded.select("source", F.explode("r.done").alias("doc")).select("source", "doc.*"))
        if nodes <= 1:
            break
        nodes = -(-nodes // FAN_IN)
        level = rounded.select("source", F.floor(F.col("node") / FAN_IN).alias("node"), F.col("r.open").alias("doc"))
    decided.append(rounded.select("source", "r.open.*").withColumn("part", F.round("part")))
    copies = (F.col("whole") + F.col("part")).cast("long").alias("copies")
    return reduce(DataFrame.unionByName, decided).select("source", "doc_id", "size", "text_hash", copies)


def _told_apart(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``repeat``, a number of its own for each row that equals others, else 0.

    Equal rows thus spread over the groups of the reduction tree, however many they are.
    """
    same = F.xxhash64(*sizes.columns)
    numbered = saved(sizes.withColumns({"same": same, "row": F.monotonically_increasing_id()}), "sizes")
    repeated = numbered.groupBy("same").count().where("count > 1")
    repeat = F.when(F.col("count").isNotNull(), F.col("row")).otherwise(F.lit(0)).alias("repeat")
    return saved(numbered.join(repeated, "same", "left").select(*sizes.columns, repeat), "sizes-told-apart")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target``, ``copies``
    and ``text_hash``.  Documents without words, null texts among them, are never taken.
    A null source is a source of its own.  Repeated rows are rounded one by one.

    Documents above their source's mean size are rounded first.  The others then share what
    the target has left, so that a single long document cannot put a source off its target.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = _told_apart(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash")))
    targets = saved(source_targets(sizes, weights), "targets")
    widest = targets.agg(F.max("n_docs")).first()[0] or 0

    def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        return rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).drop(F.col("s.source"))

    planned = with_source(sizes, targets)
    long = F.col("size") * F.col("n_docs") > F.col("source_size")
    first = planned.where(long).withColumn("copies", F.col("target") / F.col("source_size"))
    first = saved(_rounded(first, widest), "long-documents")
    taken = first.groupBy("source").agg(F.sum("size").alias("long_size"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    left = targets.alias("t").join(taken.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").select(
        "t.*", (F.col("target") - F.coalesce("taken", F.lit(0))).alias("words"),
        (F.col("source_size") - F.coalesce("long_size", F.lit(0))).alias("room"),
    )
    share = F.when((F.col("size") > 0) & (F.col("room") > 0), F.col("words") / F.col("room")).otherwise(0.0)
    rest = with_source(sizes, left).where(~long).withColumn("copies", F.greatest(F.lit(0.0), F.least(F.lit(float(MOST_COPIES)), share)))
    both = first.unionByName(_rounded(rest, widest))
    return with_source(both, targets).select("doc_id", "size", "source", "source_size", "target", "copies", "text_hash")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``docs`` with every row as often as the mix takes it.

    Rows with equal ``doc_id`` and text share the copies that they got together.
    """
    plan = mix_sources(docs, weights).where("copies > 0")
    plan = plan.groupBy(F.xxhash64("doc_id", "source", "text_hash").alias("key")).agg(F.sum("copies").cast("int").alias("copies"))
    rows = with_row(docs, F.xxhash64("doc_id", "source", F.xxhash64("text")).alias("key")).dropDuplicates(["key"])
    return rows.join(plan, "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
