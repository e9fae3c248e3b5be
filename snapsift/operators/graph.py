"""Connected components of the co-authorship graph.

Authors of one work are linked through a star on the work's smallest author
id instead of all pairs, which keeps the edge count linear in authorships.
Components are found by merging nodes into a neighbour, round by round, until the edges left fit one task.  Each
round's edges are written to the shared checkpoint folder, so the lineage stays
short and a lost executor only costs the current round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.plans.session import saved

from .works import authorships, current_works


#: Edges that one task joins at a time.
EDGES = 1_000_000


def coauthor_edges(work_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``id``) and star edges (``src``, ``dst``) of current works' authors."""
    ids = F.array_distinct(F.filter(F.transform(authorships(F.col("authorships")), lambda a: a["author"]["id"]), lambda x: x.isNotNull()))
    cur = current_works(work_lines, fields=["authorships"], derived={"authors": ids}, with_year=False)
    cur = cur.select(F.col("authors")).where(F.size("authors") > 0)
    hub = F.array_min("authors")
    nodes = cur.select(F.explode("authors").alias("id")).distinct()
    edges = cur.select(hub.alias("dst"), F.explode("authors").alias("src")).where(F.col("src") != F.col("dst"))
    return nodes, edges.distinct()


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of nodes a[i] and b[i] for every i.

    ``root`` holds the smallest node of each node's set and is changed in place.
    """
    while True:
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        if not a.size:
            return
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := root[root], root):
            root[:] = above


def _thinned(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes, at most one for each node and batch of edges."""

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def star(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            both = pa.concat_arrays([c for name in ("src", "dst") for c in table[name].chunks]).dictionary_encode()
            at = both.indices.to_numpy()
            root = np.arange(len(both.dictionary))
            union_sets(root, at[: len(at) // 2], at[len(at) // 2 :])
            joined = np.flatnonzero(root != np.arange(len(root)))
            ends = [both.dictionary.take(pa.array(x)) for x in (joined, root[joined])]
            return pa.RecordBatch.from_arrays(ends, ["src", "dst"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= EDGES:
                yield star(held)
                held, size = [], 0
        if size:
            yield star(held)

    return edges.mapInArrow(forest, edges.schema)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id in its component) for every row of ``nodes``.

    Each round thins the edges within their partitions, then merges every node into the
    neighbour that comes first in a fixed random order, until one task can join the rest.  The node
    that comes last in a component is never merged into, so the rounds end; on a path
    about two nodes in five go each round.  A hub's edges all vanish in the round that
    merges its neighbours.
    """
    edges = edges.select("src", "dst").where("src <> dst")
    rounds = []
    while True:
        edges = saved(_thinned(edges), "edges")
        left = edges.count()
        if left <= EDGES:
            # What fits one task becomes stars around one node of each component.
            stars = saved(_thinned(edges.repartition(1)), "merges") if left else edges
            rounds.append(stars.select(F.col("src").alias("id"), F.col("dst").alias("into")))
            break
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        order = lambda end: F.struct(F.xxhash64(F.lit(len(rounds)), end).alias("at"), F.col(end).alias("id"))
        first = both.groupBy("src").agg(F.min(order("dst")).alias("first"))
        into = saved(first.select(F.col("src").alias("id"), F.least("first", order("src"))["id"].alias("into")), "merges")
        rounds.append(into)
        for end in ("src", "dst"):
            other = "dst" if end == "src" else "src"
            edges = edges.join(into, F.col(end) == F.col("id")).select(F.col("into").alias(end), other)
        edges = edges.select("src", "dst").where("src <> dst").distinct()
    ends = nodes.select("id", F.col("id").alias("end"))
    for into in rounds:
        step = into.select(F.col("id").alias("end"), "into")
        ends = ends.join(step, "end", "left").select("id", F.coalesce("into", "end").alias("end"))
    ends = saved(ends, "components")
    names = saved(ends.groupBy("end").agg(F.min("id").alias("component")), "component-names")
    return ends.join(names, "end").select("id", "component")


def coauthor_components(work_lines: DataFrame) -> DataFrame:
    nodes, edges = coauthor_edges(work_lines)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("id").alias("author_id"), "component", "component_size")
