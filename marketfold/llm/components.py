"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.session import materialize


# Links that one task thins at a time, and nodes that it remembers while it does.
TASK_LINKS = 100_000
TASK_NODES = 1_000_000


def thinned(links: DataFrame) -> DataFrame:
    """Of the links in each task, only those that join two parts of what the task has seen."""
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for batch in batches:
            if len(above) > TASK_NODES:
                above.clear()
            kept = []
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x, y = top(a), top(b)
                above[max(x, y)] = min(x, y)
                kept.append(x != y)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return links.mapInArrow(thin, links.schema)


def spanning_links(links: DataFrame, *best: Column) -> DataFrame:
    """Fewer links with the same components, rather those that come first in the order ``best``.
    The first two columns of ``links`` are its ends.

    Each task thins its own links. What many tasks keep of one component still overlaps, so the rest is
    thinned again in fewer tasks of bounded size for as long as that halves it.
    """
    ordered = lambda rows: rows.sortWithinPartitions(*best) if best else rows
    few = materialize(thinned(ordered(links)), "spanning-links")
    n = few.count()
    while n:
        tasks = -(-n // TASK_LINKS)
        few = materialize(thinned(ordered(few.coalesce(tasks))), "spanning-links")
        before, n = n, few.count()
        if tasks == 1 or n * 2 > before:
            break
    return few


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes of the links ``a``-``b``.

    Each round takes the smallest label among a node and its neighbours, then the label of that label, so
    long chains shorten quickly. Labels are written every round: a lost executor costs a re-read.
    """
    few = spanning_links(links.select("a", "b"))
    both = materialize(few.select("a", "b").union(few.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        beyond = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        new = materialize(closer.join(beyond, "via", "left").select("node", "old", F.least("via", "beyond").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("component < old").isEmpty():
            return labels
