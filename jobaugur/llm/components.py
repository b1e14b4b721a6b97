"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.workspace import checkpoint

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` must have non-null ``node`` and ``root`` columns; edge direction is ignored. Each iteration hooks a node
    and its smaller neighbours to the smallest of them, then applies one step of pointer jumping. Path lengths halve in
    each iteration, the edge count never grows, and no step collects a high-degree node's neighbours in one task.
    """
    pointers = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    pointers = checkpoint(pointers.filter(F.col("node") != F.col("root")).distinct())
    # The session's partition count is sized for the corpus, which is far larger than the graph.
    n_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        pointers.count() // _EDGES_PER_TASK,
    )
    pointers = pointers.coalesce(n_tasks)
    while True:
        min_roots = checkpoint(
            pointers.groupBy("node")
            .agg(F.min("root").alias("lowest"))
            .coalesce(n_tasks)
        )
        needs_relink = F.col("root") != F.col("lowest")
        hooked = pointers.join(min_roots, "node").select(
            F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
            needs_relink.alias("moved"),
        )
        compressed = hooked.join(
            min_roots.withColumnRenamed("node", "root"), "root", "left"
        ).select(
            "node",
            F.coalesce("lowest", "root").alias("root"),
            (F.col("moved") | F.col("lowest").isNotNull()).alias("moved"),
        )
        pointers = checkpoint(
            compressed.groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
            .coalesce(n_tasks)
        )
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
