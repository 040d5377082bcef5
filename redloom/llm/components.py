"""Connected components: distributed over an edge table, or with in-memory union-find within a task."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redloom.session import Materializer, stored

# A hub's leaves follow it on the second step under the same ordering, so shallow components need only one permutation.
STEPS_PER_PERMUTATION = 4


def connected_components(edges: DataFrame, store: Materializer = stored) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. A component's id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020). Each node is replaced by the minimum
    of itself and its neighbours under some ordering, until no edges remain. With a new random ordering
    every few steps, any graph converges in a logarithmic number of steps, on shrinking tables.
    High-degree nodes are safe: the minimum uses partial aggregation, and the joins are between materialized
    tables, whose skewed partitions Spark splits. The result reads from tables materialized by ``store``.
    """
    contractions = []
    for step in count():
        edges = store(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            "links",
        )
        if edges.isEmpty():
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        # Start by ordering on node id, since ``union_edges`` has already made the smallest ids the roots.
        sort_key = (
            F.xxhash64(F.lit(step // STEPS_PER_PERMUTATION), "other")
            if step >= STEPS_PER_PERMUTATION
            else F.col("other")
        )
        representative = F.min_by("other", sort_key).alias("component")
        contraction = store(
            neighbours.groupBy("node").agg(representative), "contraction"
        )
        contractions.append(contraction)
        edges = edges.join(contraction.toDF("a", "new_a"), "a").join(
            contraction.toDF("b", "new_b"), "b"
        )
        edges = edges.selectExpr("new_a AS a", "new_b AS b")

    components = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        joined = contraction.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges in place to a union-find forest where each node points directly to its component's smallest node."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
