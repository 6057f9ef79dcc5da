"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of steps grows with the logarithm of a component's size
rather than with its longest path.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.operators.fixpoint import settle
from tunnelair.operators.ordering import MIN, Ordering
from tunnelair.workspace import store


def with_component(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component` to `vertices`: the smallest `id` reachable over `links` (src, dst)."""
    initial_edges = store(
        links.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        )
        .distinct()
        .withColumn("steps_unmoved", F.lit(0))
    )
    steps = cycle([_large_star, _small_star])
    star_edges = settle(
        initial_edges.frame,
        lambda state: next(steps)(state, initial_edges.n_rows),
        unsettled=F.col("steps_unmoved") < 2,
        n_rows=2 * initial_edges.n_rows,
    )
    components = star_edges.select(
        F.col("high").alias("id"), F.col("low").alias("component")
    )
    return vertices.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    adjacency = links.selectExpr(
        "stack(2, high, low, low, high) AS (vertex, other)", "steps_unmoved"
    )
    ordering = Ordering.of(adjacency, ["vertex"], ["other"], 2 * n_links)
    adjacency = ordering.accumulate(adjacency, MIN, lowest=F.least("vertex", "other"))
    vertex = F.col("vertex")
    neighbour = F.col("other")
    min_id = F.col("lowest")
    return _rewire_edges(
        adjacency.filter(neighbour > vertex), neighbour, moved=min_id != vertex
    )


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    ordering = Ordering.of(links, ["high"], ["low"], n_links)
    links = ordering.accumulate(links, MIN, lowest=F.col("low"))
    moved = F.col("low") != F.col("lowest")
    return _rewire_edges(
        links, F.when(moved, F.col("low")).otherwise(F.col("high")), moved
    )


def _rewire_edges(edges: DataFrame, high: Column, moved: Column) -> DataFrame:
    stable_steps = F.when(moved, 0).otherwise(F.col("steps_unmoved") + 1)
    return edges.groupBy(high.alias("high"), F.col("lowest").alias("low")).agg(
        F.min(stable_steps).alias("steps_unmoved")
    )
