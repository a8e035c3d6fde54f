"""Connected components and PageRank, implemented with iterative joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import (
    SaltedRows,
    is_small,
    lookup_join,
    with_group_aggregates,
)
from tallystar.sources.scratch import materialize, self_contained

_ITERATIONS_PER_CHECKPOINT = 7
_HUB = ""


@self_contained
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Alternates large-star and small-star contractions (Kiveris et al., 2014),
    so the iteration count is logarithmic in path length and no single task holds a large component.
    """
    src, dst = edges.columns
    links = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = materialize(links.filter(F.col("node") != F.col("root")).distinct())
    while True:
        # Contraction never adds edges, so no shuffle is needed once the symmetrized edges fit in one task.
        fits_in_task = is_small(links, copies=2)
        links = links.coalesce(1) if fits_in_task else links
        if _is_star_forest(links):
            return links
        links = materialize(_small_star(_large_star(links, fits_in_task), fits_in_task))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    def directed_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("centre"), F.col(dst).alias("neighbour"))

    return links.select(
        F.inline(F.array(directed_edge("node", "root"), directed_edge("root", "node")))
    )


def _with_group_min(
    df: DataFrame, group_col: str, value_col: str, fits_in_task: bool
) -> DataFrame:
    if fits_in_task:
        return df.withColumn(
            "least", F.min(value_col).over(Window.partitionBy(group_col))
        )
    return lookup_join(
        df,
        materialize(df.groupBy(group_col).agg(F.min(value_col).alias("least"))),
        [group_col],
    )


def _large_star(links: DataFrame, fits_in_task: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _with_group_min(
        _symmetrize_edges(links), "centre", "neighbour", fits_in_task
    )
    larger_neighbours = adjacency.filter(F.col("neighbour") > F.col("centre"))
    contracted = larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("least", "centre").alias("root")
    )
    return contracted if fits_in_task else materialize(contracted)


def _small_star(links: DataFrame, fits_in_task: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_group_min(links, "node", "root", fits_in_task)
        .select(node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(links)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("n"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("centre")) & (F.col("n") > 1)
    ).isEmpty()


@self_contained
def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after ``steps`` iterations from a uniform distribution.

    Nodes must be non-empty strings. ``edges`` has ``source``, ``target`` and ``weight`` columns. Dangling nodes
    distribute their score evenly across all nodes. Both inputs should be file-backed.
    """
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))
    transitions = _build_transitions(nodes, edges, num_nodes, damping)
    hub_score = transitions.filter(F.isnull("source")).select("target", "share")
    scores = nodes.withColumn("score", F.lit(1 / num_nodes)).union(hub_score)
    if is_small(transitions):
        scores = _propagate_scores(
            scores,
            lambda df: transitions.join(df.hint("shuffle_hash"), "source"),
            steps,
        )
    else:
        with SaltedRows(transitions, ["source"]).shuffled_once() as salted:
            scores = _propagate_scores(
                scores, lambda df: salted.join(materialize(df)), steps
            )
    return scores.filter(F.col("node") != _HUB)


def _propagate_scores(
    scores: DataFrame, join_transitions: Callable[[DataFrame], DataFrame], steps: int
) -> DataFrame:
    for step in range(1, steps + 1):
        contributions = join_transitions(scores.toDF("source", "score")).groupBy(
            F.col("target").alias("node")
        )
        scores = contributions.agg(
            F.sum(F.col("share") * F.col("score")).alias("score")
        )
        if step % _ITERATIONS_PER_CHECKPOINT == 0 or step == steps:
            scores = materialize(scores)
    return scores


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition table: the ``share`` of its score each ``source`` sends to each ``target`` per iteration.

    A virtual hub node holds the score that all nodes receive equally (teleportation and dangling nodes), computed
    one iteration ahead. Each iteration is then a single join, whereas summing the scores first would read each
    iteration's result twice. The row with a null source holds the hub's initial score.
    """
    edge_shares = with_group_aggregates(
        edges, ["source"], outflow=F.sum("weight")
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    to_nodes = edge_shares.union(nodes.select(F.lit(_HUB), "node", F.lit(1.0)))
    initial_scores = nodes.select(F.lit(None), "node", F.lit(1 / num_nodes))
    non_dangling = materialize(
        edges.select(
            F.col("source").alias("target"), F.lit(damping).alias("sent")
        ).distinct()
    )
    to_hub = (
        lookup_join(to_nodes.union(initial_scores), non_dangling, ["target"], "left")
        .groupBy("source")
        .agg(
            F.lit(_HUB), F.sum(F.col("share") * (1 - F.zeroifnull("sent"))) / num_nodes
        )
    )
    return materialize(to_nodes.union(to_hub))
