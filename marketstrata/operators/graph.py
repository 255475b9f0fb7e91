"""Connected components and PageRank implemented as iterative joins and aggregations.

A node's edges are only aggregated or joined, never collected, so a high-degree node does not need
to fit in one task. Each pass ends with a checkpoint to shared storage.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.joins import join_on_key
from marketstrata.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 4


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return join_on_key(edges, min_neighbours, ["node"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.where(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def find_component_roots(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which flatten even a long chain in a logarithmic number of passes.
    """
    edges = input_edges.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("other"),
    )
    edges = materialize(edges.where(F.col("node") != F.col("other")))
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(_symmetrize_edges(edges)).where(
            F.col("other") > F.col("node")
        )
        small_star = _with_min_neighbour(
            large_star.select(
                F.col("other").alias("node"), F.col("least").alias("other")
            )
        )
        child_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
            F.col("other")
        )
        edges = materialize(
            small_star.select(
                child_node.alias("node"), F.col("least").alias("other")
            ).distinct()
        )
    return edges.withColumnRenamed("other", "root")


def _build_membership_weights(memberships: DataFrame) -> DataFrame:
    """Weight shared-group memberships and add an ``own`` group per member to carry its state through a step.

    ``share`` is the fraction of a member's rank sent to each other member of a group.
    """
    shared_memberships = memberships.where("size > 1")
    member_totals = memberships.groupBy("member").agg(
        F.expr("zeroifnull(1 / sum(size - 1) FILTER (WHERE size > 1)) AS share"),
        F.expr("count_if(size > 1) AS groups"),
    )
    # Exclude self-loops: the own group's negative share cancels the rank a member would receive from itself.
    self_weights = member_totals.selectExpr(
        "member", "member AS group", "true AS own", "-groups * share AS share"
    )
    group_weights = join_on_key(
        shared_memberships, member_totals, ["member"]
    ).selectExpr("member", "group", "false", "share")
    return materialize(self_weights.union(group_weights))


def _pagerank_step(weights: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    """Run one step, returning each member's unaccelerated ``estimate``, extrapolated ``rank`` and ``earlier`` rank.

    Edges are symmetric, so the iteration matrix has real eigenvalues in ``[-damping, damping]``. For that
    range, the relaxation factor (second-order Richardson iteration) cuts the step count to about a third.
    """
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    rank, previous_rank = (
        F.expr(f"max({column}) FILTER (WHERE own)") for column in ("rank", "earlier")
    )
    group_totals = join_on_key(weights, state, ["member"]).groupBy("group", "own")
    group_totals = group_totals.agg(
        F.expr("sum(share * rank) AS pooled"),
        rank.alias("rank"),
        previous_rank.alias("earlier"),
    )
    estimate = (1 - damping) + damping * F.sum("pooled")
    extrapolated = relaxation * estimate + (1 - relaxation) * previous_rank
    contributions = join_on_key(weights, group_totals, ["group", "own"]).groupBy(
        "member"
    )
    return contributions.agg(
        estimate.alias("estimate"), extrapolated.alias("rank"), rank.alias("earlier")
    )


def pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``member``'s PageRank ``score``, weighting edges by the number of shared groups.

    ``memberships`` is the output of ``build_memberships``. Rank is summed per group and redistributed,
    so a step needs one row per membership rather than per pair. This solves x = (1 - d) + d P x and
    normalises the result, which is equivalent to teleporting uniformly from dangling nodes. Each entry's
    relative error is at most the largest change in an unaccelerated step divided by 1 - d; iteration
    stops when that bound is within ``tolerance``.
    """
    weights = _build_membership_weights(memberships)
    # The fixed point averages 1 over connected members, and is 1 - d for isolated ones.
    initial_rank = F.when(F.col("share") < 0, 1.0).otherwise(1 - damping)
    state = weights.where("own").select(
        "member", initial_rank.alias("rank"), initial_rank.alias("earlier")
    )
    max_delta = math.inf
    while max_delta > tolerance * (1 - damping):
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = _pagerank_step(weights, state, damping)
        state = materialize(state)
        max_delta, total_rank = state.selectExpr(
            "coalesce(max(abs(estimate - earlier)), 0)", "sum(estimate)"
        ).first()
    return state.select("member", (F.col("estimate") / total_rank).alias("score"))
