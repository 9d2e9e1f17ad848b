"""Community detection on a weighted graph: find groups of nodes more strongly connected than expected by chance.

In each iteration, every community merges with its highest-affinity neighbour, as in the affinity
clustering of Bateni et al. (2017), unless that edge is much weaker than its internal edges. The number
of mergeable communities at least halves per iteration, and the graph is contracted accordingly. It
remains a sparse edge list throughout, with no limit on its size or on the number of communities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tillroll.operators.graph import connected_components
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Only edge weight above this multiple of the expected weight counts as an association.
CHANCE_MARGIN = 1.5
# A node is too generic to join a community if the share of its weight above that margin is less
# than this fraction of the graph-wide share.
MIN_SELECTIVITY = 0.75
# A community merges into another only if the lift between them exceeds this fraction of its internal lift.
MIN_COHESION = 0.3
# Round away floating-point noise from summation order so that ties break deterministically.
PLACES = 9


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each selective ``node``, given symmetric edges (``a``, ``b``, ``weight``).

    ``mass`` is a node's weighted degree, and ``loyalty`` is the fraction of it within the node's community.
    """
    degrees, degree_metrics = materialize_with_metrics(
        edges.groupBy(col("a").alias("node")).agg(F.sum("weight").alias("mass")),
        mass=F.sum("mass"),
    )
    total = degree_metrics["mass"] or 1.0
    members = materialize(
        _filter_selective_nodes(edges, degrees, total).withColumn(
            "community", col("node")
        )
    )
    community_edges = materialize(
        _sum_edge_weights(_with_communities(edges.filter("a != b"), members))
    )
    while True:
        merge_edges, merge_metrics = materialize_with_metrics(
            _strongest_bonds(community_edges, members, total), n_bonds=count("*")
        )
        if not merge_metrics["n_bonds"]:
            break
        merge_mapping = connected_components(merge_edges)
        stale_dfs = (members, community_edges, merge_edges)
        members = materialize(_remap_merged_groups(members, merge_mapping, "community"))
        community_edges = materialize(
            _sum_edge_weights(
                _remap_merged_groups(community_edges, merge_mapping, "a", "b")
            )
        )
        release_materialized(*stale_dfs)
    release_materialized(degrees, community_edges, merge_edges)

    internal_weights = (
        _with_communities(edges, members)
        .filter("of_a = of_b")
        .groupBy("a")
        .agg(F.sum("weight"))
    )
    return members.join(internal_weights.toDF("node", "inside"), "node").selectExpr(
        "node", "community", "mass", "inside / mass AS loyalty"
    )


def _filter_selective_nodes(
    edges: DataFrame, degrees: DataFrame, total: float
) -> DataFrame:
    excess_weight = expr(
        f"sum(greatest(weight - {CHANCE_MARGIN} * chance, 0)) AS related"
    )
    nodes = _with_expected_weight(edges, degrees, total).groupBy(
        col("a").alias("node"), col("mass_a").alias("mass")
    )
    nodes = nodes.agg(excess_weight)
    global_selectivity = nodes.agg(F.sum("related") / total).scalar()
    return nodes.filter(
        expr("related / mass") > MIN_SELECTIVITY * global_selectivity
    ).select("node", "mass")


def _remap_merged_groups(
    rows: DataFrame, merge_mapping: DataFrame, *columns: str
) -> DataFrame:
    """Replace the community ids in ``columns`` with their post-merge ids."""
    for column in columns:
        joined = null_safe_join(
            rows, merge_mapping.toDF(column, "merged"), [column], "left"
        )
        rows = joined.withColumn(column, coalesce("merged", column)).drop("merged")
    return rows


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _strongest_bonds(
    community_edges: DataFrame, members: DataFrame, total: float
) -> DataFrame:
    """For each community ``a``, select the best merge target ``b`` that passes the lift thresholds, if any."""
    communities = members.groupBy(col("community").alias("node")).agg(
        F.sum("mass").alias("mass"),
        (expr("pow(sum(mass), 2) - sum(mass * mass)") / total).alias("chance_inside"),
    )
    cohesion = communities.join(
        community_edges.filter("a = b"), expr("node = a")
    ).selectExpr("a", "try_divide(weight, chance_inside) AS cohesion")
    significance_sql = (
        f"round((weight - {CHANCE_MARGIN} * chance) / sqrt(chance), {PLACES})"
    )
    return (
        null_safe_join(
            _with_expected_weight(community_edges.filter("a != b"), communities, total),
            cohesion,
            ["a"],
            "left",
        )
        .filter(
            f"weight / chance > greatest({CHANCE_MARGIN}, {MIN_COHESION} * cohesion)"
        )
        .groupBy("a")
        .agg(expr(f"max(struct({significance_sql}, b)).b AS b"))
    )


def _with_expected_weight(
    edges: DataFrame, degrees: DataFrame, total: float
) -> DataFrame:
    """Add ``chance``, the expected edge weight between ``a`` and ``b`` under independence."""
    for side in ("a", "b"):
        edges = null_safe_join(
            edges, degrees.selectExpr(f"node AS {side}", f"mass AS mass_{side}"), [side]
        )
    return edges.withColumn("chance", expr("mass_a * mass_b") / total)


def _with_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = null_safe_join(
            edges,
            members.selectExpr(f"node AS {side}", f"community AS of_{side}"),
            [side],
        )
    return edges
