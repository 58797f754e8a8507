"""Graph operators for building edges and finding connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import Salts, hot_key_salts, join_lookup, salted_join
from feedwarden.storage.workspace import materialize


def _symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions."""
    forward = F.struct(F.col(src_col), F.col(dst_col))
    backward = F.struct(F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col))
    return edges.select(F.inline(F.array(forward, backward)))


def edges_from_shared_item_pairs(
    memberships: DataFrame, member_col: str, item_col: str
) -> DataFrame:
    """Build edges `(a, b)` with the same connectivity as linking all members that share two items.

    Both columns must be strings and the rows must be distinct. Two members sharing two items form
    a 4-cycle in the bipartite member-item graph. A self-join on either column would be quadratic
    in the maximum degree. Instead, each cycle is enumerated only from its highest-degree node
    (Chiba and Nishizeki, 1985), so a hub is never the middle of a path between lower-degree nodes.
    Members that share the same two items are linked to one representative rather than pairwise.
    """
    nodes = [
        F.struct(
            F.lit(column == member_col).alias("is_member"), F.col(column).alias("id")
        )
        for column in (member_col, item_col)
    ]
    edges = memberships.select(nodes[0].alias("middle"), nodes[1].alias("end"))
    adjacency = materialize(_symmetrize_edges(edges, "middle", "end"))
    degrees = materialize(adjacency.groupBy("middle").agg(F.count("*").alias("degree")))
    for side, other in (("middle", "end"), ("end", "middle")):
        adjacency = join_lookup(
            adjacency, degrees.toDF(side, "degree"), [side], "inner", other
        )
        adjacency = adjacency.withColumn(side, F.struct("degree", f"{side}.*")).drop(
            "degree"
        )

    corner_edges = adjacency.where(F.col("end") > F.col("middle")).withColumnRenamed(
        "end", "corner"
    )
    paths = materialize(
        corner_edges.join(adjacency.where(F.col("end.degree") > 1), "middle")
        .where(F.col("end") < F.col("corner"))
        .select(
            "corner.is_member",
            *(F.col(n)["id"].alias(n) for n in ("corner", "middle", "end")),
        )
    )
    cycle_keys = ["is_member", "corner", "end"]
    cycles = (
        paths.groupBy(*cycle_keys)
        .agg(F.min("middle").alias("first_middle"), F.count("*").alias("num_paths"))
        .where(F.col("num_paths") > 1)
    )
    member_edges = cycles.where("is_member").select("corner", "end")
    item_paths = join_lookup(
        paths.where(~F.col("is_member")), cycles, cycle_keys, "inner", "middle"
    )
    all_edges = member_edges.union(item_paths.select("middle", "first_middle")).toDF(
        "a", "b"
    )
    return all_edges.where(F.col("a") != F.col("b"))


def _with_min_neighbour(edges: DataFrame, salts: Salts) -> DataFrame:
    """Add `least`, the minimum of `a` and all its neighbours, to each edge `(a, b)`."""
    min_neighbours = edges.groupBy("a").agg(
        F.least(F.col("a"), F.min("b")).alias("least")
    )
    return salted_join(edges, min_neighbours, ["a"], "inner", "b", salts)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = F.array(
        F.struct(F.col("a").alias("node"), F.lit(True).alias("points")),
        F.struct(F.col("b").alias("node"), F.lit(False).alias("points")),
    )
    violates_star = (F.max("points") & (F.count("*") > 1)).alias("unsettled")
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(violates_star)
        .where("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with its `component`, the smallest reachable node.

    Alternating large-star and small-star steps (Kiveris et al., 2014) collapse even long chains in
    a logarithmic number of iterations, and never increase the edge count. High-degree nodes are
    salted in proportion to their degree.
    """
    a = F.col("a")
    b = F.col("b")
    least = F.col("least")
    oriented_edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars = materialize(oriented_edges.where(a != b).distinct())
    while not _is_star_forest(stars):
        symmetric_edges = _symmetrize_edges(stars, "a", "b")
        salts = hot_key_salts(symmetric_edges.groupBy("a").count(), "a")
        larger_neighbours = _with_min_neighbour(symmetric_edges, salts).where(b > a)
        large_star = larger_neighbours.select(b.alias("a"), least.alias("b")).distinct()
        small_star = _with_min_neighbour(large_star, salts).select(
            F.explode(F.array(a, b)).alias("a"), least.alias("b")
        )
        stars = materialize(small_star.where(a != b).distinct())
    return stars.select(
        F.explode(F.array(a, b)).alias("node"), b.alias("component")
    ).distinct()
