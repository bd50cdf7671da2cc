"""Group locations whose epidemic curves are correlated, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from epipanel.functions.correlation import CORRELATION_DECIMALS
from epipanel.functions.numeric import round_half_even
from epipanel.operators.pairs import MIN_COMMON_DAYS, PAIR_KEY
from epipanel.operators.skew import allocate_salt_buckets, salted_join
from epipanel.sources.tables import materialize


def find_synchronized_groups(
    comparisons: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Return each location from `compare_pairs` with the name and size of its group.

    Pairs that meet `min_correlation` and `min_days` form the edges of a graph. Each connected
    component is a group, named after its lowest location name. An isolated location is its own group.
    """
    is_correlated = (
        round_half_even(col("correlation"), CORRELATION_DECIMALS) >= min_correlation
    )
    is_link = (is_correlated & (col("n_days") >= min_days)).alias("is_link")
    pairs = materialize(comparisons.select(*PAIR_KEY, is_link), "pairs")
    roots = find_component_roots(pairs.filter("is_link").select(*PAIR_KEY))
    self_roots = pairs.select(explode(array(*PAIR_KEY)).alias("node")).selectExpr(
        "node", "node AS root"
    )
    members = (
        roots.unionByName(self_roots)
        .groupBy(col("node").alias("location"))
        .agg(F.min("root").alias("group_name"))
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    hot_keys = allocate_salt_buckets(group_sizes, ["group_name"], "group_size")
    joined = salted_join(
        members, group_sizes, ["group_name"], salt_by="location", hot=hot_keys
    )
    return joined.select("location", "group_name", "group_size")


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to its connected component's `root`.

    The root is the component's smallest node and has no row of its own. Large-star and small-star
    steps alternate until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). The edge count never grows, and even a long chain converges in
    about log(length) iterations.
    """
    edges = edge_list.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add `lowest` to each edge: the minimum of its node and that node's neighbours."""
    node_stats = edges.groupBy("node").agg(
        expr("least(node, min(other)) AS lowest"), expr("count(*) AS degree")
    )
    hot_keys = allocate_salt_buckets(node_stats, ["node"], "degree")
    return salted_join(edges, node_stats, ["node"], salt_by="other", hot=hot_keys)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbors.selectExpr("other AS node", "lowest AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_expr = "if(other = lowest, node, other) AS node"
    return _with_min_neighbor(edges).selectExpr(node_expr, "lowest AS other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = edges_by_node.agg(
        expr("bool_or(other < node) AND count(*) > 1 AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()
