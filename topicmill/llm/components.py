"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.frames import stored
from topicmill.llm.skew import KeyLoad


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return stored(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _measure_node_skew(edges_df: DataFrame) -> KeyLoad:
    return KeyLoad.of(edges_df.selectExpr("explode(array(a, b)) AS node"), "node")


def _find_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the node with the smallest hash among itself and its neighbours."""
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
    )
    return stored(
        candidates_df.groupBy("node").agg(
            F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
        )
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and the ``root`` that identifies its component, given integer edges (``a``, ``b``).

    Each iteration merges every node into its leader, shrinking the node count by a constant factor on average, so
    even a path graph takes a logarithmic number of iterations. To handle skew, edges of high-degree nodes are
    aggregated before the shuffle and salted in every join. The root is one of the component's nodes. Self-loops
    and edges with a null endpoint are ignored.
    """
    levels = []
    edges_df = _deduplicate_edges(edges_df)
    while (node_skew := _measure_node_skew(edges_df)).rows:
        leaders_df = _find_leaders(edges_df, len(levels))
        levels.append((leaders_df, node_skew))
        with_leader_a_df = node_skew.join(
            edges_df, leaders_df.toDF("a", "leader_a"), "a", by="b"
        )
        with_leaders_df = node_skew.join(
            with_leader_a_df, leaders_df.toDF("b", "leader_b"), "b", by="a"
        )
        edges_df = _deduplicate_edges(
            with_leaders_df.selectExpr("leader_a AS a", "leader_b AS b")
        )

    roots_df = (levels.pop()[0] if levels else edges_df).toDF("node", "root")
    for leaders_df, node_skew in reversed(levels):
        joined_df = node_skew.join(
            leaders_df, roots_df.toDF("leader", "root"), "leader", by="node", how="left"
        )
        roots_df = joined_df.selectExpr("node", "coalesce(root, leader) AS root")
    return roots_df
