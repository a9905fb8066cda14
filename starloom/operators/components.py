"""Connected components, using the alternating large-star and small-star steps of Kiveris et al. (SoCC 2014).

Both steps preserve connectivity while relinking nodes to smaller ones, until each component is a star rooted at its
minimum node. Long paths halve in length with each iteration. No step builds adjacency lists or neighbour pairs:
a node's minimum neighbour is computed by aggregation and joined back to the edges with a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.operators.joins import look_up


def _with_group_min(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add a `smallest` column with the minimum value in each row's group."""
    return look_up(
        df, df.groupBy(group_col).agg(F.min(value_col).alias("smallest")), [group_col]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node to its parent's smallest parent, if there is one."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = look_up(edges, grandparents, ["parent"])
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _with_group_min(edges, "node", "parent").select(
        child.alias("node"), F.col("smallest").alias("parent")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node. Expects (node, parent) edges with parent < node."""
    edges = materialize(edges.distinct(), "edges")
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(edges).distinct(), "edges")
        edges = materialize(_large_star(edges).distinct(), "edges")
    return edges


def group_by_shared_values(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Group keys that are transitively linked by shared non-null values. Returns the key, group_id and group_size.

    group_id is the group's smallest key. A value shared by n keys produces n - 1 edges to the smallest of them.
    """
    with_min_key = _with_group_min(
        df.filter(F.col(value_col).isNotNull()), value_col, key
    )
    edges = (
        with_min_key.filter(F.col(key) != F.col("smallest"))
        .select(key, "smallest")
        .toDF("node", "parent")
    )
    roots = connected_components(edges).toDF(key, "group_id")

    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = (
        df.select(key)
        .distinct()
        .join(roots, key, "left")
        .withColumn("group_id", F.coalesce("group_id", key))
    )
    return look_up(members, sizes, ["group_id"], like_rows=roots).fillna(
        {"group_size": 1}
    )
