"""Connected components: group rows that are linked directly or transitively.

Edges are (node, parent) rows with node > parent. They are contracted by the alternating large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the path length, the edge count never grows, and no step
collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hirelake.operators.joins import skew_join
from hirelake.sources.scratch import materialize, release


def edges_from_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Build edges from two columns of node ids, dropping self-loops."""
    return pairs.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )


def edges_from_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Link each (node, key) row to the smallest node sharing its key, avoiding pairwise edges."""
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter(col("parent") < col("last"))
    )
    return edges_from_pairs(
        skew_join(node_keys, shared_keys, ["key"]), "node", "parent"
    )


def with_component(
    df: DataFrame, node_col: str, links: DataFrame, name: str
) -> DataFrame:
    """Add column `name` with the smallest node in each row's component (its own if isolated)."""
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        previous_links = links
        links = materialize(_small_star(_large_star(links)))
        release(previous_links)
    roots = links.select(col("node").alias(node_col), col("parent").alias(name))
    return df.join(roots, node_col, "left").withColumn(name, coalesce(name, node_col))


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    joined = skew_join(links, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = skew_join(links, _min_parents(links), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()
