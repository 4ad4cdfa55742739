"""Connected components via union-find, with local (NumPy) and distributed (join-based) implementations."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from cambist.operators.lookup import lookup_join, estimated_bytes_agg
from cambist.session import new_scratch_path


class Forest(NamedTuple):
    """A union-find forest mapping each non-root ``node`` to its ``root``, with its estimated size in bytes."""

    parents: DataFrame
    size: int

    def find(
        self,
        df: DataFrame,
        node_col: str,
        output_col: str,
        salt_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add the root of ``node_col`` as ``output_col``, using ``salt_cols`` to salt skewed join keys."""
        lookup_df = self.parents.select(
            col("node").alias(node_col), col("root").alias("_root")
        )
        joined_df = lookup_join(df, lookup_df, [node_col], salt_cols, size=self.size)
        return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop(
            "_root"
        )


def connected_components(pairs_df: DataFrame) -> Forest:
    """Map each id to the smallest id in its connected component, given an edge list with two id columns.

    Each iteration hooks every root to its smallest lower-id neighbour, compresses paths by pointer
    jumping, and drops edges within the same tree. Both loops converge in a logarithmic number of
    iterations, and no step needs to collect a whole component into one partition.
    """
    edges_df = _materialize(_get_cross_tree_edges(pairs_df.toDF("low", "high")))
    forest = Forest(edges_df.toDF("root", "node").limit(0), 0)
    while not edges_df.isEmpty():
        new_parents_df = edges_df.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        forest = _compress_paths(forest.parents.unionByName(new_parents_df))
        root_edges_df = forest.find(
            forest.find(edges_df, "low", "low", ["high"]), "high", "high", ["low"]
        )
        edges_df = _materialize(_get_cross_tree_edges(root_edges_df))
    return forest


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_cross_tree = roots[src] != roots[dst]
        src = roots[src[is_cross_tree]]
        dst = roots[dst[is_cross_tree]]
    return roots


def _materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    A checkpoint would retain Spark's size estimate for the DataFrame. Each self-join squares that
    estimate, until computing it takes longer than the job itself.
    """
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def _get_cross_tree_edges(edges_df: DataFrame) -> DataFrame:
    cross_tree_df = edges_df.filter(col("low") != col("high"))
    return cross_tree_df.select(
        least("low", "high").alias("low"), greatest("low", "high").alias("high")
    ).distinct()


def _compress_paths(parents_df: DataFrame) -> Forest:
    """Replace each node's parent with its grandparent until every node points to a root."""
    current_df = _materialize(parents_df.withColumn("moved", lit(True)))
    while True:
        changed, size_bytes = current_df.agg(
            F.max("moved"), estimated_bytes_agg(current_df.drop("moved"))
        ).first()
        forest = Forest(current_df.drop("moved"), size_bytes)
        if not changed:
            return forest
        updated_df = forest.find(
            forest.parents.withColumnRenamed("root", "parent"),
            "parent",
            "root",
            ["node"],
        )
        current_df = _materialize(
            updated_df.select(
                "node", "root", (col("root") != col("parent")).alias("moved")
            )
        )
