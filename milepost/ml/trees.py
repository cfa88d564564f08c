"""Extract the tree structure of a fitted random forest, including the internal nodes Spark does not expose."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from milepost.sources.workspace import new_temp_path


@dataclass(frozen=True)
class Trees:
    """A forest's nodes as arrays, whose length depends on tree count and depth rather than data volume.

    Each tree's nodes are stored in preorder. A node splits on ``feature`` into two ``children``; for a leaf,
    both point to the leaf itself. ``shares`` holds each node's class probabilities.
    """

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, forest: RandomForestClassificationModel
    ) -> "Trees":
        """Save the model and read its nodes back, as Spark gives Python no other access to them."""
        path = new_temp_path(spark)
        forest.save(path)
        model_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        nodes_df = model_df.selectExpr(
            "treeID",
            "id",
            "if(leftChild < 0, array(0, 0), array(leftChild - id, rightChild - id)) AS steps",
            "greatest(split.featureIndex, 0) AS feature",
            "impurityStats AS counts",
        )
        nodes = nodes_df.toArrow().to_pandas().sort_values(["treeID", "id"])
        class_counts = np.stack(nodes["counts"])
        node_sizes = class_counts.sum(axis=1, keepdims=True)
        return cls(
            roots=np.flatnonzero(nodes["id"] == 0),
            children=np.arange(len(nodes))[:, None] + np.stack(nodes["steps"]),
            feature=nodes["feature"].to_numpy(np.int64),
            shares=class_counts / np.where(node_sizes > 0, node_sizes, 1),
        )

    def splits_by_depth(self) -> list[np.ndarray]:
        """Return the indices of the internal nodes at each depth, starting at the roots."""
        levels, nodes = [], self.roots
        while len(splits := nodes[~_is_leaf(nodes, self.children)]):
            levels.append(splits)
            nodes = self.children[splits].ravel()
        return levels

    def leaves(self) -> list[np.ndarray]:
        """Return each tree's leaf nodes, ordered to match the indices in the model's leaf column."""
        trees = np.split(np.arange(len(self.children)), self.roots[1:])
        return [nodes[_is_leaf(nodes, self.children)] for nodes in trees]


def _is_leaf(nodes: np.ndarray, children: np.ndarray) -> np.ndarray:
    return children[nodes, 0] == nodes
