"""A random forest trained with Spark ML and evaluated as a built-in Spark expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, sequence, when

from tallyworks.llm.documents import array_literal

# Spark ML exposes its trees only as a debug string, which lists the nodes in preorder.
_NODE_REGEX = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class TreeNode(NamedTuple):
    """A node that branches `left` if the feature is <= `threshold`. Leaves point to themselves."""

    feature: int
    threshold: float
    left: int
    right: int
    vote: float


@dataclass(frozen=True)
class Forest:
    """Trees flattened into `nodes`, with root indices in `roots` and a maximum `depth`."""

    nodes: list[TreeNode]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, training_df: DataFrame, trees: int, depth: int) -> "Forest":
        """Fit on a `features` array column and a `label` column of 0 or 1."""
        classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0)
        model = classifier.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        node_matches = iter(_NODE_REGEX.findall(model.toDebugString))
        nodes = []
        return cls(
            nodes, [_parse_tree(node_matches, nodes) for _ in range(trees)], depth
        )

    def vote_share(self, features: Column) -> Column:
        """Return the fraction of trees that vote for class 1.

        The trees are array literals, so the generated code does not grow with the forest.
        """
        field_types = ("int", "double", "int", "int", "double")
        feature, threshold, left, right, vote = map(
            array_literal, zip(*self.nodes), field_types
        )

        def descend(node: Column, _level: Column) -> Column:
            goes_left = features[feature[node]] <= threshold[node]
            return when(goes_left, left[node]).otherwise(right[node])

        def add_vote(votes: Column, root: Column) -> Column:
            return (
                votes
                + vote[aggregate(sequence(lit(1), lit(self.depth)), root, descend)]
            )

        return aggregate(array_literal(self.roots, "int"), lit(0.0), add_vote) / len(
            self.roots
        )


def _parse_tree(
    node_matches: Iterator[tuple[str, str, str]], nodes: list[TreeNode]
) -> int:
    """Parse the next tree, append its nodes to `nodes`, and return the index of its root."""
    (feature, threshold, vote), node_index = next(node_matches), len(nodes)
    nodes.append(TreeNode(0, 0.0, node_index, node_index, float(vote or 0)))
    if feature:
        left = _parse_tree(node_matches, nodes)
        right = _parse_tree(node_matches, nodes)
        nodes[node_index] = TreeNode(int(feature), float(threshold), left, right, 0.0)
    return node_index
