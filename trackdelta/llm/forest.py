"""Train a random forest with Spark ML and compile it to a plain SQL expression for inference."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<share>\S+)"
)


def _tree_to_sql(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    """Consume the next subtree from the preorder iterator ``nodes`` and return its SQL expression."""
    node = next(nodes)
    if node["share"]:
        return f"{node['share']}D"
    condition = f"`{feature_cols[int(node['feature'])]}` <= {node['threshold']}D"
    return f"if({condition}, {_tree_to_sql(nodes, feature_cols)}, {_tree_to_sql(nodes, feature_cols)})"


def train_random_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> str:
    """Train on the numeric ``feature_cols`` and return SQL for the probability that the binary ``label_col`` is 1.

    Each tree uses a bootstrap sample, and each split a random feature subset. For 0/1 labels, variance is equivalent to
    Gini impurity, so regression trees split like classification trees and their leaves hold the fraction of positives.
    """
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    forest = RandomForestRegressor(
        labelCol=label_col,
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
    ).fit(assembled_df)
    trees_sql = ", ".join(
        _tree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString), feature_cols)
        for tree in forest.trees
    )
    return f"aggregate(array({trees_sql}), 0D, (total, share) -> total + share) / {n_trees}"
