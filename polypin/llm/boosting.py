"""Gradient-boosted trees, trained with aggregations and evaluated as a single column expression.

Features are quantile-binned, and rows with identical bins are pre-aggregated. Each level of each
tree then needs one aggregation, and only the per-node histograms are collected to the driver.
"""

import math
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from polypin.operators.sizing import checkpoint_with_stats

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 2.0


@dataclass
class Tree:
    """A binary decision tree rooted at node 1.

    Node n routes values at or below its threshold to node 2n, and all others to node 2n + 1.
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql, prefix: str = "", node: int = 1) -> str:
        """Build a SQL expression that evaluates ``leaf_sql(node)`` for the leaf a row reaches."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left, right = (
            self.sql(leaf_sql, prefix, child) for child in (2 * node, 2 * node + 1)
        )
        return f"if({prefix}{feature} <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """A binary classifier whose log odds are a bias plus one leaf value per tree."""

    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self, struct_col: str | None = None) -> Column:
        """Return the positive-class probability from feature columns or ``struct_col`` fields."""
        prefix = f"`{struct_col}`." if struct_col else ""
        values = [
            tree.sql(lambda node: f"{tree.values[node]!r}D", prefix)
            for tree in self.trees
        ]
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.bias!r}D', *values])})))")


def fit_boosted_trees(
    train_df: DataFrame,
    *,
    trees: int = 8,
    depth: int = 3,
    learning_rate: float = 0.6,
    n_bins: int = 32,
) -> BoostedTrees:
    """Fit a classifier for the boolean ``label``, using all other columns as features.

    Features must be numeric and non-null. Rows are not subsampled. Training stops early when no
    split exceeds the minimum gain. With no training rows, the model always predicts 0.5.
    """
    features = [name for name in train_df.columns if name != "label"]
    checkpoint = checkpoint_with_stats(train_df, positives=count_if("label"))
    positives = checkpoint.figures["positives"]
    model = BoostedTrees(math.log((positives + 1) / (checkpoint.rows - positives + 1)))
    if not 0 < positives < checkpoint.rows:
        return model
    binned_df = _binned_counts(checkpoint.frame, features, n_bins)
    for _ in range(trees):
        tree = _grow_tree(binned_df, features, model, depth, learning_rate)
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _binned_counts(train_df: DataFrame, features: list[str], n_bins: int) -> DataFrame:
    """Count ``rows`` and ``positives`` per bin combination, identifying bins by upper edge."""
    percentiles = [i / n_bins for i in range(1, n_bins + 1)]
    quantiles = train_df.agg(
        *(percentile_approx(name, percentiles) for name in features)
    ).first()

    def bucketize(name: str, edges: list[float]) -> Column:
        cases = " ".join(
            f"WHEN {name} <= {edge!r}D THEN {edge!r}D" for edge in sorted(set(edges))
        )
        return expr(f"CASE {cases} ELSE double('inf') END AS {name}")

    grouped = train_df.groupBy(*map(bucketize, features, quantiles))
    counts = count("*").alias("rows"), count_if("label").alias("positives")
    return checkpoint_with_stats(grouped.agg(*counts)).frame


def _grow_tree(
    binned_df: DataFrame,
    features: list[str],
    model: BoostedTrees,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level to take one Newton step on the log loss."""
    prob = col("chance")
    gradients_df = binned_df.withColumn("chance", model.probability()).select(
        *features,
        (col("positives") - col("rows") * prob).alias("slope"),
        (col("rows") * prob * (1 - prob)).alias("curvature"),
    )
    tree = Tree()
    for level in range(depth):
        prev_split_count = len(tree.splits)
        for node, by_feature in _build_histograms(
            gradients_df, features, tree, level
        ).items():
            candidates = (
                split
                for item in by_feature.items()
                for split in _candidate_splits(*item)
            )
            gain, feature, threshold, *steps = max(candidates, default=(0, "", 0))
            if gain > _MIN_SPLIT_GAIN:
                tree.splits[node] = (feature, threshold)
                tree.values |= {
                    2 * node + side: learning_rate * step
                    for side, step in enumerate(steps)
                }
        if len(tree.splits) == prev_split_count:
            break
    return tree


def _build_histograms(
    gradients_df: DataFrame, features: list[str], tree: Tree, level: int
) -> dict:
    """Collect sorted (edge, negative gradient, Hessian) bins per node and feature at ``level``."""
    nodes_df = gradients_df.withColumn("node", expr(tree.sql(str))).where(
        col("node") >= 1 << level
    )
    unpivoted_df = nodes_df.unpivot(
        ["node", "slope", "curvature"], features, "feature", "edge"
    )
    histograms = defaultdict(lambda: defaultdict(list))
    totals_df = unpivoted_df.groupBy("node", "feature", "edge").sum(
        "slope", "curvature"
    )
    for node, feature, *totals in sorted(totals_df.collect()):
        histograms[node][feature].append(totals)
    return histograms


def _candidate_splits(feature: str, histogram: list[list[float]]):
    """Yield (gain, feature, threshold, left Newton step, right Newton step) for each threshold."""
    edges, gradients, hessians = zip(*histogram)
    total_grad = sum(gradients)
    total_hess = sum(hessians)
    cumulative = zip(edges[:-1], accumulate(gradients), accumulate(hessians))
    for edge, left_grad, left_hess in cumulative:
        left = left_grad / (left_hess + _L2_REGULARIZATION)
        right = (total_grad - left_grad) / (total_hess - left_hess + _L2_REGULARIZATION)
        gain = (
            left * left_grad
            + right * (total_grad - left_grad)
            - total_grad**2 / (total_hess + _L2_REGULARIZATION)
        )
        # Round so that Spark's summation order cannot break ties between equally good splits.
        yield round(gain, 6), feature, edge, left, right
