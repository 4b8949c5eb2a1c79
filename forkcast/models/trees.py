"""Decision trees and random forests."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from forkcast.models.branches import BranchRules
from forkcast.models.ensembles import Ensemble, grow_trees_distributed
from forkcast.models.examples import MAX_FIT_ROWS, Examples
from forkcast.models.growing import SplitRules, Tree
from forkcast.models.large_trees import build_binned_blocks, grow_large_tree
from forkcast.models.scoring import Model
from forkcast.scratch import scratch_path


@dataclass(frozen=True)
class DecisionTree:
    """A single tree over all features. A row's probability is the fraction of label 1 in its leaf."""

    impurity: str = "entropy"
    max_depth: int = 20
    min_split_rows: int = 50
    min_leaf_rows: int = 20
    max_bins: int = 64

    def fit(self, examples: Examples) -> Model:
        if examples.is_large:
            return Model(examples.features, self._fit_by_branches(examples))
        tree = DecisionTreeClassifier(
            impurity=self.impurity,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=0,
        ).fit(
            examples.for_mllib().withMetadata(
                "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
            )
        )
        if self.min_split_rows > 2 * self.min_leaf_rows:
            tree = _prune_small_splits(
                examples.rows.sparkSession, tree, self.min_split_rows
            )
        return Model(examples.features, tree)

    def _fit_by_branches(self, examples: Examples) -> Ensemble:
        impurity = self.impurity.lower()
        if (
            impurity not in ("entropy", "gini")
            or not 0 <= self.max_depth <= 30
            or self.min_leaf_rows < 1
        ):
            raise ValueError(
                "A tree splits by entropy or gini, is at most 30 deep and has a row in each leaf."
            )
        edges, blocks_df = build_binned_blocks(examples, self.max_bins)
        num_bins = tuple(len(feature_edges) + 1 for feature_edges in edges)
        rules = BranchRules(
            impurity, self.max_depth, self.min_split_rows, self.min_leaf_rows, num_bins
        )
        return Ensemble(edges, (grow_large_tree(blocks_df, rules),))


def _prune_small_splits(
    spark: SparkSession, tree: DecisionTreeClassificationModel, min_split_rows: int
) -> DecisionTreeClassificationModel:
    """Convert nodes with fewer than ``min_split_rows`` rows to leaves by editing the saved tree's node table.

    MLlib has no such setting. A split never affects its ancestors, so pruning afterwards is equivalent to
    enforcing the limit during training.
    """
    unpruned_path = scratch_path(spark, "grown-tree")
    pruned_path = scratch_path(spark, "pruned-tree")
    tree.save(unpruned_path)
    is_too_small = F.col("rawCount") < min_split_rows
    child_cols = {
        col: F.when(is_too_small, -1).otherwise(F.col(col))
        for col in ("leftChild", "rightChild")
    }
    spark.read.parquet(f"{unpruned_path}/data").withColumns(child_cols).write.parquet(
        f"{pruned_path}/data"
    )
    spark.read.text(f"{unpruned_path}/metadata").write.text(f"{pruned_path}/metadata")
    return DecisionTreeClassificationModel.load(pruned_path)


@dataclass(frozen=True)
class RandomForest:
    """Averages the probabilities of trees grown on bootstrap samples with balanced class weights.

    On a 0/1 label, regression trees split exactly as Gini trees do, and their leaves hold the fraction of label 1.
    The trees are distributed across Spark tasks, which share a sample of at most ``max_rows`` examples. All
    randomness is derived from the seed and the tree index.
    """

    trees: int = 300
    rules: SplitRules = SplitRules(
        max_depth=20, min_split_rows=10, min_leaf_rows=4, features_per_split=4
    )
    max_bins: int = 64
    max_rows: int = MAX_FIT_ROWS
    seed: int = 42

    def fit(self, examples: Examples) -> Model:
        edges, bins, labels = examples.binned_sample(self.max_rows, self.max_bins)
        trees = grow_trees_distributed(
            examples.rows.sparkSession, bins, labels, self.grow, self.trees
        )
        return Model(examples.features, Ensemble(edges, trees))

    def grow(self, bins: np.ndarray, labels: np.ndarray, tree_index: int) -> list[Tree]:
        """Grow the tree at ``tree_index``, with its values already divided by the number of trees."""
        rng = np.random.default_rng([self.seed, tree_index])
        bootstrap_counts = np.bincount(
            rng.integers(len(labels), size=len(labels)), minlength=len(labels)
        )
        weight = bootstrap_counts * len(labels) / (2 * np.bincount(labels)[labels])
        tree = self.rules.grow(bins, weight * labels, weight, np.arange(len(bins)), rng)
        return [tree._replace(value=tree.value / np.float32(self.trees))]


def split_importances(model: Model) -> dict[str, float]:
    """Return each feature's fraction of a tree model's total split gain."""
    fitted = model.fitted
    importances = (
        fitted.importances()
        if isinstance(fitted, Ensemble)
        else fitted.featureImportances.toArray()
    )
    return dict(zip(model.features, importances.tolist()))
