"""Default classifier configurations for the training jobs."""

from dataclasses import replace

from forkcast.models.boosting import Boosting
from forkcast.models.growing import SplitRules
from forkcast.models.linear import Logistic
from forkcast.models.stacking import Stacking
from forkcast.models.trees import DecisionTree, RandomForest

LOGISTIC = Logistic()
DECISION_TREE = DecisionTree()
RANDOM_FOREST = RandomForest()
DEEP_BOOSTING = Boosting()
GRADIENT_BOOSTING = Boosting(
    rules=SplitRules(
        max_depth=8,
        min_split_rows=50,
        min_leaf_rows=25,
        features_per_split=4,
        penalty=1.0,
    ),
    feature_share=1.0,
    patience=10,
)

CANDIDATES = {
    "logistic": LOGISTIC,
    "decision_tree": DECISION_TREE,
    "random_forest": RANDOM_FOREST,
    "gradient_boosting": GRADIENT_BOOSTING,
    "deep_boosting": DEEP_BOOSTING,
}

STACKING = Stacking(
    bases=(
        replace(LOGISTIC, balanced=False),
        replace(DECISION_TREE, impurity="gini", max_depth=10),
        replace(
            RANDOM_FOREST, trees=500, rules=replace(RANDOM_FOREST.rules, max_depth=15)
        ),
        replace(GRADIENT_BOOSTING, patience=None),
    )
)
