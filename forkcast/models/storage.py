"""Model persistence: a JSON metadata file, plus Parquet or MLlib files for tree models."""

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
)

from forkcast.models.ensembles import (
    TREE_TABLE_SCHEMA,
    Ensemble,
    trees_from_table,
    trees_to_table,
)
from forkcast.models.scoring import LogOdds, Model
from forkcast.sources.locations import Location

_MLLIB_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (DecisionTreeClassificationModel, GBTClassificationModel)
}


def save_model(model: Model, folder: Location) -> None:
    """Save the model to a new folder. Metadata is written last, so a partially saved model cannot be loaded."""
    fitted = model.fitted
    path = (folder / "fitted").path
    metadata = {
        "features": model.features,
        "kind": type(fitted).__name__,
        "bases": len(model.bases),
    }
    if isinstance(fitted, Ensemble):
        folder.spark.createDataFrame(
            trees_to_table(enumerate(fitted.trees))
        ).write.parquet(path)
        metadata |= {
            "edges": [feature_edges.tolist() for feature_edges in fitted.edges],
            "base_log_odds": fitted.base_log_odds,
        }
    elif isinstance(fitted, LogOdds):
        metadata |= vars(fitted)
    else:
        fitted.save(path)
    for i, base_model in enumerate(model.bases):
        save_model(base_model, folder / f"base-{i}")
    (folder / "model.json").write_json(metadata)


def load_model(folder: Location) -> Model:
    metadata = (folder / "model.json").read_json()
    path = (folder / "fitted").path
    if metadata["kind"] == Ensemble.__name__:
        trees = trees_from_table(
            folder.spark.read.schema(TREE_TABLE_SCHEMA).parquet(path).toArrow()
        )
        fitted = Ensemble(
            list(map(np.array, metadata["edges"])), trees, metadata["base_log_odds"]
        )
    elif metadata["kind"] == LogOdds.__name__:
        fitted = LogOdds(metadata["coefficients"], metadata["intercept"])
    elif metadata["kind"] == LogisticRegressionModel.__name__:
        fitted = LogOdds.of(LogisticRegressionModel.load(path))
    else:
        fitted = _MLLIB_MODEL_CLASSES[metadata["kind"]].load(path)
    base_models = tuple(
        load_model(folder / f"base-{i}") for i in range(metadata["bases"])
    )
    return Model(tuple(metadata["features"]), fitted, base_models)
