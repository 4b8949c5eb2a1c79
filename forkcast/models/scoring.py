"""Trained models and DataFrame scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.models.ensembles import Ensemble

FEATURES_COL = "features"


@dataclass(frozen=True)
class LogOdds:
    """A linear model of the log-odds of label 1."""

    coefficients: list[float]
    intercept: float

    @classmethod
    def of(cls, fitted: LogisticRegressionModel) -> LogOdds:
        return cls(fitted.coefficients.toArray().tolist(), fitted.intercept)


@dataclass(frozen=True)
class Model:
    """A linear model, tree ensemble or MLlib classifier, with its feature names.

    In a stacked model, ``fitted`` is the meta-model and takes the probabilities from ``bases`` as its features.
    """

    features: tuple[str, ...]
    fitted: LogOdds | Ensemble | Transformer
    bases: tuple[Model, ...] = ()

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1 as ``output_col``. ``df`` must already have the feature vector."""
        if self.bases:
            df = base_probabilities(self.bases, df)
        fitted = self.fitted
        feature_vector = F.col(FEATURES_COL)
        if isinstance(fitted, Ensemble):
            return df.withColumn(output_col, fitted.probability(feature_vector))
        if isinstance(fitted, LogOdds):
            terms = (
                feature_vector[i] * coefficient
                for i, coefficient in enumerate(fitted.coefficients)
            )
            return df.withColumn(
                output_col, sigmoid(sum(terms, F.lit(fitted.intercept)))
            )
        scored_df = fitted.transform(
            df.withColumn("_input", array_to_vector(feature_vector)),
            {fitted.featuresCol: "_input"},
        )
        return scored_df.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
        )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def assemble_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add the feature vector as an array of doubles. A null or NaN input raises an error when evaluated."""

    def cast_and_validate(col: str) -> Column:
        value = F.nanvl(F.col(col).cast("double"), F.lit(None))
        return F.coalesce(
            value, F.raise_error(F.lit(f"The model input {col} is null or NaN."))
        )

    return df.withColumn(FEATURES_COL, F.array(*map(cast_and_validate, cols)))


def base_probabilities(base_models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Replace the feature vector with a vector of the base models' probabilities."""
    probability_cols = [f"_base_{i}" for i in range(len(base_models))]
    for col, base_model in zip(probability_cols, base_models):
        df = base_model.with_probability(df, col)
    return assemble_features(df.drop(FEATURES_COL), probability_cols).drop(
        *probability_cols
    )


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of label 1) and ``prediction`` (1 if the probability exceeds 0.5, else 0).

    Features are selected by name in training order, regardless of the column order in ``df``.
    """
    scored_df = model.with_probability(
        assemble_features(df, model.features), "probability"
    )
    return scored_df.select(
        *df.columns,
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )
