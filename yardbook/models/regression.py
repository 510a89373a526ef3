"""Logistic and linear regression, packaged with their feature transforms as standard MLlib pipeline models.

Saved models do not depend on this library: `PipelineModel.load(path).transform(df)` adds a
`prediction` column. Features are SQL expressions that must never be null or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from yardbook.scratch import materialize
from yardbook.session import create_literal_df


def fit_probability(
    df: DataFrame, features: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on a 0/1 label.

    Rows with identical features are first aggregated into weighted examples, so each solver
    iteration scans only the distinct feature vectors.
    """
    feature_cols = _names(features)
    aggregated = (
        _build_feature_transformer(features)
        .transform(df)
        .groupBy(*feature_cols)
        .agg(avg(label_col), count("*"))
    )
    return _fit(
        materialize(aggregated.toDF(*feature_cols, "label", "weight")),
        features,
        "binomial",
        neutral_label=0.5,
    )


def fit_mean(df: DataFrame, features: Sequence[str], label_col: str) -> PipelineModel:
    """Fit a least-squares linear regression in a single pass."""
    examples = (
        _build_feature_transformer(features)
        .transform(df)
        .select(*_names(features), col(label_col).alias("label"))
    )
    return _fit(
        examples.withColumn("weight", lit(1.0)), features, "gaussian", neutral_label=0.0
    )


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction to `df` as `output_col`."""
    return model.transform(df).select(*df.columns, col("prediction").alias(output_col))


def _fit(
    examples: DataFrame, features: Sequence[str], family: str, neutral_label: float
) -> PipelineModel:
    feature_cols = _names(features)
    # Add one neutral pseudo-observation per coefficient as a weak prior. This keeps the fit well
    # defined even if the input is empty, a feature is constant or all labels are identical.
    prior_vectors = [
        [float(name == active_col) for name in feature_cols]
        for active_col in (None, *feature_cols)
    ]
    schema = ", ".join(f"{name} double" for name in (*feature_cols, "label", "weight"))
    prior = create_literal_df(
        examples.sparkSession,
        [(*vector, neutral_label, 1.0) for vector in prior_vectors],
        schema,
    )

    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-9, tol=1e-3
    )
    return PipelineModel(
        [
            _build_feature_transformer(features),
            assembler,
            estimator.fit(assembler.transform(examples.unionByName(prior))),
        ]
    )


def _names(features: Sequence[str]) -> list[str]:
    return [f"feature_{i}" for i in range(len(features))]


def _build_feature_transformer(features: Sequence[str]) -> SQLTransformer:
    columns = ", ".join(
        f"CAST({sql} AS DOUBLE) AS {name}"
        for sql, name in zip(features, _names(features))
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
