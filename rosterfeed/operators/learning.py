"""Logistic regression on low-cardinality features, trained on aggregated counts.

Label counts per feature combination are sufficient statistics for the model, so the rows are
aggregated once and training iterates over the counts. Using integer counts in a fixed order also
makes the result independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice
from math import inf

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.sources.scratch import materialize


def fit_probability_model(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 0.02,
    never_against: Sequence[str] = (),
) -> Column:
    """Fit a model of the boolean `label_col` and return its predicted probability as a Column.

    String features are one-hot encoded and numeric features are used as is. Every feature must be
    non-null and have a small, fixed set of values, which bounds the size of the aggregated data.
    Numeric features in `never_against` are constrained to non-negative coefficients.
    """
    counts_df = materialize(
        training_df.groupBy(*feature_cols, F.col(label_col).cast("int")).count()
    )
    categorical_cols = [name for name, dtype in counts_df.dtypes if dtype == "string"]
    positive_count, row_count, *categories = counts_df.agg(
        F.coalesce(F.sum(F.col("count") * F.col(label_col)), F.lit(0)),
        F.coalesce(F.sum("count"), F.lit(0)),
        *(F.array_sort(F.collect_set(name)) for name in categorical_cols),
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))

    numeric_features = [
        F.col(name).cast("double")
        for name in feature_cols
        if name not in categorical_cols
    ]
    categories_by_col = dict(zip(categorical_cols, categories))
    feature_array = F.concat(
        F.array(*numeric_features),
        *(_one_hot(*feature) for feature in categories_by_col.items()),
    )
    sorted_df = counts_df.coalesce(1).sortWithinPartitions(*feature_cols, label_col)
    estimator = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=reg_param
    )
    if never_against:
        lower_bounds = [
            0 if name in never_against else -inf
            for name in feature_cols
            if name not in categories_by_col
        ]
        lower_bounds += [-inf] * sum(map(len, categories))
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(lower_bounds), lower_bounds)
        )
    model = estimator.fit(
        sorted_df.withColumn("features", array_to_vector(feature_array))
    )

    coefficients = iter(model.coefficients.toArray().tolist())
    terms = [column * next(coefficients) for column in numeric_features]
    for name, values in categories_by_col.items():
        # Categories unseen in training get position 0, which maps to a zero coefficient.
        category_coefficients = F.lit([0.0, *islice(coefficients, len(values))])
        terms.append(
            category_coefficients[
                F.array_position(F.lit(values), F.col(name)).cast("int")
            ]
        )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _one_hot(col_name: str, categories: list[str]) -> Column:
    return F.transform(
        F.lit(categories), lambda category: (category == F.col(col_name)).cast("double")
    )


def area_under_roc(
    scored_df: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC, counting ties as half, or None unless both classes are present.

    Collects one row per distinct score to the driver. Intended for scores from
    `fit_probability_model`, which take one value per feature combination.
    """
    is_positive = F.col(label_col)
    score_counts = (
        scored_df.groupBy(score_col)
        .agg(F.count_if(is_positive), F.count_if(~is_positive))
        .collect()
    )
    u_statistic = positives = negatives = 0
    for _, positive_count, negative_count in sorted(score_counts):
        u_statistic += positive_count * (negatives + negative_count / 2)
        positives = positives + positive_count
        negatives = negatives + negative_count
    return u_statistic / (positives * negatives) if positives and negatives else None
