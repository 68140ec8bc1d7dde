"""L2-regularized linear models, fitted with MLlib and returned as plain column expressions.

Features must not be null. Two low-weight synthetic examples, labelled 0 and 1, act as a prior that
keeps the coefficients finite early in the season, when there is little data.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from touchline.runtime import cached, materialize

_ESTIMATOR_PARAMS = {"weightCol": "weight", "regParam": 1e-3}
# Task completion order only affects digits beyond this precision, so rounding makes the model reproducible.
_COEFFICIENT_DECIMALS = 8


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a least-squares regression and return a column that predicts ``label``."""
    return _fit_linear_predictor(
        GeneralizedLinearRegression(family="gaussian", **_ESTIMATOR_PARAMS),
        examples,
        features,
        label,
    )


def fit_poisson_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a Poisson regression and return a column with the log of the expected ``label``."""
    estimator = GeneralizedLinearRegression(
        family="poisson", tol=1e-4, **_ESTIMATOR_PARAMS
    )
    return _fit_linear_predictor(estimator, examples, features, label)


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return a column with the probability that ``label`` is true.

    Identical examples are first aggregated into weighted rows. With low-cardinality features, training
    then iterates over a few hundred rows regardless of the input size.
    """
    example_counts = examples.groupBy(*features, label).count()
    log_odds = _fit_linear_predictor(
        LogisticRegression(**_ESTIMATOR_PARAMS),
        example_counts,
        features,
        label,
        weight="count",
    )
    return 1 / (1 + exp(-log_odds))


def _fit_linear_predictor(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
) -> Column:
    feature_cols = [col(name).cast("double") for name in features]
    observed = examples.select(
        *feature_cols, col(label).cast("double"), weight or lit(1)
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0)] * len(features), "id", lit(0.01)
    )
    with_prior = observed.toDF(*features, "label", "weight").union(prior)
    # Each training iteration is a Spark job, so rebalance into as few partitions as needed and sort for a fixed order.
    rebalanced = materialize(
        with_prior.hint("rebalance").sortWithinPartitions(*with_prior.columns)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    with cached(assembler.transform(rebalanced).drop(*features)) as training_data:
        model = estimator.fit(training_data)
    terms = [
        column * round(float(coef), _COEFFICIENT_DECIMALS)
        for column, coef in zip(feature_cols, model.coefficients)
    ]
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
