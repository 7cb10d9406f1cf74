"""Apply fitted linear models as native column expressions, so scoring stays within codegen."""

from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import Column
from pyspark.sql import functions as F

# Round for reproducibility: digits beyond this precision depend on task completion order.
_DECIMALS = 6


def linear_score(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel, features_col: str
) -> Column:
    """Return the model's intercept plus the weighted sum of the array column `features_col`."""
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (
        F.col(features_col)[index] * weight for index, weight in enumerate(weights)
    )
    return F.round(sum(terms, F.lit(round(model.intercept, _DECIMALS))), _DECIMALS)
