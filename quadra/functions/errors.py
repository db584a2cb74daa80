"""Row-level and aggregate prediction error metrics. Actual and predicted values must not be null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds on the denominator of a percentage error. Because they differ, MAPE is not the mean
# of the reported row-level errors when actual values are near zero.
ROW_ERROR_EPSILON = 1e-8
MAPE_EPSILON = 2.0**-52

METRICS = ("MAPE_pct", "MAE", "RMSE", "R2")


def percent_error(
    actual: Column, predicted: Column, floor: float = ROW_ERROR_EPSILON
) -> Column:
    """Row-level absolute error, as a percentage of the actual value."""
    return 100.0 * F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(floor))


def mape(actual: Column, predicted: Column) -> Column:
    """Mean absolute percentage error, in percent."""
    return F.avg(percent_error(actual, predicted, MAPE_EPSILON))


def mae(actual: Column, predicted: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    """Mean squared error."""
    error = actual - predicted
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(mse(actual, predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Coefficient of determination. Unlike ``regr_r2``, it can be negative for a poor fit.

    Null for fewer than two rows. For constant actual values, 1 if all predictions are exact and 0 otherwise.
    """
    return (
        F.when(F.count(actual) < 2, None)
        .when(
            F.min(actual) == F.max(actual),
            F.bool_and(actual == predicted).cast("double"),
        )
        .otherwise(1 - F.try_divide(mse(actual, predicted), F.var_pop(actual)))
    )


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the four aggregate report metrics, aliased to the names in ``METRICS``."""
    return [
        metric(actual, predicted).alias(name)
        for name, metric in zip(METRICS, (mape, mae, rmse, r2))
    ]
