"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

from collections.abc import Iterable


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or yields null if it is invalid."""
    decimal_pattern = r"^[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*$"
    return finite_or_null(
        f"TRY_CAST(regexp_extract({expr}, '{decimal_pattern}', 1) AS DOUBLE)"
    )


def label(expr: str) -> str:
    """Return SQL that lowercases a string and trims surrounding whitespace."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"lower(regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'))"


def ape(predicted: str, actual: str = "y_true", floor: str = "1e-8") -> str:
    """Return SQL for the per-row absolute percentage error."""
    return f"100 * abs({actual} - {predicted}) / greatest(abs({actual}), {floor})"


def mape(predicted: str, actual: str = "y_true") -> str:
    """Return SQL for the mean absolute percentage error."""
    return f"avg({ape(predicted, actual, 'pow(2, -52)')})"


def error_aggregates(predicted: str, actual: str = "y_true") -> str:
    """Return SQL for the MAPE, MAE and RMSE aggregates."""
    error = f"({actual} - {predicted})"
    return f"{mape(predicted, actual)} AS MAPE_pct, avg(abs{error}) AS MAE, sqrt(avg({error} ** 2)) AS RMSE"


def metric_aggregates(predicted: str, actual: str = "y_true") -> str:
    """Return SQL for the metrics in ``error_aggregates`` plus R2."""
    return f"""{error_aggregates(predicted, actual)},
        CASE WHEN count(*) < 2 THEN NULL
             WHEN min({actual}) = max({actual}) THEN bool_and({actual} = {predicted})::DOUBLE
             ELSE 1 - avg(({actual} - {predicted}) ** 2) / var_pop({actual}) END AS R2"""
