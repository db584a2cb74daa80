"""Per-series lag and moving average features, and feature selection for the models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quadra.functions.names import quoted
from quadra.operators.listings import coerce_numeric
from quadra.operators.ordering import with_lookback
from quadra.schema import MEASURES, ROOM_MEASURES, TARGET_COL, existing_columns

LAGGED_MEASURES = (*MEASURES, "area_m2")


@dataclass(frozen=True)
class LagSpec:
    """Specification of the columns derived from each measure ``c``: by default ``c_L1``, ``c_L2`` and ``c_MA3``.

    Lags are row-based, so they skip missing months. With ``include_current`` the moving average includes
    the current row, which leaks the target: the price equals ``3 * MA3 - L1 - L2``. Errors measured on such
    features are not forecast errors; use ``PAST_ONLY_LAG_SPEC`` to measure those.
    """

    lags: tuple[int, ...] = (1, 2)
    window: int = 3
    include_current: bool = True

    @property
    def averaged(self) -> range:
        """The row offsets included in the moving average, oldest first."""
        min_offset = 0 if self.include_current else 1
        return range(min_offset + self.window - 1, min_offset - 1, -1)

    @property
    def reach(self) -> int:
        """The maximum lookback of the derived columns, in rows."""
        return max(*self.lags, *self.averaged, 0)

    def names(self, measures: Iterable[str]) -> list[str]:
        """Return the derived column names, grouped by measure."""
        suffixes = [f"L{lag}" for lag in self.lags] + (
            [f"MA{self.window}"] if self.window else []
        )
        return [f"{measure}_{suffix}" for measure in measures for suffix in suffixes]

    def earlier_rows(
        self, window: WindowSpec, measures: Sequence[str]
    ) -> dict[str, Column]:
        """Build the temporary lag columns for ``derive``. They share a window, so need one shuffle and one sort."""
        measures_struct = F.struct(*map(quoted, measures))
        return {
            earlier_row(offset): F.lag(measures_struct, offset).over(window)
            for offset in range(1, self.reach + 1)
        }

    def derive(self, df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Replace the temporary ``earlier_rows`` columns with the lags and moving average of each measure."""
        feature_exprs = []
        for name in map(quoted, measures):
            history = [
                name,
                *[
                    f"{earlier_row(offset)}.{name}"
                    for offset in range(1, self.reach + 1)
                ],
            ]
            feature_exprs += [history[lag] for lag in self.lags]
            if self.window:
                feature_exprs.append(
                    _non_null_mean_sql([history[offset] for offset in self.averaged])
                )
        features_df = df.withColumns(
            dict(zip(self.names(measures), map(F.expr, feature_exprs)))
        )
        return features_df.drop(*map(earlier_row, range(1, self.reach + 1)))


DEFAULT_LAG_SPEC = LagSpec()
PAST_ONLY_LAG_SPEC = LagSpec(include_current=False)

# Feature columns produced by the panel job, in model input order.
PANEL_FEATURES = (*ROOM_MEASURES, *DEFAULT_LAG_SPEC.names(MEASURES))


def with_temporal_features(
    panel_df: DataFrame,
    spec: LagSpec = DEFAULT_LAG_SPEC,
    measures: Sequence[str] | None = None,
    series_keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("date",),
) -> DataFrame:
    """Append the lags and the moving average of each measure. NaN and infinities become null first.

    ``measures`` defaults to the ``LAGGED_MEASURES`` present in the panel. If a series can have duplicate
    dates, end ``order`` with a tie-breaker column.
    """
    if measures is None:
        measures = existing_columns(LAGGED_MEASURES, panel_df.columns)
    typed_df = coerce_numeric(panel_df, measures)
    lagged_df = with_lookback(
        typed_df,
        series_keys,
        order,
        spec.reach,
        lambda window: spec.earlier_rows(window, measures),
    )
    return spec.derive(lagged_df, measures)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, including non-feature columns."""
    return df.dropna(subset=[quoted(name) for name in df.columns])


def get_numeric_features(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, except the keys, the target and ``exclude``."""
    excluded = {"id", "date", TARGET_COL, *exclude}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def build_training_matrix(
    panel_df: DataFrame,
    line: str | None = None,
    past_only: bool = False,
    exclude: Iterable[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return a normalized panel's complete rows (keys, target and features as doubles) and the feature names.

    ``line`` is the tie-breaker column for rows with the same series and date. With ``past_only``, only
    the derived columns are used as features, so nothing leaks from the row being predicted.
    """
    line_cols = [line] if line else []
    features_df = with_temporal_features(
        panel_df,
        PAST_ONLY_LAG_SPEC if past_only else DEFAULT_LAG_SPEC,
        order=["date", *line_cols],
    )
    features = get_numeric_features(
        features_df, [*line_cols, *exclude, *(panel_df.columns if past_only else [])]
    )
    cast_exprs = [
        f"double({name}) AS {name}" for name in map(quoted, [TARGET_COL, *features])
    ]
    return (
        drop_incomplete_rows(features_df).selectExpr(
            *map(quoted, line_cols), "id", "date", *cast_exprs
        ),
        features,
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, each feature's ``position`` in ``features`` and its ``value``.

    Positions are much cheaper to group by than names. ``feature_name_from_position`` maps them back to names.
    """
    return df.select(
        *keep, F.posexplode(F.array(*map(quoted, features))).alias("position", "value")
    )


def feature_name_from_position(features: Sequence[str]) -> Column:
    """Return the feature name for a ``position`` produced by ``unpivot_features``."""
    return F.get(F.lit(list(features)), "position").alias("feature")


def earlier_row(back: int) -> str:
    """Return the name of the temporary struct column holding the measures lagged by ``back`` rows."""
    return f"_back_{back}"


def _non_null_mean_sql(exprs: Sequence[str]) -> str:
    total = " + ".join(f"coalesce({expr}, 0)" for expr in exprs)
    count = " + ".join(f"int({expr} IS NOT NULL)" for expr in exprs)
    return f"try_divide({total}, {count})"
