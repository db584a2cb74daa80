"""Median imputation and robust scaling, fitted on the training rows.

MLlib's ``Imputer`` and ``RobustScaler`` are not used, because they do not interpolate between values
and the scaler zeroes out any feature whose interquartile range (IQR) is zero.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quadra.functions.names import column, quoted
from quadra.functions.numbers import sql_double
from quadra.operators.features import unpivot_features
from quadra.operators.quantiles import exact_quantiles
from quadra.operators.split import TemporalSplit
from quadra.sources.tables import create_small_dataframe, write_table

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
SCALER_SCHEMA = "position int, feature string, median double, range double"


@dataclass(frozen=True)
class Scaler:
    """Robust scaler holding each feature's training median and IQR. A zero IQR is replaced with 1."""

    features: tuple[str, ...]
    medians: tuple[float, ...]
    ranges: tuple[float, ...]

    @classmethod
    def from_quartiles(cls, features: Sequence[str], rows: Iterable[Row]) -> "Scaler":
        """Build a scaler from one row per feature, holding its ``position`` in ``features`` and its ``QUARTILES``."""
        rows = sorted(rows, key=lambda row: row.position)
        return cls(
            tuple(features),
            *zip(*[(row.median, (row.q75 - row.q25) or 1.0) for row in rows]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        _, *columns = zip(
            *sorted(spark.read.schema(SCALER_SCHEMA).parquet(path).collect())
        )
        return cls(*columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a table with one row per feature."""
        rows = zip(range(len(self.features)), self.features, self.medians, self.ranges)
        write_table(
            create_small_dataframe(spark, rows, SCALER_SCHEMA).coalesce(1), path
        )

    def filled_sql(self) -> list[str]:
        """Return one SQL expression per feature that replaces null, NaN and infinity with the median."""
        return [
            f"if({_is_finite_sql(name)}, {quoted(name)}, {sql_double(median)})"
            for name, median in zip(self.features, self.medians)
        ]

    def scaled_sql(self) -> list[str]:
        """Return one SQL expression per feature that imputes it, subtracts the median and divides by the IQR."""
        return [
            f"({imputed_sql} - {sql_double(median)}) / {sql_double(iqr)}"
            for imputed_sql, median, iqr in zip(
                self.filled_sql(), self.medians, self.ranges
            )
        ]

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing feature values with the training medians."""
        return df.withColumns(dict(zip(self.features, map(F.expr, self.filled_sql()))))

    def scale(self, df: DataFrame) -> DataFrame:
        """Impute, centre and scale each feature column."""
        return df.withColumns(dict(zip(self.features, map(F.expr, self.scaled_sql()))))


def count_missing_features(features: Iterable[str]) -> Column:
    """Count the features in each row that need imputation (null, NaN or infinite)."""
    return F.expr(" + ".join(f"if({_is_finite_sql(name)}, 0, 1)" for name in features))


def fit_scaler(split: TemporalSplit, exact: bool = True) -> Scaler:
    """Fit a scaler on the training rows, using exact quartiles (at most two scans) or approximate ones (one scan)."""
    split.require_train_rows()
    if exact:
        values_df = unpivot_features(split.train, split.features)
        quartiles_df = exact_quantiles(
            values_df, ["position"], "value", QUARTILES, largest_group=split.n_train
        )
    else:
        position = F.array_position(F.lit(split.features), F.col("feature"))
        quartiles_df = approximate_quartiles(split.train, split.features).withColumn(
            "position", position
        )
    return Scaler.from_quartiles(split.features, quartiles_df.collect())


def approximate_quartiles(
    train_df: DataFrame, features: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Estimate each feature's quartiles and scaling ``divisor``, with a relative rank error of at most ``1 / accuracy``."""
    sketches = [
        F.struct(
            F.lit(name).alias("feature"),
            F.percentile_approx(column(name), list(QUARTILES.values()), accuracy).alias(
                "found"
            ),
        )
        for name in features
    ]
    quartiles_df = (
        train_df.agg(
            F.count("*").alias("n_train"), F.array(*sketches).alias("sketches")
        )
        .select("n_train", F.inline("sketches"))
        .select(
            "feature",
            "n_train",
            *[F.col("found")[i].alias(name) for i, name in enumerate(QUARTILES)],
        )
    )
    iqr = F.col("q75") - F.col("q25")
    return quartiles_df.withColumn("divisor", F.when(iqr == 0, 1.0).otherwise(iqr))


def _is_finite_sql(name: str) -> str:
    return f"abs({quoted(name)}) < double('inf')"
