"""Time-based train/test split of feature rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.operators.timeline import DEFAULT_TRAIN_FRACTION, Timeline, TimeSplit
from quadra.schema import TARGET_COL, InputError
from quadra.sources.tables import materialize_table

# SQL predicate for rows whose price is a valid training target.
IS_VALID_TARGET = f"{TARGET_COL} > -1"


@dataclass(frozen=True, eq=False)
class TemporalSplit(TimeSplit):
    """A split of complete feature rows at a single time quantile shared by all series.

    Rows after the cutoff are ``test`` rows. The rest are ``train`` rows, or ``rejected`` if their
    price is -1 or less, where ln(1 + price) is undefined. At daily granularity, all cutoffs and split sizes
    derive from one count aggregation, so trying another fraction does not rescan the data.
    """

    features: list[str]

    @property
    def side(self) -> Column:
        return (
            F.when(self.is_future, "test")
            .when(F.expr(IS_VALID_TARGET), "train")
            .otherwise("rejected")
        )

    @property
    def train(self) -> DataFrame:
        return self.past.filter(IS_VALID_TARGET)

    @property
    def test(self) -> DataFrame:
        return self.future

    @property
    def rejected(self) -> DataFrame:
        return self.past.filter(~F.expr(IS_VALID_TARGET))

    @property
    def n_train(self) -> int:
        return sum(bucket.n_marked for bucket in self.cells(future=False))

    @property
    def n_test(self) -> int:
        return sum(bucket.n_rows for bucket in self.cells(future=True))

    @property
    def n_rejected(self) -> int:
        return sum(
            bucket.n_rows - bucket.n_marked for bucket in self.cells(future=False)
        )

    def at(self, fraction: float) -> "TemporalSplit":
        """Return a split of the same rows at a different quantile."""
        return replace(self, fraction=fraction)

    def inner(self, fraction: float = DEFAULT_TRAIN_FRACTION) -> "TemporalSplit":
        """Return a train/validation split of the training rows, for tuning hyperparameters without the test set."""
        return split_materialized_rows(
            self.train, self.features, fraction, self.timeline.time
        )

    def require_train_rows(self) -> None:
        """Raise ``InputError`` if the training set is empty."""
        if not self.n_train:
            raise InputError(
                "No rows to train on: a row needs two earlier rows in its series, "
                "no missing value and a price above -1"
            )

    def require_both_sides(self) -> None:
        """Raise ``InputError`` if the training set or the test set is empty."""
        self.require_train_rows()
        if not self.n_test:
            raise InputError(
                f"No rows to test on: none is dated after the {self.fraction} quantile of dates"
            )


def log_target() -> Column:
    """Return the log1p-transformed price that the models are trained on."""
    return F.log1p(TARGET_COL)


def temporal_split(
    df: DataFrame,
    features: list[str],
    fraction: float = DEFAULT_TRAIN_FRACTION,
    time_col: str = "date",
) -> TemporalSplit:
    """Materialize complete feature rows, since they will be read many times, and split them by ``time_col``."""
    return split_materialized_rows(
        materialize_table(df, "features"), features, fraction, time_col
    )


def split_materialized_rows(
    df: DataFrame,
    features: list[str],
    fraction: float = DEFAULT_TRAIN_FRACTION,
    time_col: str = "date",
) -> TemporalSplit:
    """Split complete feature rows that are already materialized or otherwise cheap to rescan."""
    return TemporalSplit(Timeline(df, time_col, IS_VALID_TARGET), fraction, features)
