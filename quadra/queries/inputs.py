"""Input loaders shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from quadra.operators.split import TemporalSplit
from quadra.operators.timeline import DEFAULT_TRAIN_FRACTION
from quadra.plans.training_job import TrainingOptions, split_panel
from quadra.schema import MEASURES
from quadra.sources.tables import load_table


def price_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stored monthly price panel."""
    return load_table(spark, sf_dir, "price_panel").select("id", "date", *MEASURES)


def load_price_split(
    spark: SparkSession, sf_dir: str, frac_train: float = DEFAULT_TRAIN_FRACTION
) -> TemporalSplit:
    """Return a temporal train/test split of the stored panel's complete feature rows."""
    return split_panel(price_panel(spark, sf_dir), TrainingOptions(frac_train))
