"""Forecast job: predict future monthly prices from a panel."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.models.forecast import DEFAULT_HORIZON, recursive_forecast
from quadra.operators.series import filter_valid_prices
from quadra.runtime import materialize
from quadra.schema import TARGET_COL
from quadra.sources.inputs import read_normalized_panel
from quadra.sources.tables import quarantine_path, require_safe_overwrite, write_table

logger = logging.getLogger(__name__)


def run_forecast_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    months: int = DEFAULT_HORIZON,
    *,
    line: str | None = None,
    date_format: str | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Forecast each series ``months`` months past its last price, write the result and return the written table.

    Multiple prices for the same series and date are averaged. Rows with a malformed date are
    quarantined in ``<output>.quarantine``.
    """
    require_safe_overwrite(spark, output)
    panel_df, _ = read_normalized_panel(
        spark, input_path, quarantine_path(output), line, date_format, input_format
    )
    prices_df = (
        filter_valid_prices(panel_df)
        .dropna()
        .groupBy("id", "date")
        .agg(F.avg(TARGET_COL).alias(TARGET_COL))
    )
    output_df = write_table(recursive_forecast(materialize(prices_df), months), output)
    logger.info("Forecasts for %d months written to %s", months, output)
    return output_df
