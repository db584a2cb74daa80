"""Assertions on Spark codegen method size. The JVM does not JIT-compile methods larger than 8,000 bytes."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import settings

HUGE_METHOD_LIMIT = 8000


@contextmanager
def only_compilable_code(spark: SparkSession) -> Iterator[None]:
    """Assert that no DataFrame collected in the block generates a method too large to JIT-compile."""
    df_class = type(spark.range(0))
    plans = io.StringIO()
    original_collect = df_class.collect

    def explain_and_collect(df: DataFrame) -> list[Row]:
        with redirect_stdout(plans):
            df.explain("codegen")
        return original_collect(df)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), patch.object(
        df_class, "collect", explain_and_collect
    ):
        yield
    max_method_size = max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", plans.getvalue()))
    )
    assert max_method_size <= HUGE_METHOD_LIMIT, f"{max_method_size} bytes"
