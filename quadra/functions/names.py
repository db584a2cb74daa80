"""Quoting for column names that contain dots, spaces or brackets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name. Dots are not treated as nested field access."""
    return F.col(quoted(name))
