"""Flattening of nested structs into ``parent.child`` columns. Arrays are treated as leaves and never exploded."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from quadra.functions.names import column


def flatten_records(df: DataFrame) -> DataFrame:
    """Recursively replace every struct column with one column per leaf field, preserving column order."""

    def iter_leaf_columns(
        col: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaf_columns(
                    col.getField(child.name), f"{name}.{child.name}", child.dataType
                )
        else:
            yield col.alias(name)

    return df.select(
        *[
            leaf
            for f in df.schema
            for leaf in iter_leaf_columns(column(f.name), f.name, f.dataType)
        ]
    )
