"""Profile source JSON files whose field names and nesting depth are unknown.

Spark has no expression for traversing arbitrary nesting, so this is the only reader that uses a Python UDF.
Each task computes partial counts per field for a batch of files, which Spark then sums.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.runtime import register_pickle_by_value
from quadra.sources.deliveries import repartition_files

COUNT_COLUMNS = (
    "n_files",
    "n_records",
    "n_null",
    "n_number",
    "n_string",
    "n_boolean",
    "n_array",
)
COUNT_COLUMN_BY_TYPE = {
    type(None): "n_null",
    float: "n_number",
    str: "n_string",
    bool: "n_boolean",
    list: "n_array",
}

register_pickle_by_value(__name__)


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return file, record and JSON type counts for each field, ignoring malformed files.

    Nested keys are flattened to ``parent.child``. Arrays are treated as leaves and are not traversed.
    """
    schema = "field string, " + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    partial_counts = (
        repartition_files(files).select("body").mapInArrow(_count_fields, schema)
    )
    return partial_counts.groupBy("field").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def _count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        type_counts, file_counts = Counter(), Counter()
        for body in batch.column("body"):
            record_schemas = [
                _leaf_types(record) for record in _parse_records(body.as_py())
            ]
            type_counts.update(
                chain.from_iterable(schema.items() for schema in record_schemas)
            )
            file_counts.update(set().union(*record_schemas))
        totals = {field: Counter(n_files=count) for field, count in file_counts.items()}
        for (field, value_type), count in type_counts.items():
            totals[field].update(
                {"n_records": count, COUNT_COLUMN_BY_TYPE[value_type]: count}
            )
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        fields = pa.array(
            [field.encode(errors="replace") for field in totals], pa.string()
        )
        counts = {
            name: pa.array([total[name] for total in totals.values()], pa.int64())
            for name in COUNT_COLUMNS
        }
        yield pa.record_batch({"field": fields, **counts})


def _parse_records(body: str | None) -> list[dict]:
    try:
        # Python accepts NaN and Infinity, which are invalid JSON. parse_constant=int rejects them.
        document = json.loads(body or "", parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return []
    records = document if isinstance(document, list) else [document]
    return records if all(isinstance(record, dict) for record in records) else []


def _leaf_types(record: dict) -> dict[str, type]:
    """Map flattened field paths to types. A nested field takes precedence over a literal dotted key like ``a.b``."""
    field_types, queue = {}, [("", record)]
    for prefix, obj in queue:
        for key, value in obj.items():
            if isinstance(value, dict):
                queue.append((f"{prefix}{key}.", value))
            else:
                field_types[prefix + key] = type(value)
    return field_types
