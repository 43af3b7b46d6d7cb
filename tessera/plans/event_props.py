"""Discovering what the JSON properties of events hold."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import write_table
from tessera.session import output_path
from tessera.sources import read_table

# Python workers get this module's functions by value, so the package need not lie on every machine.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SCHEMA = "event_id long, path string, type string, value string"


class _Number(str):
    """A JSON number as it is written."""


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _written(value: object) -> str:
    """A parsed value as JSON text, with numbers as they stood."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ", ".join(map(_written, value)) + "]"
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {_written(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def leaves(text: str | None) -> Iterator[tuple[str | None, str, str | None]]:
    """Path (a JSON Pointer), type and text of everything in a JSON text that is no non-empty object.

    Null gives ``missing`` and text that is not one JSON value ``malformed``, both without a path.
    """
    if text is None:
        yield None, "missing", None
        return
    try:
        stack = [("", json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_no_number))]
    except (ValueError, RecursionError):
        yield None, "malformed", text
        return
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict) and value:
            stack += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", inner) for name, inner in value.items()]
        elif isinstance(value, _Number):
            yield path, "number", str(value)
        elif isinstance(value, str):
            yield path, "string", value
        else:
            kind = {bool: "boolean", type(None): "null", list: "array", dict: "object"}[type(value)]
            yield path, kind, _written(value)


def _flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    clean = lambda s: s if s is None else s.encode("utf-8", "replace").decode()  # halves of surrogate pairs are no text
    for batch in batches:
        rows = [(i, clean(p), t, clean(v)) for i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for p, t, v in leaves(text)]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["event_id", "path", "type", "value"])


def props_profile(flat: DataFrame) -> DataFrame:
    """Rows per path and type with the range of the numbers."""
    number = F.when(F.col("type") == "number", F.col("value").cast("double"))
    return flat.groupBy("path", "type").agg(F.count(F.lit(1)).alias("row_count"), F.min(number).alias("min_value"), F.max(number).alias("max_value"))


def event_props_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the properties of events hold, how often, with which types and ranges.

    The flattened properties are written to a table, one row per event and field.
    """
    flat = read_table(spark, data_dir, "events").select(F.col("event_id").cast("long"), "props").mapInArrow(_flatten, LEAF_SCHEMA)
    return props_profile(write_table(flat, output_path(spark, "event_props_profile", "props", data_dir)))


EVENT_PROPS_PROFILE_SQL = """
WITH RECURSIVE tree AS (
  SELECT CASE WHEN props IS NOT NULL AND json_valid(props) THEN '' END AS path,
         CASE WHEN json_valid(props) THEN CAST(props AS JSON) END AS j, props IS NULL AS missing FROM events
  UNION ALL
  SELECT path || '/' || replace(replace(k, '~', '~0'), '/', '~1'), j -> ('/' || replace(replace(k, '~', '~0'), '/', '~1')), false
  FROM (SELECT path, j, unnest(json_keys(j)) AS k FROM tree WHERE json_type(j) = 'OBJECT')
),
leaf AS (
  SELECT path, j, CASE WHEN missing THEN 'missing' WHEN j IS NULL THEN 'malformed'
    WHEN json_type(j) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN json_type(j) = 'VARCHAR' THEN 'string' ELSE lower(json_type(j)) END AS type
  FROM tree WHERE j IS NULL OR json_type(j) <> 'OBJECT' OR len(json_keys(j)) = 0
)
SELECT path, type, count(*) AS row_count, min(CASE WHEN type = 'number' THEN CAST(j AS DOUBLE) END) AS min_value,
  max(CASE WHEN type = 'number' THEN CAST(j AS DOUBLE) END) AS max_value
FROM leaf GROUP BY path, type
"""
