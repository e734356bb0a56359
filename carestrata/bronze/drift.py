"""Schema drift detection: the fields and types found at any depth of the source JSON.

Billions of lines share only a few shapes, so values are stripped and lines are counted by shape.
Only the distinct shapes are traversed in Python, which is needed because Spark has no function
for arbitrarily nested JSON.
"""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, pandas_udf, regexp_replace, when

from carestrata.functions.documents import is_object
from carestrata.operators.columns import repartition_small_input
from carestrata.session import shipped
from carestrata.sources.workspace import materialise

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
}
_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def _json_shape(line: Column) -> Column:
    """Reduce JSON to its shape: keep keys, empty strings and truncate numbers to one digit."""
    key = rf'("{_JSON_STRING_BODY}"\s*+:)'
    string = rf'("){_JSON_STRING_BODY}(")'
    number = r"-?(\d)[\d.eE+-]*+"
    return regexp_replace(line, f"{key}|{string}|{number}", "$1$2$3$4")


def _extract_typed_paths(shape: str) -> list[dict[str, str]]:
    typed_paths = set()
    stack = list(json.loads(shape).items())
    while stack:
        path, value = stack.pop()
        if value is not None:
            # An unpaired surrogate is valid JSON, but can't be encoded as UTF-8.
            typed_paths.add(
                (path.encode(errors="replace").decode(), _JSON_TYPES[type(value)])
            )
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return [{"path": path, "json_type": json_type} for path, json_type in typed_paths]


@shipped
def _extract_typed_paths_batch(shapes: pd.Series) -> pd.Series:
    return shapes.map(_extract_typed_paths)


def build_drift_report(lines: DataFrame) -> DataFrame:
    """Return one row per resource type, JSON path and JSON type, with its first and last batch.

    ``is_new`` flags a path and type absent from the resource type's first batch.
    ``has_conflict`` flags a path that occurs with more than one type.
    """
    shape = when(is_object(col("_raw")), _json_shape(col("_raw"))).alias("shape")
    per_shape = repartition_small_input(lines).groupBy(
        col("_resource_type").alias("resource_type"), shape
    )
    shapes = per_shape.agg(
        count("*").alias("lines"),
        F.min("_batch_id").alias("first"),
        F.max("_batch_id").alias("last"),
    )
    shapes = materialise(shapes, "line-shapes").where(col("shape").isNotNull())

    paths_udf = pandas_udf(
        _extract_typed_paths_batch, "array<struct<path:string,json_type:string>>"
    )
    exploded = shapes.select("*", inline(paths_udf("shape")))
    field_stats = exploded.groupBy("resource_type", "path", "json_type").agg(
        F.sum("lines").alias("line_count"),
        F.min("first").alias("first_batch_id"),
        F.max("last").alias("last_batch_id"),
    )
    first_batches = shapes.groupBy("resource_type").agg(F.min("first").alias("start"))
    type_count = count("*").over(Window.partitionBy("resource_type", "path"))
    flags = {
        "is_new": col("first_batch_id") > col("start"),
        "has_conflict": type_count > 1,
    }
    return (
        field_stats.join(first_batches, "resource_type")
        .withColumns(flags)
        .drop("start")
    )
