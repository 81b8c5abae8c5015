"""Schema inference and field usage counts for columns of JSON objects.

Spark's built-in inference requires files, drops empty objects and rejects keys that differ only
in case.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from flintmill.functions.columns import evaluate_once, record
from flintmill.functions.json_text import is_json_object

_JSON_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "double",
}
_PRIMITIVE_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (StringType(), BooleanType(), LongType(), DoubleType())
}


def _extract_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct pairs of key path (`path`) and value type (`kind`) in each batch.

    A null path segment represents an array element.
    """
    for batch in batches:
        path_types, stack = set(), [
            ((), json.loads(text)) for text in batch[0].to_pylist()
        ]
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack.extend(((*path, key), child) for key, child in value.items())
            elif isinstance(value, list):
                stack.extend(((*path, None), element) for element in value)
            if type(value) is int:
                path_types.add(
                    (path, "bigint" if -(2**63) <= value < 2**63 else "double")
                )
            elif value is not None:
                path_types.add((path, _JSON_TYPE_NAMES[type(value)]))
        paths = pa.array([path for path, _ in path_types], pa.list_(pa.string()))
        yield pa.record_batch(
            {"path": paths, "kind": [type_name for _, type_name in path_types]}
        )


def _resolve_common_type(type_names: Collection[str]) -> str:
    if set(type_names) == {"bigint", "double"}:
        return "double"
    return next(iter(type_names)) if len(set(type_names)) == 1 else "string"


def infer_json_schema(
    df: DataFrame, column: str, max_fields: int = 10_000
) -> StructType:
    """Infer a merged schema from the values in `column` that are valid JSON objects.

    Keys are case-sensitive. Mixed integer and floating-point fields widen to double; other type
    conflicts fall back to string. Raises `ValueError` if there are more than `max_fields` fields,
    which suggests that data values are being used as keys.
    """
    path_rows = (
        df.filter(is_json_object(column))
        .select(F.make_valid_utf8(column))
        .mapInArrow(_extract_path_types, "path array<string>, kind string")
        .groupBy("path")
        .agg(F.collect_set("kind"))
        .take(max_fields + 2)
    )
    if len(path_rows) > max_fields + 1:
        raise ValueError(
            f"the objects in {column} have more than {max_fields} different fields"
        )
    type_by_path = {
        tuple(path): _resolve_common_type(type_names) for path, type_names in path_rows
    }
    child_paths = defaultdict(list)
    for path in filter(None, type_by_path):
        child_paths[path[:-1]].append(path)

    def build_type(path: tuple) -> DataType:
        match type_by_path.get(path, "string"):
            case "struct":
                fields = (
                    StructField(child[-1], build_type(child))
                    for child in sorted(child_paths[path])
                )
                return StructType(list(fields))
            case "array":
                return ArrayType(build_type((*path, None)))
            case type_name:
                return _PRIMITIVE_TYPES[type_name]

    return build_type(()) if type_by_path else StructType()


def _with_positional_field_names(data_type: DataType) -> DataType:
    """Recursively rename fields by position, because Spark resolves names case-insensitively."""
    match data_type:
        case StructType():
            indexed_types = enumerate(
                _with_positional_field_names(field.dataType) for field in data_type
            )
            return StructType(
                [StructField(str(i), field_type) for i, field_type in indexed_types]
            )
        case ArrayType():
            return ArrayType(_with_positional_field_names(data_type.elementType))
    return data_type


def _fields(
    path: str, data_type: DataType, values: Column
) -> Iterator[tuple[str, str, Column]]:
    """Yield (path, type name, per-row non-null count) for the `values` array and nested fields."""
    yield path, data_type.simpleString().partition("<")[0], F.size(
        F.array_compact(values)
    )
    if isinstance(data_type, StructType):
        for i, field in enumerate(data_type):
            yield from _fields(
                f"{path}.{field.name}", field.dataType, values.getField(str(i))
            )
    elif isinstance(data_type, ArrayType):
        yield from _fields(
            f"{path}[]", data_type.elementType, F.flatten(F.array_compact(values))
        )


def describe_fields(df: DataFrame, struct_column: str) -> DataFrame:
    """Return `field_path`, `data_type`, `n_values` and `n_rows` for each populated nested field."""
    schema = df.schema[struct_column].dataType
    root_df = df.select(
        evaluate_once(
            F.col(struct_column).cast(_with_positional_field_names(schema))
        ).alias("root")
    )
    fields_by_path = defaultdict(list)
    for path, type_name, n_values in list(_fields("", schema, F.array("root")))[1:]:
        fields_by_path[path.removeprefix(".")].append((type_name, n_values))

    def build_field_stats(path: str) -> Column:
        type_names, counts = zip(*fields_by_path[path])
        return record(
            field_path=F.lit(path),
            data_type=F.lit(_resolve_common_type(type_names)),
            n_values=F.sum(sum(counts)),
            n_rows=F.count_if(sum(counts) > 0),
        )

    stats_type = "array<struct<field_path: string, data_type: string, n_values: long, n_rows: long>>"
    stats_df = root_df.agg(
        F.array(*map(build_field_stats, fields_by_path))
        .cast(stats_type)
        .alias("fields")
    )
    return stats_df.select(F.inline("fields")).filter(F.col("n_values") > 0)
