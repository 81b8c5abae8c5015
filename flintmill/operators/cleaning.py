"""Data cleaning: column name normalisation, type casting and missing value handling."""

import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from flintmill.functions.columns import alias_columns
from flintmill.functions.text import sql_name
from flintmill.operators.joins import Lookup


def snake_case(name: str) -> str:
    """Convert to snake case: `InvoiceNo`, `Invoice No.` and `invoice-no` become `invoice_no`."""
    separated = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"[\W_]+", "_", separated).strip("_").lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case, raising `ValueError` if the new names collide."""
    names = [snake_case(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns {df.columns} don't stay distinct in snake case")
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, turning invalid values into null. Casts to integer types truncate decimals."""

    def cast(name: str, target_type: str) -> Column:
        column = F.col(sql_name(name))
        if isinstance(DataType.fromDDL(target_type), IntegralType):
            column = column.try_cast("decimal(38,18)")
        return column.try_cast(target_type)

    return df.withColumns(
        {name: cast(name, target_type) for name, target_type in types.items()}
    )


def parse_delimited(
    df: DataFrame, line_col: str, separator: str, types: Mapping[str, str]
) -> DataFrame:
    """Replace a delimited text column with its leading fields; unparseable values become null."""
    parts = F.split(line_col, re.escape(separator))
    fields = {name: F.get(parts, position) for position, name in enumerate(types)}
    return cast_columns(df.withColumns(fields).drop(line_col), types)


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct columns into one `parent_child` column per leaf field."""

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            field_path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, field_path)
            else:
                yield F.col(sql_name(*field_path)).alias(separator.join(field_path))

    return df.select(*iter_leaf_columns(df.schema, ()))


def count_missing(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return reduce(operator.add, (F.isnull(name).cast("int") for name in columns))


def impute_means(
    df: DataFrame,
    group_cols: Sequence[str],
    from_group: Sequence[str],
    from_table: Sequence[str] = (),
) -> DataFrame:
    """Impute nulls with means computed from a single aggregation of `df`.

    `from_group` columns use the group mean, falling back to the global mean for all-null groups.
    `from_table` columns always use the global mean.
    """
    columns = [*from_group, *from_table]
    sums = {f"_sum_{name}": F.sum(F.col(name).cast("double")) for name in columns}
    counts = {f"_count_{name}": F.count(name) for name in columns}
    group_stats = Lookup(df.groupBy(*group_cols).agg(*alias_columns(sums | counts)))
    global_means = group_stats.table.agg(
        *(
            F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_count_{c}")).alias(c)
            for c in columns
        )
    ).first()

    def impute(name: str) -> Column:
        group_mean = (
            [F.try_divide(f"_sum_{name}", f"_count_{name}")]
            if name in from_group
            else []
        )
        return F.coalesce(name, *group_mean, F.lit(global_means[name]).cast("double"))

    joined = group_stats.join(df, group_cols, null_safe=True)
    return joined.withColumns({name: impute(name) for name in columns}).drop(
        *sums, *counts
    )
