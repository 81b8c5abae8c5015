"""Helpers for reading document text and joining results back to document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Identifies documents even if ids are null or duplicated. Rows with equal keys are treated alike.
DOCUMENT_KEY = ("doc_id", "text_hash")


def null_to_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes to avoid decoding it in Python."""
    return null_to_empty().cast("binary")


def valid_text() -> Column:
    """Return the document text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(null_to_empty())


def document_key() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def explode_with_key(docs: DataFrame, generator: Column) -> DataFrame:
    """Return the rows from `generator` with their document key, hashing each text only once."""
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    return keyed.select(*DOCUMENT_KEY, generator)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join `annotations` to `docs` on `DOCUMENT_KEY`, adding the `note` column as `output_col`."""
    hash_col = unique_column_name(docs, "text_hash")
    annotation = F.col(output_col)
    join_condition = F.col("doc_id").eqNullSafe(annotation["doc_id"]) & (
        F.col(hash_col) == annotation["text_hash"]
    )
    return (
        docs.withColumn(hash_col, F.xxhash64("text"))
        .join(
            annotations.select(F.struct(*DOCUMENT_KEY, "note").alias(output_col)),
            join_condition,
            how,
        )
        .withColumn(output_col, annotation["note"])
        .drop(hash_col)
    )
