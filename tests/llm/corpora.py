"""Helpers for building small synthetic test corpora."""

import random
from contextlib import redirect_stdout
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block bits count digest document extra fingerprint first group high ids key note n_lines "
    "n_words position routes row score shard size spans start text_hash weight _fields _text_hash "
    "_intervals _common_lines _salt"
).split()


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame of up to three partitions via Arrow, so scans need no Python workers."""
    columns = [field.split()[0] for field in schema.split(",")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    return spark.createDataFrame(table, schema).coalesce(3)


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which lists each operator's input columns."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null, blank, short, non-ASCII and very long texts, null and duplicate IDs, and
    duplicate rows.
    """
    rng = random.Random(0)
    duplicate_text = " ".join(generate_words(rng, 50))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-5, "ÀÉ\N{NO-BREAK SPACE}x \N{GRINNING FACE} 中文 \x00 \x1c Two\tWords"),
        (-6, " ".join(generate_words(rng, 70_000))),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-7, " ".join(generate_words(rng, 50))),
        (None, " ".join(generate_words(rng, 50))),
        (None, None),
        (2**63 - 1, "one"),
        (-(2**63), "ONE "),
    ]
