"""Expand products into rows with a user-defined table function (UDTF)."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from flintmill.operators.custom import register_table_function
from flintmill.plans import job
from flintmill.sources.tables import read_table

_SIZE_EXPANSION_SQL = """
    SELECT p_partkey, steps.*, p_name, p_size FROM {products}, LATERAL size_steps(p_size) AS steps
"""


def steps_below(size: int | None) -> Iterable[tuple]:
    """Return one row per integer from 0 to `size` - 1, or a single null row if `size` is None."""
    return [(None,)] if size is None else zip(range(size))


@job
def product_size_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable[[int | None], Iterable[tuple]] | None = None,
    schema: str = "step_no int",
) -> DataFrame:
    """Expand each product into one row per size step using a UDTF in a lateral join.

    Pass `function` to override `steps_below`. It receives the size and must return rows matching
    `schema`.
    """
    register_table_function(spark, "size_steps", function or steps_below, schema)
    return spark.sql(_SIZE_EXPANSION_SQL, products=read_table(spark, data_dir, "part"))
