"""A Spark SQL report that counts hashtags in messages with a Python UDF."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flintmill.operators.custom import register_scalar_function
from flintmill.plans import job
from flintmill.plans.topics.inputs import topic_lines

_REPORT_SQL = r"""
    SELECT CASE WHEN size(halves) = 2 THEN halves[0] END AS label,
           count_tags(get(halves, 1)) AS n_tags,
           count(*) AS n_messages
    FROM (SELECT split(raw_line, '\t', 2) AS halves FROM {messages})
    GROUP BY ALL
"""


def count_hashtags(text: str | None) -> int | None:
    """Count the space-delimited tokens that start with `#`."""
    return None if text is None else f" {text}".count(" #")


@job
def message_tag_report(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable[[str | None], int | None] | None = None,
) -> DataFrame:
    """Count messages by label and number of hashtags, using a UDF called from SQL.

    Pass `function` to override `count_hashtags`. The UDF is always registered as `count_tags`.
    """
    register_scalar_function(spark, "count_tags", function or count_hashtags, "int")
    if not spark.catalog.functionExists("count_tags"):
        raise RuntimeError("the catalog doesn't list the function count_tags")
    return spark.sql(_REPORT_SQL, messages=topic_lines(spark, data_dir, "messages"))
