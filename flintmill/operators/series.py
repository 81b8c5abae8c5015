"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    periods_of: DataFrame | None = None,
) -> DataFrame:
    """Return a row for every key and period, with null values for missing periods.

    `df` must be unique on key and non-null calendar period, such as a day or a month. Periods are
    taken from `periods_of`, which defaults to `df`. Calendar periods have low cardinality, so they
    are sent to every task as a single array and no join is needed.
    """
    value_cols = [name for name in df.columns if name not in (*keys, period_col)]
    all_periods = (
        (df if periods_of is None else periods_of)
        .agg(F.collect_set(period_col))
        .scalar()
    )
    period_map = F.map_from_entries(
        F.collect_list(F.struct(period_col, F.struct(*value_cols)))
    )
    return (
        df.groupBy(*keys)
        .agg(period_map.alias("_known"))
        .withColumn("_calendar", all_periods)
        .select(*keys, "_known", F.explode("_calendar").alias(period_col))
        .select(
            *keys,
            period_col,
            F.try_element_at("_known", F.col(period_col)).alias("_values")
        )
        .select(*keys, period_col, "_values.*")
    )
