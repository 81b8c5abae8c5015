"""Category indexing and chi-square tests of independence against a label."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, record
from flintmill.functions.statistics import chi_square_p_value
from flintmill.operators.joins import join_lookup
from flintmill.operators.windows import OrderedGroups
from flintmill.workspace import materialize


def category_index(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Index categories from 0 by descending frequency, breaking ties in code point order.

    The mapping is a DataFrame, so it can be stored, joined and inverted at any cardinality.
    """
    counts = df.filter(F.isnotnull(input_col)).groupBy(input_col).count()
    ranked = OrderedGroups.of_derived(counts, [], [F.desc("count"), input_col]).number(
        "place"
    )
    return ranked.rows().select(
        input_col, (F.col("place") - 1).cast("int").alias(output_col)
    )


def chi_square_tests(
    df: DataFrame, label: str, features: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Run Pearson's test of each `feature` against the label: `chi_square`, `dof` and `p_value`.

    All values must be non-null. Empty contingency table cells are never materialized: they
    contribute the sum of their expected counts, which is derived from the non-empty cells.
    """
    feature_values = [
        record(feature=F.lit(name), value=as_column(value).cast("string"))
        for name, value in features.items()
    ]
    contingency_table = materialize(
        df.select(F.inline(F.array(*feature_values)), F.col(label).alias("label"))
        .groupBy("feature", "value", "label")
        .agg(F.count("*").alias("observed"))
    )
    by_feature = Window.partitionBy("feature")
    label_totals = (
        contingency_table.groupBy("feature", "label")
        .agg(F.sum("observed").alias("with_label"))
        .withColumns(
            {
                "n": F.sum("with_label").over(by_feature),
                "n_labels": F.count("*").over(by_feature),
            }
        )
    )
    value_total = F.sum("observed").over(Window.partitionBy("feature", "value"))
    nonempty_cell_term = F.sum(
        F.pow(F.col("observed") - F.col("expected"), 2) / F.col("expected")
    )
    empty_cell_term = F.sum("observed") * (
        (F.col("n") - F.sum("with_label")) / F.col("n")
    )
    return (
        join_lookup(contingency_table, label_totals, ["feature", "label"])
        .withColumn("expected", value_total * (F.col("with_label") / F.col("n")))
        .groupBy("feature", "value", "n", "n_labels")
        .agg((nonempty_cell_term + empty_cell_term).alias("term"))
        .groupBy("feature")
        .agg(
            F.sum("term").alias("chi_square"),
            ((F.count("*") - 1) * (F.max("n_labels") - 1)).alias("dof"),
        )
        .withColumn("p_value", chi_square_p_value("chi_square", "dof"))
    )
