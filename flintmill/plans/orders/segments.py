"""Customer segmentation and order breakdowns by category."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.dates import within_years
from flintmill.functions.numbers import cents, money_sum
from flintmill.operators.joins import join_natural
from flintmill.plans import job
from flintmill.sources.tables import read_table
from flintmill.workspace import materialize


@job
def customer_retention(
    spark: SparkSession, data_dir: str, *, year: int = 1998
) -> DataFrame:
    """Segment customers by whether they ordered in `year` and the following year.

    `segment` is `active` (either year), `kept` (both), `lost` (first only) or `won` (second only).
    """
    customer_years = materialize(
        read_table(spark, data_dir, "orders")
        .filter(F.isnotnull("o_custkey") & within_years("o_orderdate", year, year + 1))
        .select("o_custkey", F.year("o_orderdate").alias("year"))
        .distinct()
    )
    before, after = (
        customer_years.filter(F.col("year") == y).drop("year") for y in (year, year + 1)
    )
    segments = {
        "active": before.union(after).distinct(),
        "kept": before.intersect(after),
        "lost": before.subtract(after),
        "won": after.subtract(before),
    }
    labelled_segments = (
        customers.select(F.lit(name).alias("segment"), "*")
        for name, customers in segments.items()
    )
    return reduce(DataFrame.unionByName, labelled_segments)


@job
def order_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate order count and value by status and priority, with marginal totals."""
    status = "o_orderstatus"
    priority = "o_orderpriority"
    cells = (
        read_table(spark, data_dir, "orders")
        .groupBy(status, priority)
        .agg(F.count("*").alias("n"), F.sum(cents("o_totalprice")).alias("value"))
    )
    return cells.groupingSets(
        [[status, priority], [status], [priority]], status, priority
    ).agg(
        F.lit(["cell", "status", "priority"])[F.grouping_id()].alias("grain"),
        F.sum("n").alias("n_orders"),
        money_sum("value").alias("total_price"),
    )


@job
def nation_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and supplier counts and total account balances for every nation."""

    def sum_accounts(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        prefix = table[0]
        return df.groupBy(F.col(f"{prefix}_nationkey").alias("n_nationkey")).agg(
            F.count("*").alias(f"n_{table}s"),
            money_sum(cents(f"{prefix}_acctbal")).alias(f"{table}_balance"),
        )

    balances = join_natural(
        sum_accounts("customer"), sum_accounts("supplier").hint("shuffle_hash"), "full"
    )
    nations = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    return join_natural(balances, nations, "right").fillna(
        0, ["n_customers", "n_suppliers"]
    )
